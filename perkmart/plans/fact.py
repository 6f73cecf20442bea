"""The voucher fact table: usage status, store and attributed sales for every redemption.

A transaction's sales and cost repeat on each voucher used in it. To make them additive, they are
allocated in proportion to each row's discount, its *weight*. Allocation runs after all joins, so a
sale with no matching redemption receives no share.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when

from perkmart.functions.columns import ColumnOrName, as_column
from perkmart.functions.dates import format_day, format_month, format_time
from perkmart.functions.money import round_money, zero_if_null
from perkmart.functions.text import trim_key
from perkmart.operators.allocation import allocate
from perkmart.operators.joins import POSITION_COLUMN, fits_broadcast
from perkmart.operators.ordering import COPIES_COLUMN, number_rows, explode_copies
from perkmart.plans.links import (
    count_links,
    link_vouchers,
    link_weighted_sales,
    with_names,
)
from perkmart.plans.staging import POS_DATE_FORMATS, Staging
from perkmart.sources.scratch import materialize

FACT_VIEW = "voucher_sales_fact"

# Ascending, with nulls first. The order id lets a high-volume day span multiple partitions.
REPORT_ORDER = ["redeem_date", "redeem_order_id"]

# Number of leading fact columns that describe the redemption. The rest describe the sale.
REDEMPTION_COLUMN_COUNT = 13

ALLOCATED_AMOUNTS = {
    "allocated_gross": "bucket_sales_before_discount",
    "allocated_net": "sales_after_discount",
    "allocated_cogs": "bucket_product_cogs",
}


def usage_status(transaction_id: ColumnOrName) -> Column:
    """Mark a voucher as used if it has a POS transaction, regardless of its recorded use date."""
    return when(as_column(transaction_id).isNotNull(), "voucher_used").otherwise(
        "voucher_unused"
    )


def allocate_by_transaction(
    df: DataFrame,
    columns: Sequence[str],
    amounts: Mapping[str, str],
    places: int | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` and allocate ``amounts`` within each untrimmed transaction id.

    Allocation reads its input repeatedly, so the input is materialized to run upstream joins once.
    If ``columns`` includes ``copies``, each row counts that many times in its transaction. The
    result is sorted by ``order_by``, a subset of ``columns``.
    """
    required_cols = dict.fromkeys(
        [POSITION_COLUMN, "transaction_id", "weight", *columns, *amounts.values()]
    )
    materialized = materialize_fn(df.select(*required_cols))
    copies_col = COPIES_COLUMN if COPIES_COLUMN in required_cols else None
    salt_cols = [*order_by, POSITION_COLUMN]
    sort = bool(order_by)
    return allocate(
        materialized,
        ["transaction_id"],
        "weight",
        amounts,
        salt_cols,
        places,
        copies_col,
        sort,
    )


def build_fact(
    staging: Staging, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Build the unsorted 32-column fact table, parsing sale dates in the ``staging`` formats.

    Unused vouchers have 0 in the unallocated amounts and usually null in the allocated ones.
    """
    return _build_fact_rows(staging, materialize_fn).select(fact_columns())


def build_ordered_fact(staging: Staging) -> DataFrame:
    """Build the fact table in report order. Sorting stays parallel even with mostly duplicates."""
    order_by = ["payment_date", "cart_id"]
    df = _build_fact_rows(staging, materialize, order_by)
    return df.sortWithinPartitions(*order_by, POSITION_COLUMN).select(fact_columns())


def _build_fact_rows(
    staging: Staging,
    materialize_fn: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Build the joined and allocated rows, range-partitioned by ``order_by`` if provided.

    Product and store names are the widest columns, so they are joined after the last shuffle.
    If their tables are too large to broadcast, they are joined first, while rows are still narrow.
    """
    can_broadcast = fits_broadcast(staging.catalog) and fits_broadcast(staging.branches)
    df = link_vouchers(staging, profiled=True, named=not can_broadcast).drop(
        "date_create", "ref_no"
    )
    df = allocate_by_transaction(
        df, df.columns, ALLOCATED_AMOUNTS, 2, materialize_fn, order_by
    )
    return with_names(df, staging) if can_broadcast else df


def fact_columns(*names: str) -> list[Column]:
    """Return the named fact columns (default: all) as expressions over joined, allocated rows."""
    columns = {
        "redeem_month": format_month("payment_date"),
        "redeem_date": format_day("payment_date"),
        "redeem_time": format_time("payment_date"),
        "voucher_use_date": "voucher_use_date",
        "redeem_order_id": "cart_id",
        "redeem_customer_number": "customer_number",
        "redeem_accountid": "customer_id",
        "consent_date": format_day("consent_date"),
        "redeem_voucher_id": "voucher_id",
        "redeem_product_name": "voucher_name",
        "redeem_promotion_name": "promotion_name_en",
        "redeem_voucher_code": "voucher_code",
        "redeem_point": "point_cost",
        "voucher_status": usage_status("transaction_id"),
        "used_transaction_id": trim_key("transaction_id"),
        "used_month": format_month("transaction_date"),
        "used_date": format_day("transaction_date"),
        "used_store_code": "store_code",
        "used_store_type": "store_type",
        "used_brand": "brand",
        "used_store_name": "store_name",
        "used_customer_id": "spender_id",
        "sales_before_discount": zero_if_null("bucket_sales_before_discount"),
        "allocated_sales_before_discount": "allocated_gross",
        "sales_after_discount": zero_if_null("sales_after_discount"),
        "allocated_sales_after_discount": "allocated_net",
        "qty": zero_if_null("qty"),
        "total_discount": "weight",
        "voucher_discount": zero_if_null("voucher_discount"),
        "promotion_code_discount": zero_if_null("total_promo_discount"),
        "bucket_product_cogs": round_money(zero_if_null("bucket_product_cogs")),
        "allocated_product_cogs": "allocated_cogs",
    }
    return [as_column(columns[name]).alias(name) for name in names or columns]


def voucher_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact as the view ``voucher_sales_fact`` and return it in report order."""
    build_ordered_fact(Staging.read(spark, data_dir)).createOrReplaceTempView(FACT_VIEW)
    return spark.table(FACT_VIEW)


def fact_with_slash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voucher usage dates and days to use, also accepting month/day/year sale dates."""
    staging = Staging.read(spark, data_dir, POS_DATE_FORMATS)
    df = explode_copies(count_links(staging, ["payment_date"], ["transaction_date"]))
    key_cols = fact_columns(
        "redeem_order_id", "redeem_voucher_code", "used_transaction_id"
    )
    date_cols = fact_columns("redeem_date", "used_date", "used_month")
    days_to_use = datediff("transaction_date", "payment_date").alias("days_to_use")
    return df.select(*key_cols, *date_cols, days_to_use)


def voucher_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage status and allocated net sales per redeemed voucher, using only four tables."""
    df = link_weighted_sales(Staging.read(spark, data_dir))
    amounts = {"allocated_net_sales": "sales_after_discount"}
    return allocate_by_transaction(
        df, ["cart_id", "voucher_code"], amounts, places=2
    ).select(
        col("cart_id").alias("redeem_order_id"),
        col("voucher_code").alias("redeem_voucher_code"),
        usage_status("transaction_id").alias("voucher_status"),
        trim_key("transaction_id").alias("used_transaction_id"),
        col("weight").alias("total_discount"),
        "allocated_net_sales",
    )


def report_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number of each fact row in the report."""
    df = count_links(Staging.read(spark, data_dir), ["payment_date"])
    return number_rows(
        df.select("payment_date", "cart_id", COPIES_COLUMN), "row_no"
    ).select(
        "row_no",
        format_day("payment_date").alias("redeem_date"),
        col("cart_id").alias("redeem_order_id"),
    )
