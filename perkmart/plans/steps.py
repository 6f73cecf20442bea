"""Each step of the fact build in isolation, for tracing an unexpected value to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perkmart.functions.columns import present
from perkmart.functions.dates import (
    format_day,
    format_month,
    format_time,
    try_parse_date,
)
from perkmart.functions.money import round_money, safe_divide, zero_if_null
from perkmart.functions.text import trim_key
from perkmart.operators.allocation import with_group_total
from perkmart.operators.checks import (
    null_rows,
    find_orphan_values,
    find_duplicate_values,
)
from perkmart.operators.joins import POSITION_COLUMN, with_position
from perkmart.operators.ordering import number_rows, explode_copies
from perkmart.plans import links
from perkmart.plans.fact import (
    ALLOCATED_AMOUNTS,
    REDEMPTION_COLUMN_COUNT,
    allocate_by_transaction,
    fact_columns,
    usage_status,
)
from perkmart.plans.quality import CHECKED_COLUMNS, build_fact_counts
from perkmart.plans.staging import Staging
from perkmart.sources.csv_report import format_cells
from perkmart.sources.scratch import materialize
from perkmart.sources.raw import read_raw


def stage_voucher_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redemptions with parsed payment and creation dates."""
    return Staging.read(spark, data_dir).redemptions


def stage_voucher_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issued codes with parsed use dates."""
    return Staging.read(spark, data_dir).codes


def stage_voucher_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voucher sales with parsed dates. Non-ISO dates become null."""
    return Staging.read(spark, data_dir).sales


def stage_promocode_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged receipt discount lines."""
    return Staging.read(spark, data_dir).promo_lines


def stage_bucket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged basket lines."""
    return Staging.read(spark, data_dir).basket_lines


def stage_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile versions with parsed consent dates."""
    return Staging.read(spark, data_dir).profile_versions


def stage_voucher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged voucher product catalog."""
    return Staging.read(spark, data_dir).catalog


def stage_store_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged store branches."""
    return Staging.read(spark, data_dir).branches


def redemption_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption's raw date string with the parsed date and labels used in the fact."""
    day = try_parse_date("payment_date")
    return read_raw(spark, data_dir, "voucher_redemption").select(
        "cart_id",
        "payment_date",
        day.alias("parsed_date"),
        format_month(day).alias("redeem_month"),
        format_day(day).alias("redeem_date"),
        format_time(day).alias("redeem_time"),
    )


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's profile versions, latest first. The fact uses row number 1."""
    versions = Staging.read(spark, data_dir).profile_versions
    sort_keys_df = versions.select("customer_id", *links.PROFILE_ORDER)
    return number_rows(sort_keys_df, "row_num", ["customer_id"], descending=True)


def join_redemption_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join redemptions to their product names."""
    staging = Staging.read(spark, data_dir)
    return links.with_catalog(
        staging.redemptions.select("cart_id", "voucher_id"), staging.catalog
    )


def join_redemption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join redemptions to the consent date of the redeemer's latest profile."""
    staging = Staging.read(spark, data_dir)
    redemptions = staging.redemptions.select("customer_id", "cart_id")
    return links.with_profile(redemptions, staging.profile_versions)


def join_redemption_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join redemptions to their issued codes."""
    staging = Staging.read(spark, data_dir)
    redemptions = staging.redemptions.select("cart_id", "customer_id")
    return links.with_code(redemptions, staging.codes).drop(POSITION_COLUMN)


def join_code_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join redeemed codes to the sales that used them, and derive the voucher status."""
    staging = Staging.read(spark, data_dir)
    joined = links.with_sale(
        links.with_code(staging.redemptions, staging.codes), staging.sales
    )
    status = usage_status("transaction_id").alias("voucher_status")
    return joined.select(
        "cart_id", "voucher_code", "transaction_id", "spender_id", status
    )


def join_sales_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to their receipt's promotion total, and combine both discounts into the weight."""
    staging = Staging.read(spark, data_dir)
    return links.with_promo(staging.sales, staging.promo_lines).select(
        *links.RECEIPT_KEYS,
        "voucher_code",
        zero_if_null("voucher_discount").alias("voucher_discount"),
        zero_if_null("total_promo_discount").alias("promotion_code_discount"),
        col("weight").alias("total_discount"),
    )


def join_sale_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to their store's brand, name and type."""
    staging = Staging.read(spark, data_dir)
    return links.with_branch(
        staging.sales.select("transaction_id", "store_code"), staging.branches
    )


def join_sale_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to their basket totals, with one row per raw variant of the transaction id."""
    staging = Staging.read(spark, data_dir)
    sales = staging.sales.select("transaction_id", "voucher_code")
    return links.with_basket(sales, staging.basket_lines)


def transaction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's weight, the transaction total and its share as a rounded percentage."""
    staging = Staging.read(spark, data_dir)
    sales = links.with_promo(with_position(staging.sales), staging.promo_lines)
    sales = materialize(
        sales.select("transaction_id", "voucher_code", "weight", POSITION_COLUMN)
    )
    sales_with_totals = with_group_total(
        sales, ["transaction_id"], "weight", "total", [POSITION_COLUMN]
    )
    return sales_with_totals.select(
        trim_key("transaction_id").alias("transaction_id"),
        "voucher_code",
        "weight",
        col("total").alias("transaction_weight"),
        round_money(safe_divide("weight", "total") * 100).alias("percent"),
    )


def allocated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each used voucher's gross sales, net sales and cost, before and after allocation."""
    used = links.link_vouchers(Staging.read(spark, data_dir)).filter(
        present("transaction_id")
    )
    return allocate_by_transaction(
        used, ["cart_id", "voucher_code"], ALLOCATED_AMOUNTS, places=2
    ).select(
        fact_columns(
            *CHECKED_COLUMNS,
            "sales_before_discount",
            "allocated_sales_before_discount",
            "sales_after_discount",
            "allocated_sales_after_discount",
            "bucket_product_cogs",
            "allocated_product_cogs",
        )
    )


def unused_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with no transaction, excluding the sale columns."""
    vouchers = links.link_vouchers(Staging.read(spark, data_dir), profiled=True)
    return vouchers.filter(~present("transaction_id")).select(
        fact_columns()[:REDEMPTION_COLUMN_COUNT]
    )


def check_order_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a null order id."""
    fact = build_fact_counts(Staging.read(spark, data_dir))
    return explode_copies(null_rows(fact, "redeem_order_id"))


def check_order_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact's duplicate order ids, caused by resent redemptions or join fan-out."""
    return find_duplicate_values(
        build_fact_counts(Staging.read(spark, data_dir)), "redeem_order_id"
    )


def check_transaction_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact's trimmed transaction ids that have no exact match in the sales."""
    staging = Staging.read(spark, data_dir)
    fact = build_fact_counts(staging)
    return find_orphan_values(
        fact, "used_transaction_id", staging.sales, "transaction_id"
    )


def check_code_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a null voucher code."""
    fact = build_fact_counts(Staging.read(spark, data_dir))
    return explode_copies(null_rows(fact, "redeem_voucher_code"))


def sales_as_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the staged sales as report cells: all strings, ISO dates, and blanks for nulls."""
    return format_cells(Staging.read(spark, data_dir).sales)
