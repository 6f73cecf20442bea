"""The seven joins from a redemption to its product, code, sale, receipt, store, basket and profile.

All are left joins: null keys never match, and duplicate keys fan out rows. The fan-out is
deliberate, because it is how the quality gate detects duplicates in the sources.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from perkmart.functions.money import net_sum, total_discount
from perkmart.functions.text import trim_key
from perkmart.operators.joins import (
    find_hot_keys,
    join_one_to_many,
    lookup_join,
    disable_broadcast,
    with_position,
)
from perkmart.operators.latest import latest_per_key
from perkmart.operators.ordering import COPIES_COLUMN
from perkmart.plans.staging import Staging

RECEIPT_KEYS = ["store_code", "ref_no"]

# Sort order of profile versions: greater values are newer, and nulls rank lowest.
PROFILE_ORDER = ["customer_history_id", "consent_date", "consent", "account_status"]


def aggregate_promos(promo_lines: DataFrame) -> DataFrame:
    """Sum the promotion discounts per receipt. Identical lines are valid and not deduplicated."""
    return promo_lines.groupBy(*RECEIPT_KEYS).agg(
        net_sum("promotion_code_discount").alias("total_promo_discount"),
        count("*").alias("promo_lines"),
    )


def aggregate_baskets(basket_lines: DataFrame) -> DataFrame:
    """Sum gross sales and cost of goods per untrimmed transaction id."""
    return basket_lines.groupBy("transaction_id").agg(
        F.sum("sales_before_discount").alias("bucket_sales_before_discount"),
        F.sum("product_cogs").alias("bucket_product_cogs"),
        count("*").alias("basket_lines"),
        count_if(col("product_cogs").isNull()).alias("lines_without_cost"),
    )


def with_catalog(redemptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the voucher product's names."""
    return redemptions.join(catalog, "voucher_id", "left")


def with_profile(redemptions: DataFrame, profile_versions: DataFrame) -> DataFrame:
    """Add ``consent_date`` from the redeemer's latest profile, regardless of the purchase date."""
    order_by = PROFILE_ORDER[:2]
    latest = latest_per_key(
        profile_versions.select("customer_id", *order_by), ["customer_id"], order_by
    )
    consents = disable_broadcast(latest.select("customer_id", "consent_date"))
    return lookup_join(redemptions, consents, "customer_id")


def with_code(redemptions: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the codes issued for the cart."""
    return join_one_to_many(
        redemptions, codes, "cart_id", find_hot_keys(codes, "cart_id")
    )


def with_promo(sales: DataFrame, promo_lines: DataFrame) -> DataFrame:
    """Add the receipt's full promotion total to each of its vouchers, and compute ``weight``."""
    totals = aggregate_promos(promo_lines).select(*RECEIPT_KEYS, "total_promo_discount")
    weight = total_discount("voucher_discount", "total_promo_discount")
    return lookup_join(sales, disable_broadcast(totals), RECEIPT_KEYS).withColumn(
        "weight", weight
    )


def with_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the store's brand, name and type."""
    return sales.join(branches, "store_code", "left")


def with_basket(sales: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Join basket totals on the trimmed transaction id. Each raw variant of an id yields a row."""
    join_key = trim_key("transaction_id").alias("_basket")
    totals = aggregate_baskets(basket_lines).select(
        join_key, "bucket_sales_before_discount", "bucket_product_cogs"
    )
    return lookup_join(
        sales.select("*", join_key), disable_broadcast(totals), "_basket"
    ).drop("_basket")


def with_sale(
    redeemed_codes: DataFrame,
    sales: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda sales: sales,
) -> DataFrame:
    """Add the sales that used the code, renaming their ``customer_id`` to ``spender_id``.

    ``enrich`` joins further columns to the sales first. That gives the same rows as joining them
    afterwards, but keeps unused vouchers and the redemption's columns out of those shuffles.
    """
    enriched = enrich(with_position(sales)).withColumnRenamed(
        "customer_id", "spender_id"
    )
    return join_one_to_many(
        redeemed_codes, enriched, "voucher_code", find_hot_keys(sales, "voucher_code")
    )


def with_names(df: DataFrame, staging: Staging) -> DataFrame:
    """Add product and store names without a shuffle. Both tables must fit in a broadcast."""
    products = broadcast(staging.catalog)
    branches = broadcast(staging.branches)
    return with_branch(with_catalog(df, products), branches)


def link_vouchers(
    staging: Staging, profiled: bool = False, named: bool = True
) -> DataFrame:
    """Build the voucher fact rows, with their staging column names and their ``weight``.

    Profiles never add rows, so they are joined only if ``profiled``. If ``named`` is false, the
    name joins are deferred to :func:`with_names`, and ``copies`` holds each row's fan-out factor.
    """

    def enrich(sales: DataFrame) -> DataFrame:
        sales_with_totals = with_basket(
            with_promo(sales, staging.promo_lines), staging.basket_lines
        )
        return (
            with_branch(sales_with_totals, staging.branches)
            if named
            else sales_with_totals
        )

    redemptions = with_position(staging.redemptions)
    if profiled:
        redemptions = with_profile(redemptions, staging.profile_versions)
    if named:
        redemptions = with_catalog(redemptions, staging.catalog)
    redeemed_codes = with_code(redemptions, staging.codes)
    joined = with_sale(redeemed_codes, staging.sales, enrich).fillna({"weight": 0.0})
    return joined if named else _join_name_counts(joined, staging)


def _join_name_counts(df: DataFrame, staging: Staging) -> DataFrame:
    df = df.withColumn(COPIES_COLUMN, lit(1))
    for dimension, join_key in (
        (staging.catalog, "voucher_id"),
        (staging.branches, "store_code"),
    ):
        counts = broadcast(_count_by(dimension, [join_key], "_factor"))
        df = _multiply_counts(df.join(counts, join_key, "left"), COPIES_COLUMN)
    return df


def _count_by(
    df: DataFrame, columns: Sequence[str], count_column: str = COPIES_COLUMN
) -> DataFrame:
    return df.groupBy(*dict.fromkeys(columns)).agg(count("*").alias(count_column))


def _multiply_counts(
    df: DataFrame, count_column: str, factor: str = "_factor"
) -> DataFrame:
    """Multiply ``count_column`` by ``factor``, treating a null factor (no join match) as 1."""
    return df.withColumn(
        count_column, col(count_column) * coalesce(factor, lit(1))
    ).drop(factor)


def count_links(
    staging: Staging,
    redemption_columns: Sequence[str] = (),
    sale_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the fact's ``cart_id``, ``voucher_code``, ``transaction_id`` and requested columns.

    Duplicate rows are pre-aggregated before every join, and their counts multiplied into
    ``copies``, so even a heavily duplicated redemption passes through the joins only once.
    """
    redemptions = _count_by(
        staging.redemptions, ["cart_id", "voucher_id", *redemption_columns]
    )
    products = _count_by(staging.catalog, ["voucher_id"], "_factor")
    redemptions = _multiply_counts(
        lookup_join(redemptions, products, "voucher_id"), COPIES_COLUMN
    )

    sale_group_keys = ["voucher_code", "transaction_id", "store_code", *sale_columns]
    sales = _count_by(staging.sales, sale_group_keys, "_n")
    branches = _count_by(staging.branches, ["store_code"], "_factor")
    sales = _multiply_counts(lookup_join(sales, branches, "store_code"), "_n")
    join_key = trim_key("transaction_id").alias("_basket")
    id_variants = (
        staging.basket_lines.select("transaction_id").distinct().select(join_key)
    )
    baskets = disable_broadcast(_count_by(id_variants, ["_basket"], "_factor"))
    sales = _multiply_counts(
        lookup_join(sales.select("*", join_key), baskets, "_basket"), "_n"
    )

    codes = _count_by(staging.codes, ["cart_id", "voucher_code"], "_n")
    joined = join_one_to_many(
        redemptions, codes, "cart_id", find_hot_keys(staging.codes, "cart_id")
    )
    hot_codes = find_hot_keys(staging.sales, "voucher_code")
    joined = join_one_to_many(
        _multiply_counts(joined, COPIES_COLUMN, "_n"), sales, "voucher_code", hot_codes
    )
    columns = [
        "cart_id",
        "voucher_code",
        "transaction_id",
        *redemption_columns,
        *sale_columns,
        COPIES_COLUMN,
    ]
    return _multiply_counts(joined, COPIES_COLUMN, "_n").select(*columns)


def link_weighted_sales(staging: Staging) -> DataFrame:
    """Join redemptions to codes and weighted sales, the minimum needed to allocate net sales."""
    redeemed_codes = with_code(staging.redemptions, staging.codes)
    joined = with_sale(
        redeemed_codes,
        staging.sales,
        lambda sales: with_promo(sales, staging.promo_lines),
    )
    return joined.fillna({"weight": 0.0})
