"""Audits for duplicate, orphaned and inconsistently formatted join keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero
from perkmart.functions.text import trim_key
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.links import RECEIPT_KEYS
from perkmart.plans.staging import Staging
from perkmart.sources.raw import read_raw

# Columns that the fact table treats as unique keys, although no constraint enforces this.
ASSUMED_KEYS = [
    ("voucher_redemption", "cart_id"),
    ("voucher_history", "voucher_id"),
    ("voucher_codes", "cart_id"),
    ("voucher_codes", "voucher_code"),
    ("voucher_sales", "voucher_code"),
    ("store_branch", "store_code"),
]


def join_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate key as a ``resend`` (identical rows) or a ``conflict``."""

    def find_duplicates(table: str, key: str) -> DataFrame:
        df = read_raw(spark, data_dir, table).filter(present(key))
        key_counts = (
            df.groupBy(df.columns)
            .count()
            .groupBy(key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        )
        return key_counts.filter(col("row_count") > 1).select(
            lit(f"{table}.{key}").alias("key_name"),
            col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
            when(col("distinct_rows") == 1, "resend")
            .otherwise("conflict")
            .alias("kind"),
        )

    return reduce(
        DataFrame.union, (find_duplicates(table, key) for table, key in ASSUMED_KEYS)
    )


def compute_join_coverage(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row with the total, null-key, matched and orphaned row counts of ``left``."""
    right_keys = right.select(keys).distinct().withColumn("found", lit(True))
    key_counts = left.groupBy(keys).count().join(right_keys, keys, "left")

    def count_rows_where(condition):
        return sum_or_zero(when(condition, col("count")))

    return key_counts.agg(
        sum_or_zero("count").alias("left_rows"),
        count_rows_where(~present(*keys)).alias("null_key_rows"),
        count_rows_where(present("found")).alias("matched_rows"),
        count_rows_where(present(*keys) & ~present("found")).alias("orphan_rows"),
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many source rows match in each of the fact table's seven joins."""
    staging = Staging.read(spark, data_dir)
    redemptions = staging.redemptions
    sales = staging.sales
    trimmed_id = trim_key("transaction_id").alias("transaction_id")
    join_specs = {
        "redemption_catalog": (redemptions, staging.catalog, ["voucher_id"]),
        "redemption_code": (redemptions, staging.codes, ["cart_id"]),
        "redemption_profile": (redemptions, staging.profile_versions, ["customer_id"]),
        "code_sale": (staging.codes, sales, ["voucher_code"]),
        "sale_promo": (sales, staging.promo_lines, RECEIPT_KEYS),
        "sale_branch": (sales, staging.branches, ["store_code"]),
        "sale_basket": (
            sales.select(trimmed_id),
            staging.basket_lines.select(trimmed_id),
            ["transaction_id"],
        ),
    }
    coverage_dfs = (
        compute_join_coverage(*spec).select(lit(name).alias("link"), "*")
        for name, spec in join_specs.items()
    )
    return reduce(DataFrame.union, coverage_dfs)


def transaction_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded transaction ids and flag those that duplicate fact rows or fail a check."""
    staging = Staging.read(spark, data_dir)
    ids = staging.sales.select("transaction_id", lit(True).alias("is_sale")).union(
        staging.basket_lines.select("transaction_id", lit(False))
    )
    id_variants = ids.groupBy("transaction_id").agg(
        count_if("is_sale").alias("sales"), count_if(~col("is_sale")).alias("lines")
    )
    is_padded = col("transaction_id") != trim_key("transaction_id")
    in_sales = col("sales") > 0
    trimmed = with_trimmed_transaction_id(id_variants.withColumn("padded", is_padded))
    transactions = trimmed.groupBy("transaction_id").agg(
        F.sum("sales").alias("sale_rows"),
        F.sum("lines").alias("basket_rows"),
        count_if(in_sales).alias("sale_spellings"),
        count_if(col("lines") > 0).alias("basket_spellings"),
        bool_or("padded").alias("any_padded"),
        bool_or(in_sales & ~col("padded")).alias("clean_in_sales"),
    )
    has_sales = col("sale_rows") > 0
    return (
        transactions.filter("any_padded")
        .withColumn("multiplies_rows", has_sales & (col("basket_spellings") > 1))
        .withColumn("only_padded_in_sales", has_sales & ~col("clean_in_sales"))
        .drop("any_padded", "clean_in_sales")
    )
