"""Detection of hot keys: values that account for a disproportionate share of a table's rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
)

from perkmart.functions.columns import present
from perkmart.sources.raw import read_raw

# Keys prone to skew from reused ids, reseller accounts and the web shop.
MONITORED_KEYS = [
    ("bucket_sales", "transaction_id"),
    ("promocode_discount", "store_code"),
    ("voucher_redemption", "customer_id"),
    ("voucher_sales", "customer_id"),
]
_NUM_BUCKETS = 256


def find_frequent_values(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return every value in at least ``share`` of the non-null rows, and none below half of that.

    Builds a frequent-items sketch in one pass, with a frequency error below ``share / 5``.
    Only sketches are shuffled, regardless of key cardinality. They are merged in two stages so
    that no single task receives a sketch from every input split.
    """
    top_k = round(2 / share)
    max_tracked = round(20 / share)
    bucketed = df.filter(present(key)).select(
        key, (spark_partition_id() % _NUM_BUCKETS).alias("lot")
    )
    sketch = call_function("approx_top_k_accumulate", col(key), lit(max_tracked))
    sketches = bucketed.groupBy("lot").agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    merged = expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch")
    # Spark cannot combine zero sketches. Grouping by a constant avoids that on empty input.
    summary = sketches.groupBy(col("lot") >= 0).agg(
        F.sum("rows").alias("filled_rows"), merged
    )
    top_values = summary.selectExpr(
        "filled_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_values.filter(
        col("count") >= col("filled_rows") * (0.75 * share)
    ).select(
        col("item").cast("string").alias("key_value"),
        "filled_rows",
        col("count").alias("approx_rows"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return monitored key values that account for roughly ``share`` or more of their table."""
    hot_key_dfs = (
        find_frequent_values(read_raw(spark, data_dir, table), key, share).select(
            lit(f"{table}.{key}").alias("key_name"), "*"
        )
        for table, key in MONITORED_KEYS
    )
    return reduce(DataFrame.union, hot_key_dfs)
