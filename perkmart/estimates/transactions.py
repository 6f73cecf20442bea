"""Per-store quantiles and samples of voucher transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    xxhash64,
)

from perkmart.functions.columns import present
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.staging import Staging

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _read_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_trimmed_transaction_id(Staging.read(spark, data_dir).sales).filter(
        present("store_code")
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate per-store quantiles of net voucher transaction value, for minimum-spend rules."""
    sales = _read_store_sales(spark, data_dir).filter(present("sales_after_discount"))
    transactions = sales.groupBy("store_code", "transaction_id").agg(
        F.max("sales_after_discount").alias("net")
    )
    quantiles = percentile_approx(
        "net", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    store_stats = transactions.groupBy("store_code").agg(
        count("*").alias("transactions"), quantiles.alias("nets")
    )
    return store_stats.select(
        "*", posexplode("nets").alias("index", "approx_net_sales")
    ).select(
        "store_code",
        get(lit(list(percentiles)), "index").alias("percentile"),
        "transactions",
        "approx_net_sales",
    )


def store_audit_sample(
    spark: SparkSession, data_dir: str, per_store: int = 20, seed: str = "audit"
) -> DataFrame:
    """Return a uniform sample of each store's transactions, with sampling weights.

    Selects the smallest hashes, so the sample is unaffected by reruns, row order and duplicates.
    Spark also applies the per-store limit before the shuffle, which keeps very large stores cheap.
    """
    population = (
        _read_store_sales(spark, data_dir)
        .select("store_code", "transaction_id")
        .distinct()
    )
    hash_window = Window.partitionBy("store_code").orderBy(
        xxhash64(lit(seed), "store_code", "transaction_id"), "transaction_id"
    )
    ranked = population.withColumn("draw", row_number().over(hash_window))
    sampled = ranked.filter(col("draw") <= per_store)
    population_size = col("store_transactions")
    store_counts = population.groupBy("store_code").agg(
        count("*").alias("store_transactions")
    )
    return sampled.join(store_counts, "store_code").select(
        "store_code",
        "transaction_id",
        population_size,
        (population_size / least(population_size, lit(per_store))).alias(
            "sample_weight"
        ),
    )
