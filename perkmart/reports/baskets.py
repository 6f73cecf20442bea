"""Reports on basket size and margin by voucher usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from perkmart.functions.columns import present
from perkmart.functions.money import net_sum, safe_divide, sum_or_zero, zero_if_null
from perkmart.operators.ordering import cumulative_counts, exact_percentile
from perkmart.plans.journeys import with_trimmed_transaction_id
from perkmart.plans.staging import Staging


def voucher_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, discount and net sales by number of distinct voucher codes used."""
    sales = with_trimmed_transaction_id(Staging.read(spark, data_dir).sales).filter(
        present("voucher_code")
    )
    codes = sales.groupBy("transaction_id", "voucher_code").agg(
        F.max("voucher_discount").alias("discount"),
        F.max("sales_after_discount").alias("net"),
    )
    transactions = codes.groupBy("transaction_id").agg(
        count("*").alias("voucher_count"),
        sum_or_zero("discount").alias("discount"),
        zero_if_null(F.max("net")).alias("net"),
    )
    return transactions.groupBy("voucher_count").agg(
        count("*").alias("transactions"),
        F.sum("discount").alias("voucher_discount"),
        F.sum("net").alias("net_sales"),
        avg("net").alias("mean_net_sales"),
    )


def voucher_vs_plain_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare voucher and non-voucher baskets by totals, exact median gross sales and margin."""
    staging = Staging.read(spark, data_dir)
    baskets = (
        with_trimmed_transaction_id(staging.basket_lines)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("lines"),
            sum_or_zero("sales_before_discount").alias("gross"),
            sum_or_zero("product_cogs").alias("cogs"),
        )
    )
    voucher_transactions = (
        with_trimmed_transaction_id(staging.sales).select("transaction_id").distinct()
    )
    labeled_baskets = baskets.join(
        voucher_transactions.withColumn("basket_kind", lit("voucher")),
        "transaction_id",
        "left",
    ).fillna({"basket_kind": "plain"})
    # Floating-point sums can vary across task retries, so round before using one as a shuffle key.
    rounded_baskets = labeled_baskets.withColumn("size", F.round("gross", 8))
    size_counts = cumulative_counts(
        rounded_baskets, ["size"], ["basket_kind"], sums=["lines", "gross", "cogs"]
    )
    totals = size_counts.groupBy("basket_kind").agg(
        F.sum("copies").alias("baskets"),
        F.sum("lines").alias("basket_lines"),
        net_sum("gross").alias("gross_sales"),
        F.sum("cogs").alias("cogs"),
        exact_percentile("size", 50).alias("median_gross"),
    )
    margin = col("gross_sales") - col("cogs")
    return totals.withColumn("margin_rate", safe_divide(margin, "gross_sales"))
