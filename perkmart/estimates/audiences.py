"""Approximate distinct customer counts using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from perkmart.functions.columns import label_grouping_level, present
from perkmart.functions.dates import format_month
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize, resolve_output_dir
from perkmart.sources.stored import StoredTable

# 2^14 entries per sketch give a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct redeemers by campaign, by month, by both and in total.

    Stores one HyperLogLog sketch per campaign and month, then unions them for each grouping level.
    """
    redemptions = Staging.read(spark, data_dir).redemptions
    valid_redemptions = redemptions.filter(
        present("customer_id", "voucher_id", "payment_date")
    )
    month = format_month("payment_date").alias("redeem_month")
    sketches = valid_redemptions.groupBy("voucher_id", month).agg(
        count("*").alias("redemptions"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
    )
    table = StoredTable(
        spark, resolve_output_dir(spark, output_dir, "reach"), sketches.schema
    )
    table.replace(sketches)

    reach_by_level = (
        table.read()
        .cube("voucher_id", "redeem_month")
        .agg(
            label_grouping_level("campaign_month", "campaign", "month", "total").alias(
                "level"
            ),
            F.sum("redemptions").alias("redemptions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )
    return reach_by_level.select("level", *reach_by_level.drop("level").columns)


def approx_brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection of voucher spenders per brand pair with theta sketches."""
    staging = Staging.read(spark, data_dir)
    brands = (
        staging.branches.filter(present("brand"))
        .select("store_code", "brand")
        .distinct()
    )
    sales = staging.sales.filter(present("transaction_id", "customer_id"))
    audience_sketch = theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("audience")
    audiences = materialize(
        sales.join(brands, "store_code").groupBy("brand").agg(audience_sketch)
    )

    # The number of brands is bounded by the branch table. The result has one row per brand pair.
    preceding_window = Window.orderBy("brand").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pairs = audiences.withColumn(
        "earlier", collect_list("brand").over(preceding_window)
    ).select(
        explode("earlier").alias("brand_a"),
        col("brand").alias("brand_b"),
        col("audience").alias("b"),
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.join(audiences.toDF("brand_a", "a"), "brand_a").select(
        "brand_a",
        "brand_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
