"""Next-voucher recommendations for each customer.

Uses item-to-item collaborative filtering on lift. A product's score is its popularity, boosted by
its affinity with the products that the customer has already redeemed.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sqrt,
    when,
)

from perkmart.operators.cooccurrence import count_cooccurrences, collect_item_sets
from perkmart.plans.staging import Staging
from perkmart.sources.scratch import materialize

# Pseudocount added to observed and expected co-occurrences, so rare pairs have a lift near 1.
LIFT_PRIOR = 5.0
AFFINITY_WEIGHT = 2.0


def _compute_product_stats(pairs: DataFrame) -> DataFrame:
    """Compute each product's ``popularity``, rank (``place``) and share of all co-occurrences."""
    is_self_pair = col("held") == col("voucher_id")
    products = pairs.groupBy("voucher_id").agg(
        F.sum(when(is_self_pair, col("holders"))).alias("popularity"),
        F.sum(when(~is_self_pair, col("holders"))).alias("pairings"),
    )
    # Unpartitioned windows are safe here because there is only one row per product.
    return products.select(
        "*",
        row_number()
        .over(Window.orderBy(desc("popularity"), "voucher_id"))
        .alias("place"),
        (col("pairings") / F.sum("pairings").over(Window.partitionBy())).alias(
            "pair_share"
        ),
    )


def _score_related_products(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Return each ``held`` product's related products (lift above 1) and their score ``gain``."""
    expected = col("pairings") * col("pair_share")
    related_products = (
        pairs.filter(col("held") != col("voucher_id"))
        .join(products.drop("pairings"), "voucher_id")
        .join(products.select(col("voucher_id").alias("held"), "pairings"), "held")
        .withColumn("lift", (col("holders") + LIFT_PRIOR) / (expected + LIFT_PRIOR))
        .filter(col("lift") > 1)
    )
    gain = AFFINITY_WEIGHT * col("popularity") * (col("lift") - 1)
    return related_products.select(
        "held", "voucher_id", "popularity", gain.alias("gain")
    )


def recommend(redemptions: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's ``top_k`` products by score, excluding those already redeemed.

    Only related products can score above their popularity, so candidates can be limited to those
    related to the customer's history plus enough of the most popular ones to fill the top k.
    """
    histories = materialize(collect_item_sets(redemptions, "customer_id", "voucher_id"))
    counts = materialize(count_cooccurrences(histories)).toDF(
        "held", "voucher_id", "holders"
    )
    reversed_pairs = counts.filter("held != voucher_id").select(
        "voucher_id", "held", "holders"
    )
    pairs = counts.union(reversed_pairs)
    products = materialize(_compute_product_stats(pairs))
    related_products = materialize(_score_related_products(pairs, products))

    size = array_size("items")
    redeemed = histories.select(
        "customer_id", size.alias("size"), explode("items").alias("held")
    )
    affinity_candidates = redeemed.join(related_products, "held").select(
        "customer_id",
        "voucher_id",
        "popularity",
        (col("gain") / sqrt("size")).alias("gain"),
    )
    popularity_rank = explode(sequence(lit(1), size + top_k)).alias("place")
    popular_candidates = (
        histories.select("customer_id", popularity_rank)
        .join(products, "place")
        .select("customer_id", "voucher_id", "popularity", lit(0.0))
    )
    exclusions = redeemed.select("customer_id", "held", lit(None), lit(None))

    # Catalog size bounds the rows per customer, so the aggregation and window can share a shuffle.
    candidates = (
        affinity_candidates.union(popular_candidates)
        .union(exclusions)
        .repartition("customer_id")
    )
    scores = candidates.groupBy("customer_id", "voucher_id").agg(
        F.round(F.max("popularity") + F.sum("gain"), 6).alias("score"),
        (count("gain") == count("*")).alias("is_new"),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "voucher_id")
    ranked = scores.filter("is_new").select(
        "customer_id",
        row_number().over(rank_window).alias("offer_rank"),
        "voucher_id",
        "score",
    )
    return ranked.filter(col("offer_rank") <= top_k)


def next_voucher_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2025, 7, 1),
    offers: int = 5,
) -> DataFrame:
    """Recommend vouchers for each customer based on redemptions before ``as_of``."""
    redemptions = Staging.read(spark, data_dir).redemptions
    return recommend(redemptions.filter(col("payment_date") < as_of), offers)
