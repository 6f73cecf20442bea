"""Redemption behaviour: RFM scores, cohort retention, streaks and campaign affinity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from perkmart.functions.dates import format_month, month_index
from perkmart.functions.money import zero_if_null
from perkmart.operators.cooccurrence import count_cooccurrences, collect_item_sets
from perkmart.operators.ordering import cumulative_counts
from perkmart.operators.sequences import with_streak
from perkmart.plans.journeys import dated_redemptions, redeemer_activity
from perkmart.plans.staging import Staging
from perkmart.sources.raw import read_raw
from perkmart.sources.scratch import materialize

MAX_SCORE = 5


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each redeemer from 1 to 5 on recency, frequency and points; ties share a score.

    A value's score is the exact quintile of its lowest rank among all customers. Scores are
    assigned from each quintile's minimum value, which avoids joining the ranking back.
    """
    customers = materialize(
        redeemer_activity(read_raw(spark, data_dir, "voucher_redemption"))
    )
    measures = {
        "recency_score": unix_date("last_date").cast("bigint"),
        "frequency_score": col("active_days"),
        "points_score": col("points"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    score = (expr(f"{MAX_SCORE} * rows_before div rows_total") + 1).alias("score")
    ranked = cumulative_counts(unpivoted, ["value"], ["measure"])
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("lowest")).collect()
    )

    def build_score_column(measure: str) -> Column:
        candidate_scores = [
            when(measures[measure] >= threshold.lowest, threshold.score)
            for threshold in thresholds
            if threshold.measure == measure
        ]
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )


def redeemer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first redemption month."""
    redemptions = dated_redemptions(Staging.read(spark, data_dir).redemptions)
    month = trunc("payment_date", "month").alias("month")
    active_months = redemptions.select("customer_id", month).distinct()
    cohorts = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_index("month") - month_index("cohort")).alias("months_since")
    active_counts = cohorts.groupBy("cohort", months_since).count()

    # Aggregate to one row per cohort, with a map of month offset to active customer count.
    curves = active_counts.groupBy("cohort").agg(
        map_from_entries(collect_list(struct("months_since", "count"))).alias("active"),
        F.max(month_index("cohort") + col("months_since")).alias("last_month"),
    )
    max_offset = F.max("last_month").over(Window.partitionBy()) - month_index("cohort")
    month_offsets = explode(sequence(lit(0), "span"))
    grid = curves.withColumn("span", max_offset).withColumn(
        "months_since", month_offsets
    )
    cohort_size = col("active")[0]
    retained_count = zero_if_null(col("active")[col("months_since")])
    return grid.select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        retained_count.alias("active_customers"),
        (retained_count / cohort_size).alias("retention"),
    )


def redemption_streaks(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each customer's redemption dates into streaks to detect bursts of activity."""
    redemptions = dated_redemptions(Staging.read(spark, data_dir).redemptions)
    carts = redemptions.select(
        "customer_id", "payment_date", "cart_id", "voucher_id"
    ).distinct()
    sessionized = with_streak(
        carts, "customer_id", "payment_date", max_gap_days, "streak_no"
    )
    return sessionized.groupBy("customer_id", "streak_no").agg(
        F.min("payment_date").alias("start_date"),
        F.max("payment_date").alias("end_date"),
        count_distinct("payment_date").alias("active_days"),
        count_distinct("cart_id").alias("carts"),
        count_distinct("voucher_id").alias("campaigns"),
    )


def campaign_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer overlap between campaign pairs using lift and Jaccard similarity."""
    redemptions = Staging.read(spark, data_dir).redemptions
    item_sets = materialize(collect_item_sets(redemptions, "customer_id", "voucher_id"))
    pair_counts = materialize(
        count_cooccurrences(item_sets).toDF("voucher_a", "voucher_b", "customers_both")
    )

    # A voucher's co-occurrence count with itself is its audience size.
    audience_sizes = pair_counts.filter(col("voucher_a") == col("voucher_b")).drop(
        "voucher_b"
    )
    pairs = (
        pair_counts.filter(col("voucher_a") < col("voucher_b"))
        .join(audience_sizes.toDF("voucher_a", "customers_a"), "voucher_a")
        .join(audience_sizes.toDF("voucher_b", "customers_b"), "voucher_b")
    )
    size_a = col("customers_a")
    size_b = col("customers_b")
    overlap = col("customers_both")
    lift = (overlap / size_a * item_sets.count() / size_b).alias("lift")
    jaccard = (overlap / (size_a + size_b - overlap)).alias("jaccard")
    return pairs.select(
        "voucher_a", "voucher_b", size_a, size_b, overlap, lift, jaccard
    )
