"""Reports on voucher time to use and outstanding vouchers.

Rows are pre-aggregated by day, so every window partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    product,
    sequence,
    struct,
    when,
)

from perkmart.functions.columns import present
from perkmart.functions.dates import format_month, month_index
from perkmart.functions.money import sum_or_zero
from perkmart.operators.joins import lookup_join
from perkmart.plans.journeys import (
    analysis_staging,
    cart_journeys,
    cart_uses,
    latest_payment_date,
    with_trimmed_transaction_id,
)
from perkmart.plans.staging import Staging

HORIZON_DAYS = (7, 14, 30, 60, 90)

# Inclusive upper bound of each age band, in days. Older vouchers fall into an open-ended band.
AGE_BAND_ENDS = (30, 90, 180, 365)


def daily_voucher_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of redemptions, uses and the outstanding balance."""
    staging = analysis_staging(spark, data_dir)
    daily_redemptions = staging.redemptions.groupBy(
        col("payment_date").alias("day")
    ).agg(count("*").alias("redeemed"), sum_or_zero("point_cost").alias("points"))
    sales = staging.sales.filter(present("transaction_id"))
    daily_uses = sales.groupBy(col("transaction_date").alias("day")).agg(
        count("*").alias("used")
    )
    active_days = (
        daily_redemptions.join(daily_uses, "day", "full")
        .fillna(0)
        .filter(present("day"))
    )

    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_spine = active_days.withColumn("until", gap_end).select(
        "*", explode(sequence("day", "until")).alias("activity_date")
    )
    has_activity = col("activity_date") == col("day")
    daily_totals = date_spine.select(
        "activity_date",
        *(
            when(has_activity, col(c)).otherwise(0).alias(c)
            for c in ("redeemed", "used", "points")
        ),
    )
    date_window = Window.orderBy("activity_date")
    return daily_totals.select(
        "*",
        (F.sum("redeemed").over(date_window.rowsBetween(-6, 0)) / 7).alias(
            "redeemed_7d_avg"
        ),
        F.sum(col("redeemed") - col("used")).over(date_window).alias("outstanding"),
    )


def days_to_use_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to first use per campaign. Uses before redemption are counted separately."""
    staging = analysis_staging(spark, data_dir)
    journeys = cart_journeys(staging.redemptions, staging.codes, staging.sales)
    days_to_use = col("wait")
    campaign_window = Window.partitionBy("voucher_id")
    cart_count = when(days_to_use >= 0, col("count"))
    histogram = (
        journeys.filter(present(days_to_use))
        .groupBy("voucher_id", days_to_use)
        .count()
        .withColumns(
            {
                "reached": F.sum(cart_count).over(campaign_window.orderBy(days_to_use)),
                "all": F.sum(cart_count).over(campaign_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("all") * percent, days_to_use))

    return histogram.groupBy("voucher_id").agg(
        sum_or_zero(when(days_to_use < 0, col("count"))).alias("used_early"),
        sum_or_zero(cart_count).alias("carts"),
        (F.sum(cart_count * days_to_use) / F.sum(cart_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(100).alias("max_days"),
    )


def _daily_hazards(staging: Staging) -> DataFrame:
    """Compute the hazard rate (uses / carts at risk) per campaign and ``day`` since redemption.

    ``carts`` counts those first used on that day (``uses``) or right-censored at that age. An
    unused voucher is at risk only up to its current age, which avoids biasing the result against
    recent campaigns.
    """
    journeys = cart_journeys(staging.redemptions, staging.codes, staging.sales)
    age = datediff(latest_payment_date(staging.redemptions), "payment_date")
    valid_journeys = journeys.filter(~col("used") | (col("wait") >= 0))
    daily_counts = (
        valid_journeys.withColumn("day", coalesce("wait", age))
        .groupBy("voucher_id", "day")
        .agg(count_if("used").alias("uses"), count("*").alias("carts"))
    )
    at_risk = F.sum("carts").over(Window.partitionBy("voucher_id").orderBy(desc("day")))
    return daily_counts.withColumn("hazard", col("uses") / at_risk)


def voucher_usage_curve(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Estimate the share of each campaign's vouchers used within each horizon (Kaplan-Meier)."""
    hazards = _daily_hazards(analysis_staging(spark, data_dir))
    per_horizon = hazards.withColumn("horizon_days", explode(lit(list(horizons))))
    in_horizon = col("day") <= col("horizon_days")
    return per_horizon.groupBy("voucher_id", "horizon_days").agg(
        sum_or_zero(when(in_horizon, col("uses"))).alias("used_carts"),
        (1 - product(when(in_horizon, 1 - col("hazard")).otherwise(1))).alias(
            "used_share"
        ),
    )


def voucher_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's remaining discount cost and breakage rate (share never used).

    The probability of future use comes from the campaign's usage curve beyond the voucher's current
    age, so old vouchers contribute little. Each use is valued at the campaign's mean discount to
    date over deduplicated sales. Redemptions with a null campaign form a separate group.
    """
    staging = analysis_staging(spark, data_dir)
    age_desc_window = Window.partitionBy("voucher_id").orderBy(desc("day"))
    later_days_window = age_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    survival_prob = coalesce(
        product(1 - col("hazard")).over(later_days_window), lit(1.0)
    )
    survival_by_age = _daily_hazards(staging).withColumn("stays_unused", survival_prob)

    open_carts = col("carts") - col("uses")
    campaigns = survival_by_age.groupBy("voucher_id").agg(
        F.sum(open_carts).alias("open_carts"),
        F.sum(open_carts * (1 - col("stays_unused"))).alias("expected_uses"),
        (F.sum(open_carts * col("stays_unused")) / F.sum("carts")).alias(
            "breakage_rate"
        ),
    )
    campaign_key = struct("voucher_id").alias("campaign")
    carts = staging.redemptions.select("cart_id", campaign_key).distinct()
    codes = carts.join(
        staging.codes.select("cart_id", "voucher_code").distinct(), "cart_id"
    )
    sales = staging.sales.select("voucher_code", "transaction_id", "voucher_discount")
    used_vouchers = (
        codes.drop("cart_id")
        .distinct()
        .join(with_trimmed_transaction_id(sales).distinct(), "voucher_code")
    )
    avg_discounts = used_vouchers.groupBy("campaign").agg(
        avg("voucher_discount").alias("discount")
    )
    expected_discount = (col("expected_uses") * col("discount")).alias(
        "expected_discount"
    )
    keyed_campaigns = campaigns.select("*", campaign_key)
    return keyed_campaigns.join(avg_discounts, "campaign", "left").select(
        *campaigns.columns, expected_discount
    )


def redeem_to_use_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts in each monthly redemption cohort by calendar months to first use."""
    staging = analysis_staging(spark, data_dir)
    journeys = cart_journeys(staging.redemptions, staging.codes, staging.sales)
    months_to_use = month_index("first_used") - month_index("payment_date")
    buckets = {
        "earlier": months_to_use < 0,
        "same_month": months_to_use == 0,
        "next_month": months_to_use == 1,
        "second_month": months_to_use == 2,
        "later": months_to_use > 2,
        "used_undated": col("used") & ~present("first_used"),
        "unused": ~col("used"),
    }
    return journeys.groupBy(format_month("payment_date").alias("redeem_month")).agg(
        count("*").alias("carts"),
        *(count_if(condition).alias(name) for name, condition in buckets.items()),
    )


def unused_voucher_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redeemed but unused vouchers and their point cost by campaign and age band."""
    staging = analysis_staging(spark, data_dir)
    used_carts = cart_uses(staging.codes, staging.sales).filter("used")
    age = datediff(latest_payment_date(staging.redemptions), "payment_date")
    carts = staging.redemptions.groupBy(
        "cart_id", "voucher_id", "customer_id", "payment_date"
    ).agg(count("*").alias("copies"), F.sum("point_cost").alias("points"))
    unused_carts = lookup_join(carts, used_carts, "cart_id", "left_anti").withColumn(
        "age", age
    )

    age_band = when(~present("age"), "undated")
    band_start = 0
    for band_end in AGE_BAND_ENDS:
        age_band = age_band.when(col("age") <= band_end, f"{band_start}-{band_end}")
        band_start = band_end + 1
    return unused_carts.groupBy(
        "voucher_id", age_band.otherwise(f"{band_start}+").alias("age_band")
    ).agg(
        F.sum("copies").alias("vouchers"),
        count_distinct("customer_id").alias("customers"),
        sum_or_zero("points").alias("points"),
    )
