"""Causal lift of a mailing, measured against a randomized holdout group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    covar_samp,
    datediff,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.plans.purchases import read_spending
from perkmart.sources.raw import read_side_table

_ARMS = {"mailed": True, "held_out": False}


def _build_participants(
    audience: DataFrame, spending: DataFrame, days: int
) -> DataFrame:
    """Return each customer's first assignment per campaign, with spend ``before`` and ``after``.

    Only the first assignment is randomized, so a holdout customer mailed later stays a holdout.
    """
    valid_audience = audience.filter(
        present("voucher_id", "customer_id", "start_date", "mailed")
    )
    assignments = valid_audience.groupBy("voucher_id", "customer_id").agg(
        F.min(struct("start_date", "mailed")).alias("draw")
    )
    # Collect one array per customer to avoid join fan-out. The number of days bounds its size.
    timelines = spending.groupBy("customer_id").agg(
        collect_list(struct("day", "gross")).alias("timeline")
    )

    def sum_spending(start_offset: int) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            day_offset = datediff(entry["day"], "draw.start_date")
            in_window = day_offset.between(start_offset, start_offset + days - 1)
            return acc + zero_if_null(when(in_window, entry["gross"]))

        return zero_if_null(aggregate("timeline", lit(0.0), accumulate))

    return assignments.join(timelines, "customer_id", "left").select(
        "voucher_id",
        "draw.mailed",
        sum_spending(-days).alias("before"),
        sum_spending(0).alias("after"),
    )


def estimate_holdout_lift(
    audience: DataFrame, spending: DataFrame, days: int = 56
) -> DataFrame:
    """Estimate each campaign's ``days``-day spend lift per mailed customer over the holdout.

    CUPED adjusts for spending in a pre-period of equal length (Deng et al., "Improving the
    Sensitivity of Online Controlled Experiments by Utilizing Pre-Experiment Data", 2013). This
    reduces variance without adding bias. Lift is null for a campaign that is missing either arm.
    """
    arm_stats = (
        _build_participants(audience, spending, days)
        .groupBy("voucher_id", "mailed")
        .agg(
            count("*").alias("n"),
            avg("before").alias("x"),
            avg("after").alias("y"),
            var_samp("before").alias("xx"),
            var_samp("after").alias("yy"),
            covar_samp("before", "after").alias("xy"),
        )
    )
    moments = struct("n", "x", "y", "xx", "yy", "xy")
    slope = try_divide(
        *(sum_or_zero((col("n") - 1) * col(name)) for name in ("xy", "xx"))
    )
    campaigns = arm_stats.groupBy("voucher_id").agg(
        *(
            F.max(when(col("mailed") == flag, moments)).alias(arm)
            for arm, flag in _ARMS.items()
        ),
        zero_if_null(slope).alias("slope"),
    )
    mailed, held_out, slope = map(col, [*_ARMS, "slope"])
    lift = mailed["y"] - held_out["y"] - slope * (mailed["x"] - held_out["x"])
    variance = sum(
        (arm["yy"] - 2 * slope * arm["xy"] + slope**2 * arm["xx"]) / arm["n"]
        for arm in (mailed, held_out)
    )
    return campaigns.select(
        "voucher_id",
        *(zero_if_null(col(arm)["n"]).alias(arm) for arm in _ARMS),
        held_out["y"].alias("sales_per_held_out"),
        lift.alias("lift_per_mailed"),
        sqrt(F.abs(variance)).alias("standard_error"),
        (lift * mailed["n"]).alias("incremental_sales"),
    )


def campaign_holdout_lift(
    spark: SparkSession, data_dir: str, days: int = 56
) -> DataFrame:
    """Estimate incremental gross sales per campaign mailing, including baskets with no voucher."""
    audience = read_side_table(spark, data_dir, "campaign_audience")
    return estimate_holdout_lift(audience, read_spending(spark, data_dir), days)
