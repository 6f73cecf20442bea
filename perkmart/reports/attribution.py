"""Attribute sales to preceding campaign mailings without double counting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    unix_date,
    when,
)

from perkmart.functions.columns import present
from perkmart.plans.purchases import read_spending
from perkmart.sources.raw import read_side_table

_VISIT_KEYS = ["customer_id", "period", "day"]


def build_touchpoints(
    spending: DataFrame, audience: DataFrame, lookback_days: int
) -> DataFrame:
    """Join daily spending to each campaign that mailed the customer within ``lookback_days``.

    ``mailed_on`` is the campaign's latest matching mailing. Unmatched days have a null campaign.
    The range join bins dates by ``lookback_days``, so a mailing is compared with only two bins.
    """

    def date_bin(day: Column) -> Column:
        return floor(unix_date(day) / lookback_days)

    mailings = audience.filter(
        col("mailed") & present("voucher_id", "customer_id", "start_date")
    )
    start_bin = date_bin(col("start_date"))
    binned_mailings = (
        mailings.select("voucher_id", "customer_id", "start_date")
        .distinct()
        .withColumn("period", explode(array(start_bin, start_bin + 1)))
    )
    visits = spending.withColumn("period", date_bin(col("day")))
    join_conditions = [
        visits["customer_id"] == binned_mailings["customer_id"],
        visits["period"] == binned_mailings["period"],
        datediff("day", "start_date").between(0, lookback_days - 1),
    ]
    return (
        visits.join(binned_mailings, join_conditions, "left")
        .groupBy(*(visits[name] for name in visits.columns), "voucher_id")
        .agg(F.max("start_date").alias("mailed_on"))
    )


def attribute_sales(
    spending: DataFrame, audience: DataFrame, lookback_days: int = 56
) -> DataFrame:
    """Return touched baskets and sales per campaign, with linear and last-touch attribution.

    ``shared_sales`` splits a basket equally among its campaigns. ``last_touch_sales`` credits the
    campaign that mailed last, splitting ties equally. Both sum to total sales, because baskets
    with no touchpoint are reported under a null ``voucher_id``.
    """
    visit_window = Window.partitionBy(*_VISIT_KEYS)
    is_last_touch = col("mailed_on").eqNullSafe(F.max("mailed_on").over(visit_window))
    touchpoints = build_touchpoints(spending, audience, lookback_days).withColumn(
        "is_last", is_last_touch
    )
    attribution_columns = {
        "shared": col("gross") / count("*").over(visit_window),
        "last": when(
            col("is_last"), col("gross") / count_if("is_last").over(visit_window)
        ),
    }
    return (
        touchpoints.withColumns(attribution_columns)
        .fillna({"last": 0.0})
        .groupBy("voucher_id")
        .agg(
            F.sum("baskets").alias("baskets"),
            F.sum("gross").alias("touched_sales"),
            F.sum("shared").alias("shared_sales"),
            F.sum("last").alias("last_touch_sales"),
        )
    )


def mailing_sales_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 56
) -> DataFrame:
    """Attribute each basket's gross sales to the campaigns that recently mailed the customer."""
    audience = read_side_table(spark, data_dir, "campaign_audience")
    return attribute_sales(read_spending(spark, data_dir), audience, lookback_days)
