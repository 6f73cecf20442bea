"""Daily voucher usage forecast per store.

The forecast multiplies the chain's recent level by the store's long-run share and the chain's
weekly seasonality. Store-specific level and seasonality effects are shrunk to suppress noise.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero, zero_if_null
from perkmart.models.shrinkage import shrunk_effect
from perkmart.plans.journeys import analysis_staging
from perkmart.sources.scratch import materialize

# Use whole weeks so that every weekday is equally represented.
RECENT_DAYS = 6 * 7
# Half-life of the exponential decay applied to the full history for long-run estimates.
HALF_LIFE_WEEKS = 39
# Pseudocount added to each chain-wide weekday total to smooth seasonality when sales are sparse.
WEEKDAY_PRIOR = 50


def forecast_usage(
    daily_usage: DataFrame, start: datetime.date, days: int
) -> DataFrame:
    """Forecast ``days`` days from ``start``, given historical ``uses`` per store and ``day``."""
    age = datediff(lit(start), "day")
    decayed = col("uses") * F.pow(0.5, floor((age - 1) / 7) / HALF_LIFE_WEEKS)
    by_weekday = [
        sum_or_zero(when(F.weekday("day") == weekday, decayed)) for weekday in range(7)
    ]
    stores = materialize(
        daily_usage.filter(age > 0)
        .groupBy("store_code")
        .agg(
            sum_or_zero(when(age <= RECENT_DAYS, col("uses"))).alias("recent"),
            F.sum(decayed).alias("long_run"),
            array(by_weekday).alias("week"),
        )
    )
    chain_recent, *chain_by_weekday = stores.agg(
        sum_or_zero("recent"), *(sum_or_zero(col("week")[n]) for n in range(7))
    ).first()
    seasonality = [
        (uses + WEEKDAY_PRIOR) / (sum(chain_by_weekday) + 7 * WEEKDAY_PRIOR)
        for uses in chain_by_weekday
    ]

    baseline = col("long_run") * (chain_recent / max(sum(chain_by_weekday), 1))
    weekly_level = (
        baseline
        * (1 + shrunk_effect(stores, col("recent") - baseline, baseline))
        * 7
        / RECENT_DAYS
    )
    store_weekdays = stores.select("*", posexplode("week").alias("weekday", "uses"))
    weekday_share = get(lit(seasonality), "weekday")
    expected = col("long_run") * weekday_share
    store_seasonality = 1 + shrunk_effect(
        store_weekdays, col("uses") - expected, expected
    )

    first_date = date_add(lit(start), pmod(col("weekday") - start.weekday(), lit(7)))
    dates = sequence(first_date, date_add(first_date, days), expr("interval 7 days"))
    return store_weekdays.select(
        "store_code",
        explode(dates).alias("forecast_date"),
        (weekly_level * weekday_share * store_seasonality).alias("forecast"),
    ).filter(col("forecast_date") < start + datetime.timedelta(days))


def store_usage_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = datetime.date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily voucher usage per store, beginning at ``start``."""
    sales = analysis_staging(spark, data_dir).sales
    valid_sales = sales.filter(
        present("transaction_id", "store_code", "transaction_date")
    )
    daily_usage = materialize(
        valid_sales.groupBy("store_code", "transaction_date")
        .count()
        .toDF("store_code", "day", "uses")
    )
    actuals = daily_usage.filter(col("day") >= start).withColumnRenamed(
        "day", "forecast_date"
    )
    forecasts = forecast_usage(daily_usage, start, days)
    return forecasts.join(actuals, ["store_code", "forecast_date"], "left").select(
        "store_code", "forecast_date", zero_if_null("uses").alias("actual"), "forecast"
    )
