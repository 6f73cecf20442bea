"""Streaming metrics and alerts over the redemption feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    unix_date,
)

from perkmart.functions.columns import present
from perkmart.functions.money import sum_or_zero
from perkmart.operators.joins import semi_join, disable_broadcast
from perkmart.sources.scratch import resolve_output_dir, temporarily_stored
from perkmart.sources.stored import StoredTable
from perkmart.streaming.feeds import for_each_batch, upsert_aggregate, staged_feeds


def stream_daily_redemptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals of redemptions, points and late-arriving rows per campaign."""
    redemptions = staged_feeds(spark, data_dir).redemptions.filter(
        present("payment_date")
    )
    counts = redemptions.groupBy(
        col("payment_date").alias("redeem_date"), "voucher_id"
    ).agg(
        count("*").alias("redemptions"),
        sum_or_zero("point_cost").alias("points"),
        count_if(col("date_create") > col("payment_date")).alias("late_rows"),
    )
    output_dir = resolve_output_dir(spark, output_dir, "daily-redemptions")
    return upsert_aggregate(counts, ["redeem_date", "voucher_id"], output_dir)


def _find_high_activity_periods(
    df: DataFrame, period_days: int, min_carts: int
) -> DataFrame:
    """Return each customer's sliding periods with at least ``min_carts`` distinct ``carts``.

    Carts are pre-aggregated by day before the days are exploded into periods. This bounds a task's
    rows per customer by the date range, regardless of how many carts the customer has.
    """
    # To count each cart once, a row contributes only to periods starting after its previous date.
    cart_window = Window.partitionBy("customer_id", "cart_id").orderBy("payment_date")
    gap_days = datediff("payment_date", lag("payment_date").over(cart_window))
    cart_days = df.withColumn("periods", least(gap_days, lit(period_days))).filter(
        "periods > 0"
    )
    daily_counts = cart_days.groupBy("customer_id", "payment_date", "periods").count()

    # Prune days for which all overlapping periods combined still have too few carts.
    date_window = Window.partitionBy("customer_id").orderBy(unix_date("payment_date"))
    upper_bound = F.sum("count").over(
        date_window.rangeBetween(1 - period_days, period_days - 1)
    )
    candidates = daily_counts.withColumn("nearby", upper_bound).filter(
        col("nearby") >= min_carts
    )
    period_starts = sequence(
        date_sub("payment_date", col("periods") - 1), "payment_date"
    )
    exploded = candidates.withColumn("period_start", explode(period_starts))
    counts = exploded.groupBy("customer_id", "period_start").agg(
        F.sum("count").alias("carts")
    )
    return counts.filter(col("carts") >= min_carts)


def stream_redemption_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period_days: int = 7,
    min_carts: int = 8,
) -> DataFrame:
    """Maintain an alert for every customer and sliding period with at least ``min_carts`` carts.

    Counts only increase, so alerts are updated but never retracted. The query is stateless: history
    lives in a stored table with one row per cart and day. Each batch recomputes only its own
    customers and upserts only the affected periods.
    """
    output_dir = resolve_output_dir(spark, output_dir, "velocity-alerts")
    columns = ["customer_id", "cart_id", "payment_date"]
    feed = (
        staged_feeds(spark, data_dir)
        .redemptions.filter(present(*columns))
        .select(*columns)
    )
    carts = StoredTable(
        spark, f"{output_dir}/carts", feed.schema, found_by="customer_id"
    )
    period_keys = ["customer_id", "period_start"]
    schema = "customer_id bigint, period_start date, period_end date, carts bigint"
    alerts = StoredTable(spark, f"{output_dir}/table", schema, keys=period_keys)
    end = date_add("period_start", period_days - 1)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers = batch_df.select("customer_id")
        existing_carts = carts.read(keys=customers)
        carts.add(batch_df.subtract(existing_carts), batch_id)
        # The appended rows need no key lookup, unless they were compacted with older parts.
        added = carts.read_batch(batch_id)
        history = (
            carts.read(keys=customers) if added is None else existing_carts.union(added)
        )
        with temporarily_stored(
            _find_high_activity_periods(history, period_days, min_carts)
        ) as periods:
            days = periods.withColumn(
                "payment_date", explode(sequence("period_start", end))
            )
            affected = semi_join(
                days, disable_broadcast(batch_df), ["customer_id", "payment_date"]
            )
            updates = semi_join(periods, disable_broadcast(affected), period_keys)
            alerts.add(updates.withColumn("period_end", end), batch_id)

    for_each_batch(feed, output_dir, merge_batch)
    return alerts.read()
