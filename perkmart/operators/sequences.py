"""Operators along each key's own timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from perkmart.functions.columns import present
from perkmart.operators.joins import (
    POSITION_COLUMN,
    lookup_join,
    salted_lookup_join,
    with_position,
)
from perkmart.operators.ordering import with_range_id


def with_nearest_days(
    rows: DataFrame, events: DataFrame, key: str, day: str, prior: str, following: str
) -> DataFrame:
    """An as-of join: add the key's last event ``day`` up to the row's, and its first one after.

    Only distinct days meet in a window, so the calendar bounds it however hot a key is.
    """
    marks = rows.select(key, day, lit(False).alias("_is_event")).union(
        events.select(key, day, lit(True))
    )
    days = (
        marks.filter(present(key, day))
        .groupBy(key, day)
        .agg(bool_or("_is_event").alias("_is_event"))
    )
    event_day = when(col("_is_event"), col(day))
    timeline = Window.partitionBy(key)
    # Running backwards keeps the frame growing; a frame that shrinks is recomputed for each row.
    later = timeline.orderBy(desc(day)).rowsBetween(Window.unboundedPreceding, -1)
    moment = struct(key, day).alias("_moment")
    nearest = days.select(
        moment,
        F.max(event_day).over(timeline.orderBy(day)).alias(prior),
        F.min(event_day).over(later).alias(following),
    )
    placed = with_position(rows).select("*", moment)
    joined = salted_lookup_join(placed, nearest, "_moment", [POSITION_COLUMN])
    return joined.select(*dict.fromkeys([key, day, *rows.columns]), prior, following)


def with_streak(
    rows: DataFrame, key: str, day: str, max_gap_days: int, name: str
) -> DataFrame:
    """Add column ``name``, which numbers each key's streaks of days at most this far apart."""
    timeline = Window.partitionBy(key).orderBy(day)
    continues = datediff(day, lag(day).over(timeline)) <= max_gap_days
    days = (
        rows.select(key, day)
        .distinct()
        .withColumn("_starts", when(continues, 0).otherwise(1))
    )
    streaks = days.select(
        key, day, F.sum("_starts").over(timeline).cast("int").alias(name)
    )
    return lookup_join(rows, streaks, [key, day])


def collapse_runs(
    rows: DataFrame, key: str, position: str, state: Sequence[str]
) -> DataFrame:
    """One row per run of a key's consecutive rows with equal ``state``; null equals null.

    Each ``position`` must be unique within its key. A run has its ``first`` position, its
    ``length``, and ``next``, the first position of the run that follows it. Runs are found
    within task-sized ranges, and only those touching a range's edge meet again to be stitched.
    """
    states = rows.select(key, position, struct(*state).alias("_state"))
    pieces = _runs_within_ranges(with_range_id(states, [key, position]), key, position)

    # All edge pieces of a key share lane -1. Inner pieces are final and stay in their range's lane.
    at_edge = col("_opens_range") | ~present("next")
    in_lane = Window.partitionBy(key, "_lane").orderBy("first")
    continues = col("_opens_range") & col("_state").eqNullSafe(
        lag("_state").over(in_lane)
    )
    following = coalesce("next", lead("first").over(in_lane))
    stitched = (
        pieces.withColumn("_lane", when(at_edge, -1).otherwise(col("_range")))
        .withColumns({"_starts": ~continues, "next": following})
        .withColumn("_run", count_if("_starts").over(in_lane))
    )
    runs = stitched.groupBy(key, "_lane", "_run", "_state").agg(
        F.min("first").alias("first"),
        max_by("next", "first").alias("next"),
        F.sum("length").alias("length"),
    )
    return runs.select(key, "first", "next", "length", "_state.*")


def _runs_within_ranges(ranged: DataFrame, key: str, position: str) -> DataFrame:
    in_range = Window.partitionBy(key, "_range").orderBy(position)
    marked = ranged.withColumns(
        {
            "_starts": ~col("_state").eqNullSafe(lag("_state").over(in_range)),
            "_index": row_number().over(in_range),
            "_size": count("*").over(Window.partitionBy(key, "_range")),
        }
    )
    next_index = coalesce(lead("_index").over(in_range), col("_size") + 1)
    return marked.filter("_starts").select(
        key,
        "_range",
        "_state",
        (col("_index") == 1).alias("_opens_range"),
        col(position).alias("first"),
        lead(position).over(in_range).alias("next"),
        (next_index - col("_index")).alias("length"),
    )
