"""Deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, breaking ties on the other columns.

    Nulls rank lowest, and null keys form one group. This uses an aggregate instead of a ranking
    window, so each task reduces a hot key to one row before the shuffle, and it works on streams.
    ``extra_aggs`` are additional aggregates to compute per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner"), *extra_aggs
    )
    extra_cols = latest.columns[len(keys) + 1 :]
    return latest.select(*keys, "_winner.*", *extra_cols).select(
        *df.columns, *extra_cols
    )
