"""Equi-joins that tolerate key skew on either side. Null-safe matching is opt-in.

A side is broadcast only after Spark, or :func:`fits_broadcast`, has checked its size against
``spark.sql.autoBroadcastJoinThreshold``. It is shuffled otherwise.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from perkmart.functions.columns import named
from perkmart.sources.scratch import materialize

POSITION_COLUMN = "_position"

# Row count at which a key is considered hot and worth splitting across tasks.
HOT_KEY_SETTING = "spark.perkmart.crowdedKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


class KeyCounts(NamedTuple):
    """A materialized ``table`` of ``_rows`` counts per duplicated key; ``most`` is the maximum."""

    table: DataFrame
    most: int


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``df``, regardless of its estimated size.

    Use this for tables that grow with business volume. Spark estimates from their compressed and
    pruned size, and would collect millions of rows on the driver for every query that joins them.
    """
    return df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, serialized as JSON, fits within the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    threshold_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (
        threshold_bytes > 0 and (df.agg(size_bytes).first()[0] or 0) <= threshold_bytes
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    A side that was just aggregated on the join key does not, leaving the hot key in one task.
    Also joining on the key's hash forces a separate shuffle of that already reduced side. The hash
    comes first because it sorts faster than strings with a common prefix. It is not added as a
    column because it would not compress and would make a shuffle of narrow rows 50% larger.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_looked_up_{i}" for i, key in enumerate(keys)}
    conditions = [xxhash64(*keys) == xxhash64(*key_aliases.values())]
    for key, right_key in key_aliases.items():
        left_key, right_key = named(key), col(right_key)
        conditions.append(
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how)
    value_cols = (
        name for name in joined.columns if name not in (*keys, *key_aliases.values())
    )
    return joined.select(*map(named, (*keys, *value_cols)))


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: str | Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup_join(
        df, other_df.select(keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is null or does not exist in ``other_df``."""
    return lookup_join(df, other_df.select(keys).distinct(), keys, "left_anti")


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's join key exists in ``other_df``."""
    flagged_keys = other_df.select(keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def find_hot_keys(
    df: DataFrame, key: str, key_counts: KeyCounts | None = None
) -> DataFrame | None:
    """Return a materialized table of the hot values of ``key``, or None if there are none.

    Hot keys are estimated from a sample of the key column. The estimate only selects between two
    exact join strategies, and only keys near the threshold can be missed. If ``key_counts`` is
    provided, ``df`` is not scanned.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if key_counts is not None:
        hot_keys = key_counts.table.filter(col("_rows") >= threshold).select(key)
        return None if key_counts.most < threshold else materialize(hot_keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_counts = (
        df.select(key).dropna().sample(fraction, seed=1).groupBy(key).count()
    )
    hot_keys = sample_counts.filter(col("count") >= threshold * fraction).select(key)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def with_position(df: DataFrame) -> DataFrame:
    """Add :data:`POSITION_COLUMN`, a hash for salting that differs even between duplicate rows.

    It is derived from the Parquet file name and row index, so unlike a random number it is
    deterministic across task retries. Other sources fall back to a hash of the row's values.
    """
    if POSITION_COLUMN in df.columns:
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            POSITION_COLUMN, F.hash(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return df.withColumn(POSITION_COLUMN, F.hash(*df.columns))


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key, enough to fill shuffle partitions evenly."""
    return 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame, salt_cols: Sequence[str]) -> Column:
    """Compute a row's salt bucket from ``salt_cols``, which must be stable across task retries."""
    return pmod(F.hash(*salt_cols), lit(salt_count(df)))


def _flag_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return lookup_join(df, hot_keys.withColumn("_crowded", lit(True)), hot_keys.columns)


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``_salt``, distributing each hot key's rows across the salt buckets."""
    bucket = when(col("_crowded"), salt(df, salt_cols)).otherwise(0)
    return _flag_hot_keys(df, hot_keys).withColumn("_salt", bucket).drop("_crowded")


def _replicate_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``_salt``, replicating each hot key's rows once per salt bucket."""
    max_salt = when(col("_crowded"), salt_count(df) - 1).otherwise(0)
    return _flag_hot_keys(df, hot_keys).withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but also split hot keys that compress too well to appear skewed.

    Unless ``key_counts`` is provided, ``df`` is scanned again to find hot keys, so materialize it
    first.
    """
    hot_keys = find_hot_keys(df, key, key_counts)
    if hot_keys is None:
        return lookup_join(df, disable_broadcast(lookup_df), key)
    replicated = disable_broadcast(_replicate_hot_keys(lookup_df, hot_keys))
    joined = lookup_join(
        _salt_hot_keys(df, hot_keys, salt_cols), replicated, [key, "_salt"]
    )
    return joined.drop("_salt", "_crowded")


def join_one_to_many(
    df: DataFrame, detail_df: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Left-join ``df`` to ``detail_df``, which may have any number of rows per key.

    Spark cannot split the right side of a left join, so the ``hot_keys`` of ``detail_df`` are
    salted. Each output row's :data:`POSITION_COLUMN` is a hash of the positions from both sides.
    """
    df = with_position(df)
    detail_df = with_position(detail_df).withColumnRenamed(POSITION_COLUMN, "_detail")
    if hot_keys is None:
        joined = df.join(disable_broadcast(detail_df), key, "left")
    else:
        salted = disable_broadcast(_salt_hot_keys(detail_df, hot_keys, ["_detail"]))
        joined = _replicate_hot_keys(df, hot_keys).join(salted, [key, "_salt"], "left")
        # A hot key always has a match, so replicas joined to an empty salt bucket can be dropped.
        joined = joined.filter("_crowded is null or _detail is not null").drop(
            "_salt", "_crowded"
        )
    return joined.withColumn(POSITION_COLUMN, F.hash(POSITION_COLUMN, "_detail")).drop(
        "_detail"
    )
