"""Row numbers, cumulative counts and percentiles for data too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from perkmart.functions.money import zero_if_null
from perkmart.operators.joins import find_hot_keys, lookup_join
from perkmart.sources.scratch import materialize

# Column holding the number of identical rows that a pre-aggregated row represents.
COPIES_COLUMN = "copies"
_COPIES_PER_BLOCK = 100_000


def with_range_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``_range``.

    Range boundaries are sampled, so the result is materialized to give all readers the same ids.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned)


def row_count(rows: DataFrame) -> Column:
    """Return a row count aggregate, weighted by :data:`COPIES_COLUMN` if present."""
    return F.sum(COPIES_COLUMN) if COPIES_COLUMN in rows.columns else count("*")


def _explode_numbered_copies(
    rows: DataFrame, start: Column, name: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each row into copies numbered from ``start``, spreading large counts across tasks."""
    end = start + col(COPIES_COLUMN) - 1
    blocks = rows.withColumn(
        "_block", explode(sequence(start, end, lit(_COPIES_PER_BLOCK)))
    )
    row_numbers = sequence(
        "_block", least(col("_block") + (_COPIES_PER_BLOCK - 1), end)
    )
    return blocks.repartition(*keys, "_block").withColumn(name, explode(row_numbers))


def explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row of ``counts`` :data:`COPIES_COLUMN` times and drop that column."""
    columns = [name for name in counts.columns if name != COPIES_COLUMN]
    return _explode_numbered_copies(
        counts, lit(1).cast("long"), "_copy", columns
    ).select(*columns)


def _copies_before(window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def cumulative_counts(
    rows: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute exact cumulative counts per key and distinct ``order_by`` value, in ascending order.

    ``copies`` counts the rows that have the value, ``rows_before`` those of the same key with a
    smaller value (nulls first), and ``rows_total`` all rows of the key. The columns in ``sums`` are
    summed per value. Null keys form one group. The input may be pre-aggregated with ``copies``.
    """
    counts = rows.groupBy(*keys, *order_by).agg(
        row_count(rows).alias("copies"), *(F.sum(name).alias(name) for name in sums)
    )
    partitioned = with_range_id(counts, [*keys, *order_by]).withColumn(
        "_slice", struct(*keys, "_range")
    )

    # Only a partition's first and last keys can span partitions, so only they need an offset.
    slice_counts = partitioned.groupBy("_slice").agg(F.sum("copies").alias("copies"))
    subtotal = struct("_slice", "copies")
    boundaries = array_distinct(array(F.min(subtotal), F.max(subtotal))).alias("_ends")
    subtotals = (
        slice_counts.groupBy("_slice._range").agg(boundaries).select(inline("_ends"))
    )
    key_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    offsets = subtotals.select(
        "_slice",
        _copies_before(key_window.orderBy("_slice._range")).alias("_offset"),
        F.sum("copies").over(key_window).alias("_total"),
    )
    slice_window = Window.partitionBy("_slice")
    local_counts = {
        "_within": _copies_before(slice_window.orderBy(*order_by)),
        "_in_slice": F.sum("copies").over(slice_window),
    }
    return (
        partitioned.withColumns(local_counts)
        .join(offsets, "_slice", "left")
        .select(
            *counts.columns,
            (zero_if_null("_offset") + col("_within")).alias("rows_before"),
            coalesce("_total", "_in_slice").alias("rows_total"),
        )
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile, as an aggregate over :func:`cumulative_counts` output."""
    running_count = col("rows_before") + col("copies")
    return F.min(
        when(running_count * 100 >= col("rows_total") * percent, col(value_col))
    )


def number_rows(
    rows: DataFrame, name: str, keys: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``, ordered by all non-key columns.

    Nulls rank lowest, and null keys form one group. Non-skewed keys use one window and one shuffle.
    Hot keys, pre-aggregated rows and input without keys are numbered by range partition instead.
    """
    if not keys or COPIES_COLUMN in rows.columns:
        return _number_rows_by_range(rows, name, keys, descending)
    direction = desc_nulls_last if descending else asc_nulls_first
    order_by = [direction(column) for column in rows.columns if column not in keys]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by or keys)
    )
    output_cols = [row_number.cast("long").alias(name), *rows.columns]

    keyed = rows.withColumn("_key", struct(*keys))
    hot_keys = find_hot_keys(keyed, "_key")
    if hot_keys is None:
        return rows.select(output_cols)
    regular_df, hot_df = (
        lookup_join(keyed, hot_keys, "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return regular_df.select(output_cols).union(
        _number_rows_by_range(hot_df, name, keys, descending)
    )


def _number_rows_by_range(
    rows: DataFrame, name: str, keys: Sequence[str], descending: bool
) -> DataFrame:
    """Number rows by aggregating duplicates into counts, then exploding them in parallel blocks."""
    columns = [column for column in rows.columns if column != COPIES_COLUMN]
    counts = cumulative_counts(
        rows, [column for column in columns if column not in keys], keys
    )
    offset = col("rows_before")
    if descending:
        offset = col("rows_total") - offset - col(COPIES_COLUMN)
    return _explode_numbered_copies(counts, offset + 1, name, keys).select(
        name, *columns
    )
