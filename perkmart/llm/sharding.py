"""Partition documents into size-balanced shards, clustered by metadata using a k-d tree.

Readers that filter by language, source or length range can then skip most shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    crc32,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from perkmart.llm.corpus import Workspace, deduplicate_by_key, quoted

# Bytes per row in addition to its text, for the id and the length.
ROW_OVERHEAD_BYTES = 16


def _with_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    workspace: Workspace,
) -> DataFrame:
    """Add ``before``, the exact sum of ``weight`` over preceding rows with the same keys.

    Each task handles one range partition; partition totals supply the offsets between them.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = workspace.store(partitioned)
    totals = partitioned.groupBy(*keys, "range").agg(F.sum(weight).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - col("total")
    offsets = workspace.store(
        totals.select(*keys, "range", preceding_total.alias("offset"))
    )
    window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    running_total = F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
    with_offsets = partitioned.withColumn("within", running_total - weight).join(
        offsets, [*keys, "range"]
    )
    return with_offsets.select(
        *df.columns, (col("offset") + col("within")).alias("before")
    )


def _axis_extent(points: DataFrame, axis: str) -> Column:
    """Return a node's extent on an axis: its numeric range, or approximate cardinality minus 1."""
    if isinstance(points.schema[axis].dataType, NumericType):
        value = col(axis).cast("double")
        finite_value = when(F.abs(value) < float("inf"), value)
        return coalesce(F.max(finite_value) - F.min(finite_value), lit(0.0))
    return approx_count_distinct(xxhash64(axis)) - 1.0


def _split(
    points: DataFrame,
    root_extents: dict[str, float],
    leaf_bytes: float,
    workspace: Workspace,
) -> DataFrame:
    """Split each node in two. A node covers ``leaves`` consecutive shards starting at ``shard``."""
    relative_extents = array(
        *(
            _axis_extent(points, axis) / (extent or 1.0)
            for axis, extent in root_extents.items()
        )
    )
    nodes = points.groupBy("shard").agg(relative_extents.alias("shares"))
    split_axis = array_position("shares", array_max("shares")).alias("widest")
    sort_keys = {
        f"{axis}_key": when(col("widest") == i, col(axis))
        for i, axis in enumerate(root_extents, 1)
    }
    # Materialise the node table so Spark knows its size when choosing a join strategy.
    with_keys = points.join(
        workspace.store(nodes.select("shard", split_axis)), "shard"
    ).withColumns(sort_keys)
    with_offsets = _with_cumulative_weight(
        with_keys, [], ["shard", *sort_keys, "doc_id"], col("size"), workspace
    )

    # Split points are global byte offsets, so errors from rounding to whole rows don't accumulate.
    left_leaves = ceil(col("leaves") / 2).cast("int")
    midpoint = col("before") + col("size") / 2
    is_right = (col("leaves") > 1) & (
        midpoint >= (col("shard") + left_leaves) * leaf_bytes
    )
    child_columns = {
        "shard": col("shard") + when(is_right, left_leaves).otherwise(0),
        "leaves": when(is_right, col("leaves") - left_leaves).otherwise(left_leaves),
    }
    return workspace.store(
        with_offsets.withColumns(child_columns).select(*points.columns)
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each document.

    Each node is split at its byte-weighted median, along the dimension with the largest extent
    relative to the whole table. Splitting stops at ``shards`` leaves or, if unset, at enough leaves
    for ``target_bytes`` each. An odd leaf count shifts the split point proportionally. Shard sizes
    differ from the mean by at most the largest document's size. Slots are numbered from 0 in
    ``doc_id`` order.

    Ties are broken by ``doc_id``, so a dominant source spans several shards.
    Null metadata sorts first. Null and empty texts both count as zero bytes.
    Some shards are empty if there are too few documents.

    Documents are never split. Rows with a null id are dropped, and the rest are deduplicated by id.
    Metadata columns outside ``dimensions`` are ignored. Empty input returns no rows.
    """
    if not dimensions or (shards is not None and shards < 1) or target_bytes < 1:
        raise ValueError(
            "sharding needs a dimension and a positive number or size of shards"
        )
    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = deduplicate_by_key(docs).select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *(quoted(name).alias(axis) for axis, name in axes.items()),
    )
    with Workspace() as workspace:
        points = workspace.store(doc_stats)
        total_bytes, *extents = points.agg(
            F.sum("size"), *(_axis_extent(points, axis) for axis in axes)
        ).first()
        shards = shards or -(-(total_bytes or 1) // target_bytes)
        points = workspace.store(
            points.withColumns({"shard": lit(0), "leaves": lit(shards)})
        )
        for _ in range((shards - 1).bit_length() if total_bytes else 0):
            points = _split(
                points, dict(zip(axes, extents)), total_bytes / shards, workspace
            )
        assignment = points.select("doc_id", "size", "text_crc32", "shard")
        with_slots = _with_cumulative_weight(
            assignment, ["shard"], ["doc_id"], lit(1), workspace
        )
        return workspace.result(with_slots.withColumnRenamed("before", "slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write Parquet to the new directory ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Rows are range-partitioned by shard and slot so that several tasks can write a large shard.
    """
    doc_slots = assignment.select("doc_id", "shard", "slot")
    sharded_docs = (
        deduplicate_by_key(docs).drop("shard", "slot").join(doc_slots, "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
