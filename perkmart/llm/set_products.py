"""Exact set overlaps within blocks of any size, using sparse matrix products in bounded tiles.

``sets`` has one row per ``node`` with its set ``size`` and its ``columns``, which may omit elements
unique to that set. ``members`` lists the nodes in each ``block`` and their number of ``entries``.
Two nodes in a block share an edge if their Jaccard similarity is at least ``percent`` percent.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from perkmart.llm import batches
from perkmart.llm.corpus import Workspace
from perkmart.operators.joins import flag_matches, lookup_join

# Target number of entries on each side of a tile, and the overhead counted per row.
_ENTRIES_PER_SLICE = 100_000
_ENTRIES_PER_ROW = 100
# Columns that contribute to more than 1/N of a tile's cells use dense multiplication.
_CELLS_PER_SPARSE_PRODUCT = 256
_PANEL_CELLS = 1 << 21
_GROWTH_FACTOR = 8


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return (100 + percent) * overlap >= percent * size_sum


def compute_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices given as column indices per row."""
    shape = len(left), len(right)
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    rows = [
        np.repeat(np.arange(len(side)), pc.list_value_length(side))
        for side in (left, right)
    ]
    columns = np.split(encoded.indices.to_numpy(), [len(rows[0])])
    column_counts = [
        np.bincount(side_columns, minlength=len(encoded.dictionary))
        for side_columns in columns
    ]
    is_dense = (
        column_counts[0] * column_counts[1] * _CELLS_PER_SPARSE_PRODUCT
        > shape[0] * shape[1]
    )

    # Pair each left entry of a sparse column with every right entry of the same column.
    pair_counts = np.where(is_dense, 0, column_counts[1])[columns[0]]
    shifts = (
        batches.lengths_to_offsets(column_counts[1])[columns[0]]
        - batches.lengths_to_offsets(pair_counts)[:-1]
    )
    right_rows = rows[1][np.argsort(columns[1])][
        np.arange(pair_counts.sum()) + shifts.repeat(pair_counts)
    ]
    cell_idx = rows[0].repeat(pair_counts) * shape[1] + right_rows
    product = np.bincount(cell_idx, minlength=shape[0] * shape[1]).reshape(shape)

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    panel_width = _PANEL_CELLS // max(shape)
    for start in range(0, is_dense.sum(), panel_width):
        panels = [
            np.zeros((n, min(panel_width, is_dense.sum() - start)), np.float32)
            for n in shape
        ]
        for panel, side_rows, side_columns in zip(panels, rows, columns):
            panel_columns = dense_idx[side_columns] - start
            in_panel = (panel_columns >= 0) & (panel_columns < panel_width)
            panel[side_rows[in_panel], panel_columns[in_panel]] = 1
        product += (panels[0] @ panels[1].T).astype(np.int64)
    return product


def _find_tile_edges(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row index, right row index and overlap of each edge in a tile."""
    left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
    if not len(left) or not len(right):
        return left[:0], left[:0], left[:0]
    columns = tile["columns"].combine_chunks()
    sizes = tile["size"].to_numpy()
    overlaps = compute_overlaps(columns.take(left), columns.take(right))
    edges = np.nonzero(
        meets_jaccard_threshold(overlaps, sizes[left, None] + sizes[right], percent)
    )
    return left[edges[0]], right[edges[1]], overlaps[edges]


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    left, right, overlap = _find_tile_edges(tile, percent)
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    pair_columns = [
        nodes[left],
        nodes[right],
        overlap,
        overlap / (sizes[left] + sizes[right] - overlap),
    ]
    pairs = pa.table(pair_columns, ["node", "other", "overlap", "similarity"])
    return pairs.filter(nodes[left] < nodes[right])


def _forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each merged component to its root: the core or a right-side component."""
    labels, (left, right, _) = tile["component"].to_numpy(), _find_tile_edges(
        tile, percent
    )
    order = np.lexsort(
        (labels, ~np.asarray(tile["is_right"]), labels != tile["core"].to_numpy())
    )
    codes, components = pd.factorize(labels[order])
    endpoints = codes[np.argsort(order)][np.stack([left, right])]
    roots = np.arange(len(components))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    merged_idx = np.flatnonzero(components != components[roots])
    edge_columns = [
        tile["block"].take(merged_idx),
        components[merged_idx],
        components[roots[merged_idx]],
    ]
    return pa.table(edge_columns, ["block", "src", "dst"])


def _assign_slices(rows: DataFrame, name: str, condition: str = "true") -> DataFrame:
    """Add ``name``, the row's slice index within its block, and ``n_<name>``, the slice count."""
    count_col = f"n_{name}"
    weight_expr = f"if({condition}, entries + {_ENTRIES_PER_ROW}, 0)"
    slice_counts = rows.groupBy("block").agg(
        expr(f"ceil(sum({weight_expr}) / {_ENTRIES_PER_SLICE}) as {count_col}")
    )
    with_counts = lookup_join(
        rows.drop(count_col), slice_counts.where(col(count_col) > 0), "block", "inner"
    )
    slice_expr = f"if(node = block, 0, pmod(xxhash64(node), {count_col}))"
    return with_counts.withColumn(name, expr(f"if({condition}, {slice_expr}, null)"))


def _multiply_tiles(
    rows: DataFrame,
    sets: DataFrame,
    slice_range: range,
    reduce_tile: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_tile`` to each (``down``, ``across``) tile with ``across`` in ``slice_range``."""
    first = f"{slice_range.start}L"
    last = f"(least({slice_range.stop}L, n_across) - 1)"
    left_tiles = f"sequence(down * n_across + {first}, down * n_across + {last})"
    right_tiles = "sequence(across, n_down * n_across - 1, n_across)"
    right_tiles = f"if(across between {first} and {last}, {right_tiles}, array())"
    tiles = rows.join(sets.select("node", "size", "columns"), "node").selectExpr(
        "*",
        f"explode(array_union(ifnull({left_tiles}, array()), {right_tiles})) as tile",
    )
    with_sides = tiles.selectExpr(
        "*",
        "tile div n_across <=> down as is_left",
        "tile % n_across = across as is_right",
    )
    return with_sides.groupBy("block", "tile").applyInArrow(
        lambda tile: reduce_tile(tile), schema
    )


def find_linked_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return distinct edges as ``node`` < ``other``, with their ``overlap`` and ``similarity``."""
    rows = _assign_slices(members, "across").selectExpr(
        "*", "across as down", "n_across as n_down"
    )
    schema = "node long, other long, overlap long, similarity double"
    find_pairs = partial(_find_tile_pairs, percent=percent)
    return _multiply_tiles(
        rows, sets, range(sys.maxsize), find_pairs, schema
    ).distinct()


def _with_cores(rows: DataFrame, edges: DataFrame) -> DataFrame:
    max_degree_node = F.max(struct("count", "dst"))["dst"].alias("core")
    cores = edges.groupBy("block", "dst").count().groupBy("block").agg(max_degree_node)
    return lookup_join(rows.drop("core"), cores, "block").withColumn(
        "core", coalesce("core", "block")
    )


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return a small set of (``src``, ``dst``) edges that preserves the connected components.

    Rows outside their block's core are compared with its first slice, then with growing ranges of
    slices. A row that merges into the core stops probing, since all remaining rows will still be
    compared with it. The cost for a cluster of near-duplicates is therefore linear in its size, and
    only rows that match nothing in the cluster are compared with every row.

    If ``members`` has a ``component`` column, edges connect components instead of nodes, and the
    block id identifies its core. Otherwise the core is the node with the most first-slice edges.
    """
    has_cores = "component" in members.columns
    labelled = members if has_cores else members.withColumn("component", col("node"))
    rows = _assign_slices(labelled.withColumn("core", col("block")), "across")
    all_rows = rows.selectExpr("*", "across as down", "n_across as n_down")
    rows = workspace.store(
        _assign_slices(rows, "down", "component != core") if has_cores else all_rows
    )
    edges = members.selectExpr("node as src", "node as dst").limit(0)
    slice_range = range(1)
    while not rows.isEmpty():
        build_forest = partial(_forest, percent=percent)
        schema = "block long, src long, dst long"
        new_edges = workspace.store(
            _multiply_tiles(rows, sets, slice_range, build_forest, schema)
        )
        edges = edges.union(new_edges.drop("block"))
        rows = rows.where(col("n_across") > slice_range.stop)
        if rows.isEmpty():
            break
        if not has_cores:
            rows = _with_cores(rows, new_edges)
        merges = new_edges.toDF("block", "component", "core")
        rows = flag_matches(rows, merges, merges.columns, "joined")
        rows = rows.withColumn("component", expr("if(joined, core, component)")).drop(
            "joined"
        )
        rows = workspace.store(_assign_slices(rows, "down", "component != core"))
        has_cores = True
        slice_range = range(slice_range.stop, slice_range.stop * _GROWTH_FACTOR)
    return edges
