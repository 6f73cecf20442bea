"""Exact top-k search by inner product, using the three-phase uniform threshold algorithm (TPUT).

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Vectors are
split into slices. Each slice yields one list of partial scores per query, and a row's score is the
sum of its partial scores. Scoring runs in tiles of bounded size, so neither side has to be small.
Only the first phase scans every tile. It records an upper bound on the scores of unreported rows,
and a query revisits only the tiles whose bound reaches its cutoff.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from perkmart.llm.corpus import Workspace, deduplicate_by_key

_QUERY_BATCH_SIZE = 128
# Scores that overflow int64 are clamped to these limits, so they still rank last or first.
_LOWEST, _HIGHEST = 1 - (1 << 63), (1 << 63) - 1
_Entries = tuple[np.ndarray, np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value x to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped. The job fails if a
    finite component overflows int64.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            format_string("vector %s does not fit 64 bits", "vec_id")
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = when(is_finite, transform("embedding", quantize_component)).alias("vector")
    valid_vectors = embeddings.filter(is_finite).select(
        col("vec_id").cast("long"), vector
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "vector")


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, slices: int
) -> list[np.ndarray]:
    """Compute partial scores per slice, using the fastest dtype that keeps them exact."""
    bound = np.abs(queries).sum(axis=1, dtype=float).max() * float(
        np.abs(rows).max(initial=0)
    )
    result_dtype = np.int64 if bound < 2.0**61 / slices else object
    compute_dtype = np.float64 if bound < 2.0**53 else result_dtype
    pairs = zip(np.array_split(queries, slices, 1), np.array_split(rows, slices, 1))
    return [
        (left.astype(compute_dtype) @ right.astype(compute_dtype).T).astype(
            result_dtype
        )
        for left, right in pairs
    ]


def _select_top_entries(
    lists: list[np.ndarray], cutoffs: np.ndarray, k: int
) -> _Entries:
    """Phase 1: select the top ``k + 1`` entries of each list, since one may be a self-match."""
    top_idx = [
        np.argpartition(-scores, min(k, scores.shape[1] - 1))[:, : k + 1]
        for scores in lists
    ]
    rows = np.sort(np.hstack(top_idx))
    query_idx, positions = np.nonzero(np.diff(rows, prepend=-1))
    return query_idx, rows[query_idx, positions]


def _select_threshold_entries(lists: list[np.ndarray], cutoffs: np.ndarray) -> _Entries:
    """Phase 2: select rows with a partial score >= cutoff / slices; no others reach the cutoff."""
    threshold = -(-cutoffs[:, None] // len(lists))
    is_candidate = np.any([scores >= threshold for scores in lists], axis=0)
    return np.nonzero(is_candidate | (cutoffs[:, None] == _LOWEST))


def _held(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LOWEST, _HIGHEST).astype(np.int64)


def _search_tile(
    queries: pa.Table,
    rows: pa.Table,
    choose: Callable[..., _Entries],
    k: int,
    slices: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates, plus a null-id row bounding unselected scores."""
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(rows):
        width = max(
            pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, rows)
        )
        row_ids = rows["vec_id"].to_numpy()
        row_matrix = _to_matrix(rows["vector"], width)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            ids = batch["query_id"].to_numpy()
            cutoffs = batch["cutoff"].to_numpy()
            partial_scores = _compute_partial_scores(
                _to_matrix(batch["vector"], width), row_matrix, slices
            )
            query_idx, row_idx = entries = choose(partial_scores, cutoffs)
            # Phase 3: compute full scores. A tile holds all slices of a row, so no fetch is needed.
            totals = sum(partial_scores)
            hits = np.stack(
                [ids[query_idx], row_ids[row_idx], _held(totals[entries]), 0 * row_idx]
            )
            hits = hits[:, (hits[0] != hits[1]) & (hits[2] >= cutoffs[query_idx])]
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            results.append(
                hits[
                    :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k
                ]
            )
            totals[entries] = _LOWEST
            results.append(
                np.stack([ids, ids, _held(totals.max(axis=1)), np.ones_like(ids)])
            )
    query_ids, vec_ids, scores, is_bound = np.hstack(results)
    blocks = rows["row_block"].take(0 * is_bound)
    columns = [query_ids, pa.array(vec_ids, mask=is_bound > 0), scores, blocks]
    return pa.table(columns, ["query_id", "vec_id", "score", "row_block"])


def _scored(
    asked: DataFrame, rows: DataFrame, search_tile: Callable[..., pa.Table]
) -> DataFrame:
    """Cogroup queries and rows by ``part`` and ``row_block``, and search each resulting tile."""
    left, right = (
        side.select([col(name).alias(name) for name in side.columns]).groupBy(
            "part", "row_block"
        )
        for side in (asked, rows)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_table, row_table: search_tile(query_table, row_table),
        "query_id long, vec_id long, score long, row_block long",
    )


def _hash_bucket(key: str, count: Column) -> Column:
    return pmod(xxhash64(key), count)


def _explode_buckets(count: Column) -> Column:
    return explode(sequence(lit(0), count.cast("long") - 1))


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    slices: int = 2,
    tile_queries: int = 2048,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k``.

    Both DataFrames must come from :func:`quantize`. Self-matches (same id) are excluded. Ties are
    broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all.
    Shorter vectors are zero-padded. A tile emits at most ``k`` matches per query, regardless of how
    many duplicate vectors it contains.

    Rows with a null id are excluded, and duplicate ids count as one row. Other columns are
    ignored, and the result is empty if either input is empty. The job fails if a score in the
    result overflows int64.
    """
    search_tile = partial(_search_tile, k=k, slices=slices)
    window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_first("vec_id")
    )
    rank = F.count("vec_id").over(window.rowsBetween(Window.unboundedPreceding, -1)) + 1
    with Workspace() as workspace:
        vectors = workspace.store(vectors.select("vec_id", "vector"))
        queries = workspace.store(
            queries.select(col("vec_id").alias("query_id"), "vector")
        )
        num_parts = lit(queries.count() // tile_queries + 1)
        num_row_blocks = lit(vectors.count() // tile_rows + 1)
        rows = vectors.withColumn("row_block", _hash_bucket("vec_id", num_row_blocks))

        tile_keys = {
            "part": _hash_bucket("query_id", num_parts),
            "row_block": _explode_buckets(num_row_blocks),
        }
        top_entries = _scored(
            queries.withColumns(tile_keys | {"cutoff": lit(_LOWEST)}),
            rows.withColumn("part", _explode_buckets(num_parts)),
            partial(search_tile, choose=partial(_select_top_entries, k=k)),
        )
        top_entries = workspace.store(
            top_entries.withColumn("rank", rank).filter(col("rank") <= k)
        )
        hits = top_entries.dropna()
        pending_tiles = top_entries.filter("vec_id is null").select(
            "query_id", "row_block"
        )

        # The lowest of any k actual scores is a safe cutoff: the global k-th best cannot be lower.
        cutoffs = hits.filter(col("rank") == k).selectExpr(
            "query_id", "score as cutoff"
        )
        with_cutoffs = queries.join(cutoffs, "query_id", "left").withColumn(
            "cutoff", coalesce("cutoff", lit(_LOWEST))
        )
        part_counts = pending_tiles.groupBy("row_block").agg(
            ceil(F.count("*") / tile_queries).alias("parts")
        )
        pending_queries = pending_tiles.join(with_cutoffs, "query_id").join(
            part_counts, "row_block"
        )
        threshold_entries = _scored(
            pending_queries.withColumn("part", _hash_bucket("query_id", col("parts"))),
            rows.join(part_counts, "row_block").withColumn(
                "part", _explode_buckets(col("parts"))
            ),
            partial(search_tile, choose=_select_threshold_entries),
        )
        ranked = (
            threshold_entries.dropna()
            .union(hits.drop("rank"))
            .distinct()
            .withColumn("rank", rank.cast("int"))
        )
        overflow_error = raise_error(
            format_string("a score of %s does not fit 64 bits", "query_id")
        )
        score = when(F.abs("score") < _HIGHEST, col("score")).otherwise(overflow_error)
        top_k = ranked.filter(col("rank") <= k)
        return workspace.result(
            top_k.select("query_id", "rank", "vec_id", score.alias("score"))
        )
