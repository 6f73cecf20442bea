"""Exact Jaccard self-join, computed as the document-by-shingle matrix times its transpose.

Bounds derived from set sizes determine which blocks of the product can contain a similar pair (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only those are computed:

1. Drop single-entry columns, which add to no overlap. Most rows are then too short to match.
2. Group rows that are now identical into equivalence classes, each with one representative.
3. Apply prefix filtering: with the rarest columns first, similar rows share a prefix column. Its
   rows are assigned to the block of the row with the highest mean document frequency
   (``typicality``), so that many columns map to the same block.
4. Multiply each block in tiles of bounded size, and drop overlaps below the size-based threshold.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from perkmart.llm import batches, blocks
from perkmart.llm.corpus import Workspace, select_unique_documents
from perkmart.llm.set_products import (
    meets_jaccard_threshold,
    find_linked_pairs,
    find_spanning_edges,
)
from perkmart.operators.graph import connected_components
from perkmart.operators.joins import lookup_join

_ROW_SCHEMA = (
    "doc_id long, size long, columns array<long>, typicality double, likeness binary"
)


class JaccardJoin(NamedTuple):
    """Result of a Jaccard self-join, as equivalence classes and the similar pairs among them.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id in the class).
    Documents in a class are all similar to each other and overlap equally with any other document.
    ``pairs`` has ``class_id``, ``other_id`` (the greater id), ``overlap`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


class _RowBlock(blocks.Block):
    """A block of incidence matrix rows, finalized using each column's document frequency."""

    def __init__(self, docs: pa.Table, length: int, percent: int):
        sets = list(batches.iter_shingle_sets(docs["text"].combine_chunks(), length))
        self.ids = docs["doc_id"].to_numpy()
        self.percent = percent
        self.bounds = batches.lengths_to_offsets([len(shingles) for shingles in sets])
        self.keys = np.concatenate(sets)
        self.values = [np.ones(len(self.keys), np.int64)]

    def finish(self, doc_freqs: np.ndarray) -> pa.Table:
        sizes = np.diff(self.bounds)
        n_shared = np.diff(batches.lengths_to_offsets(doc_freqs > 1)[self.bounds])
        n_shared[100 * n_shared < self.percent * sizes] = 0
        columns = [self.keys[:0]]
        mean_freqs = np.zeros(len(sizes))
        fingerprints = [None] * len(sizes)
        for row in np.flatnonzero(n_shared):
            span = slice(*self.bounds[row : row + 2])
            columns.append(
                self.keys[span][
                    np.argsort(doc_freqs[span], kind="stable")[-n_shared[row] :]
                ]
            )
            mean_freqs[row] = doc_freqs[span].mean()
            if meets_jaccard_threshold(n_shared[row], 2 * sizes[row], self.percent):
                fingerprints[row] = xxhash.xxh3_128_digest(
                    columns[-1], seed=int(sizes[row])
                )
        entries = np.concatenate(columns).view(np.int64)
        return pa.table(
            {
                "doc_id": self.ids,
                "size": sizes,
                "columns": batches.list_array(
                    entries, batches.lengths_to_offsets(n_shared)
                ),
                "typicality": mean_freqs,
                "likeness": pa.array(fingerprints, pa.binary()),
            }
        )


class _IncidenceMatrix(NamedTuple):
    """The document-to-``node`` mapping, candidate nodes' shingle sets and their block assignments."""

    classes: DataFrame
    sets: DataFrame
    members: DataFrame


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per ``block`` and member ``node``, with the node's number of ``entries``."""
    prefix = (
        f"slice(columns, 1, int(size(columns) + 1 - ({percent} * size + 99) div 100))"
    )
    entries = sets.selectExpr(
        "*", f"posexplode({prefix}) as (place, column)"
    ).selectExpr(
        "column",
        "node",
        "size",
        "typicality",
        "size(columns) as entries",
        # Positional filter: the largest set this row can match if they share no earlier column.
        f"bigint(size(columns) - place) * {100 + percent} div {percent} - size as reach",
    )
    # For the smaller row of a similar pair, this bound is at least its own size.
    can_be_smaller = col("reach") >= col("size")
    bounds = entries.groupBy("column").agg(
        count("*").alias("height"),
        F.max("reach").alias("largest"),
        F.min(when(can_be_smaller, col("size"))).alias("smallest"),
        F.max(when(can_be_smaller, struct("typicality", "node")))["node"].alias(
            "block"
        ),
    )
    joined = lookup_join(
        entries, bounds.filter("height > 1").dropna(), "column", "inner"
    )
    candidates = joined.filter("reach >= smallest and size <= largest")
    return candidates.select("block", "node", "entries").distinct()


def _build_incidence_matrix(
    docs: DataFrame, percent: int, shingle_words: int, workspace: Workspace
) -> _IncidenceMatrix:
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = select_unique_documents(docs)
    block_factory = partial(_RowBlock, length=shingle_words, percent=percent)
    n_blocks = blocks.block_count(texts)
    rows = workspace.store(
        blocks.with_corpus_values(
            texts, n_blocks, block_factory, blocks.COUNT, _ROW_SCHEMA
        )
    )

    class_ids = (
        rows.dropna(subset="likeness")
        .groupBy("likeness")
        .agg(F.min("doc_id").alias("node"))
    )
    classes = lookup_join(
        rows.select("doc_id", "size", "likeness").dropna(), class_ids, "likeness"
    )
    singletons = rows.filter("likeness is null").selectExpr(
        "doc_id", "size", "doc_id as node"
    )
    classes = workspace.store(
        classes.select("doc_id", "size", "node").union(singletons)
    )

    representatives = classes.filter("doc_id = node").select("node")
    sets = (
        rows.filter("size(columns) > 0")
        .withColumnRenamed("doc_id", "node")
        .drop("likeness")
    )
    sets = workspace.store(sets.join(representatives, "node", "left_semi"))
    return _IncidenceMatrix(
        classes, sets, workspace.store(_assign_blocks(sets, percent))
    )


def find_similar_pairs(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> JaccardJoin:
    """Return all similar pairs of equivalence classes, along with the members of each class.

    Exact duplicates form one class. Near duplicates in different classes are listed pairwise. See
    :func:`find_similarity_components` for the matching rules.
    """
    with Workspace() as workspace:
        classes, sets, members = _build_incidence_matrix(
            docs, percent, shingle_words, workspace
        )
        pairs = find_linked_pairs(members, sets, percent)
        return JaccardJoin(
            workspace.result(classes.toDF("doc_id", "n_shingles", "class_id")),
            workspace.result(
                pairs.toDF("class_id", "other_id", "overlap", "similarity")
            ),
        )


def find_similarity_components(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    by its distinct shingles, compared as 64-bit hashes; a document with too few words becomes a
    single shingle. Two documents are connected if their exact Jaccard similarity is at least
    ``percent`` percent. A null text or one with no words has an empty set and matches nothing.

    Texts are never truncated. Rows with a null id are dropped, and rows with the same id are
    treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    with Workspace() as workspace:
        classes, sets, members = _build_incidence_matrix(
            docs, percent, shingle_words, workspace
        )
        components = connected_components(
            find_spanning_edges(members, sets, percent, workspace)
        )
        columns = (
            "doc_id",
            "size as n_shingles",
            "coalesce(component, node) as component_id",
        )
        return workspace.result(
            lookup_join(classes, components, "node").selectExpr(*columns)
        )
