"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

The signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation"
(2022). Buckets are neither expanded into all pairs nor capped in size:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against the hub of each of its buckets. This connects a near-duplicate
   group of any size with a few comparisons per member.
3. Buckets that still span multiple components are resolved exactly, considering only nodes that
   share enough shingles with other components to meet the threshold. A node outside the main
   component is compared with progressively more nodes until its first match connects it.
"""

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    size,
    struct,
)

from perkmart.llm import batches
from perkmart.llm.corpus import Workspace, select_unique_documents
from perkmart.llm.set_products import find_spanning_edges
from perkmart.operators.graph import connected_components
from perkmart.operators.joins import lookup_join, semi_join

_UNIVERSE_BITS = 21
_SHINGLE_BATCH_SIZE = 256


class CirculantMinHash:
    """MinHash that permutes shingles once, then hashes with circular shifts of a second permutation."""

    def __init__(self, bands: int, rows_per_band: int, seed: int):
        rng = np.random.default_rng(seed)
        self.size = bands * rows_per_band
        self.scatter, permutation = (
            rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
            for _ in range(2)
        )
        self.circle = np.concatenate([permutation, permutation[: self.size - 1]])
        self.band_weights = rng.integers(
            1 << 64, size=(bands, rows_per_band), dtype=np.uint64
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        # Row p of this view holds the value at position p for each shift of the second permutation.
        shifts = sliding_window_view(self.circle, self.size)
        signatures = np.full((len(sets), self.size), 1 << _UNIVERSE_BITS, np.int32)
        for signature, shingles in zip(signatures, sets):
            positions = self.scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                )
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each set."""
        bands = (
            self.signatures(sets)
            .astype(np.uint64)
            .reshape(-1, *self.band_weights.shape)
        )
        return ((bands + np.uint64(1)) * self.band_weights).sum(axis=2).view(np.int64)


def _compute_sketches(
    texts: DataFrame, minhash: CirculantMinHash, shingle_words: int
) -> DataFrame:
    shared_minhash = batches.share(texts.sparkSession, minhash)

    def sketch_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        sets = list(batches.iter_shingle_sets(chunk["text"], shingle_words))
        buckets = shared_minhash.value.buckets(sets)
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            batches.list_array(
                buckets.ravel(), np.arange(len(sets) + 1) * buckets.shape[1]
            ),
        ]

    schema = "size long, fingerprint binary, buckets array<long>"
    return batches.add_columns(texts, schema, sketch_chunk, keep_source=False)


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(chunk: pa.RecordBatch) -> list[pa.Array]:
        sets = list(batches.iter_shingle_sets(chunk["text"], shingle_words))
        offsets = batches.lengths_to_offsets([len(shingles) for shingles in sets])
        return [batches.list_array(np.concatenate(sets).view(np.int64), offsets)]

    return batches.add_columns(
        texts, "shingles array<long>", extract_shingles, keep_source=False
    )


def _find_shared_buckets(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``crowd`` (node count) for multi-node buckets."""
    node_sketches = sketches.withColumnRenamed("doc_id", "node").join(
        nodes, "node", "left_semi"
    )
    members = node_sketches.select(explode("buckets").alias("bucket"), "node", "size")
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup_join(members, bucket_sizes, "bucket", "inner")


def _attach_bucket_hubs(members: DataFrame) -> DataFrame:
    """Join non-hub members to their bucket's ``hub``.

    The hub is the node with the largest total bucket size across all bands.
    """
    node_totals = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    rank = struct("company", bitwise_not("node").alias("age"))
    hub = max_by(struct(col("node").alias("hub"), col("size").alias("hub_size")), rank)
    hubs = members.join(node_totals, "node").groupBy("bucket").agg(hub.alias("best"))
    return lookup_join(
        members, hubs.select("bucket", "best.*"), "bucket", "inner"
    ).filter("node != hub")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``src``, ``dst``) pairs whose exact Jaccard similarity is at least ``percent``."""
    joined = lookup_join(pairs.distinct(), sets.toDF("src", "ours"), "src", "inner")
    joined = lookup_join(joined, sets.toDF("dst", "theirs"), "dst", "inner")
    overlap = size(array_intersect("ours", "theirs")).cast("long")
    total_size = size("ours").cast("long") + size("theirs")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "src", "dst"
    )


def _add_component_label(
    df: DataFrame, components: DataFrame, node_column: str, label_column: str
) -> DataFrame:
    """Add each node's component ID as ``label_column``. Isolated nodes use their own ID."""
    joined = lookup_join(df, components.toDF(node_column, label_column), node_column)
    return joined.withColumn(label_column, coalesce(label_column, node_column))


def _find_unresolved_members(
    non_hub_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-hub members of buckets where those members span multiple components."""
    labelled = _add_component_label(non_hub_members, components, "node", "component")
    bucket_status = labelled.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("open")
    )
    return semi_join(labelled, bucket_status.filter("open"), "bucket")


def _reaches(unresolved: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node`` and ``reach``, the largest set size it could match in another component.

    Only shingles that also occur in another component can contribute to such a match.
    """
    nodes = unresolved.select("node", "size", "component").distinct()
    shingles = nodes.join(sets, "node").withColumn("shingle", explode("shingles"))
    shingle_status = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("foreign")
    )
    shared_shingles = lookup_join(
        shingles.drop("shingles"),
        shingle_status.filter("foreign"),
        "shingle",
        "left_semi",
    )
    shared_counts = shared_shingles.groupBy("node", "size").agg(
        count("*").alias("foreign")
    )
    max_match_size = expr(f"foreign * {100 + percent} div {percent} - size").alias(
        "reach"
    )
    return shared_counts.filter(100 * col("foreign") >= percent * col("size")).select(
        "node", max_match_size
    )


def _find_merge_candidates(eligible: DataFrame) -> DataFrame:
    """Return nodes that could match another component in a bucket, keyed by its ``block``."""
    bucket_stats = eligible.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        (F.min("component") != F.max("component")).alias("open"),
    )
    unresolved = lookup_join(eligible, bucket_stats.filter("open"), "bucket", "inner")
    candidates = unresolved.filter("reach >= smallest")
    return candidates.selectExpr(
        "block", "node", "component", "size as entries"
    ).distinct()


def _compute_components(
    members: DataFrame, sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    non_hub_members = workspace.store(_attach_bucket_hubs(members))
    size_filter = f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)"
    hub_pairs = non_hub_members.filter(size_filter).select("node", "hub")
    edges = workspace.store(_verify_pairs(hub_pairs.toDF("src", "dst"), sets, percent))
    components = workspace.store(connected_components(edges))

    unresolved = workspace.store(_find_unresolved_members(non_hub_members, components))
    eligible = unresolved.join(_reaches(unresolved, sets, percent), "node")
    candidates = workspace.store(
        _find_merge_candidates(
            workspace.store(_add_component_label(eligible, components, "hub", "block"))
        )
    )
    sparse_rows = sets.selectExpr(
        "node", "bigint(size(shingles)) as size", "shingles as columns"
    )
    extra_edges = find_spanning_edges(candidates, sparse_rows, percent, workspace)
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components))


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    bands: int = 50,
    rows_per_band: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    by its set of shingles, or by one shingle of all its words if it is too short. Documents are
    linked if the exact Jaccard similarity of their sets is at least ``percent``. ``component_id``
    is the smallest ID in the connected component, and that document is flagged as ``kept``. Text
    that is null or has no words produces an empty set and matches nothing.

    With the default bands, the false negative rate is about 1e-6 for a pair at the threshold and
    2e-9 at 80% similarity. Use more or shorter bands for a lower threshold.

    Texts are never truncated. Rows with a null ID are dropped and the rest are deduplicated by ID.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_unique_documents(docs)
    with Workspace() as workspace:
        minhash = CirculantMinHash(bands, rows_per_band, seed)
        sketches = workspace.store(_compute_sketches(texts, minhash, shingle_words))
        non_empty = sketches.filter("size > 0")
        representatives = non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        doc_nodes = lookup_join(
            sketches.drop("buckets"), representatives, "fingerprint"
        ).drop("fingerprint")
        doc_nodes = workspace.store(doc_nodes)

        nodes = doc_nodes.filter("node = doc_id").select("node")
        members = workspace.store(_find_shared_buckets(sketches, nodes))
        # Candidates grow with the corpus, so always use a shuffle join to fetch their texts.
        candidates = members.select("node").distinct().hint("shuffle_hash")
        sets = workspace.store(
            _compute_shingle_sets(
                texts.toDF("node", "text").join(candidates, "node"), shingle_words
            )
        )

        doc_nodes = doc_nodes.withColumn("node", coalesce("node", "doc_id"))
        labelled = _add_component_label(
            doc_nodes,
            _compute_components(members, sets, percent, workspace),
            "node",
            "group",
        )
        return workspace.result(
            labelled.select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("group").alias("component_id"),
                (col("doc_id") == col("group")).alias("kept"),
            )
        )
