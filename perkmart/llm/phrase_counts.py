"""Compute exact word and phrase (n-gram) counts for a corpus, per language.

Each task aggregates counts in a HAT-trie, with one key per word: the language plus the longest
phrase starting at that word. A phrase's count is then the sum over its subtree. When the trie
exceeds its memory limit, whole subtrees are spilled as sorted runs, partitioned by prefix, and
merged with the runs from all other tasks. Runs store the words themselves, so hash collisions
cannot affect the counts.

A subtree's prefix is a language and two words. To limit skew, a hot prefix that is too frequent for
one partition is split into one subtree per following word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    substr,
    substring_index,
    unhex,
)

from perkmart.llm import batches
from perkmart.llm.corpus import get_shuffle_partitions, text_bytes
from perkmart.llm.hat_trie import HatTrie

# Punctuation and line breaks end a phrase; spaces and tabs only separate its words.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))

_TRIE_BYTES = 40 << 20
_VOCABULARY_ENTRY_BYTES = 120
_TEXT_BYTES_PER_PARTITION = 4 << 20
_MERGE_BYTES = 32 << 20
_SUBTREE_DEPTH = 3
# The count above which a hot prefix is split, and the equivalent threshold in the sample.
_CROWDED_COUNT, _SAMPLED_COUNT = 1_000_000, 20
_RUN_SCHEMA = "partition int, words binary, shared binary, depths binary, counts binary"


class Run(NamedTuple):
    """Sorted keys of indices into a sorted ``vocabulary``, whose empty first word pads short keys.

    A key only contributes to prefixes within its subtree: those with at least ``depths`` columns.
    """

    vocabulary: pa.Array
    keys: np.ndarray
    counts: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, keys: np.ndarray, counts: np.ndarray, depths: np.ndarray
    ) -> "Run":
        """Build a run from keys that index ``words``. The stable sort merges presorted ranges."""
        word_order = pc.sort_indices(words).to_numpy()
        keys = np.argsort(word_order).astype(np.int32)[keys]
        key_order = np.argsort(batches.rows_to_bytes(keys.astype(">u4")), kind="stable")
        return cls(words.take(word_order), keys, counts, depths).take(key_order)

    def take(self, indexer: np.ndarray) -> "Run":
        return Run(
            self.vocabulary,
            self.keys[indexer],
            self.counts[indexer],
            self.depths[indexer],
        )

    def shared(self) -> np.ndarray:
        """Return the length of each key's longest common prefix (LCP) with the previous key."""
        lcp = np.zeros(len(self.keys), np.uint8)
        matches = True
        for column in self.keys.T:
            matches = matches & (column[1:] == column[:-1])
            lcp[1:] += matches
        return lcp


def _serialize_run(run: Run, partitions: np.ndarray) -> pa.RecordBatch:
    """Serialise a run to one row per partition, with prefix-compressed keys."""
    order, partition_ids, bounds = batches.group_indices(partitions)
    run = run.take(order)
    lcp, width = run.shared(), run.keys.shape[1]
    lcp[bounds[:-1]] = 0
    words = run.vocabulary.take(run.keys[np.arange(width) >= lcp[:, None]])
    word_lists = batches.list_array(
        words, batches.lengths_to_offsets(width - lcp)[bounds]
    )
    arrays = {"shared": lcp, "depths": run.depths, "counts": run.counts}
    return pa.record_batch(
        {
            "partition": partition_ids.astype(np.int32),
            "words": pc.binary_join(word_lists, b" "),
            **{name: batches.packed(values, bounds) for name, values in arrays.items()},
        }
    )


def _merge_serialized_runs(rows: list[pa.RecordBatch], width: int) -> Run:
    """Merge a partition's serialised runs into one run, summing the counts of duplicate keys."""
    runs = pa.concat_batches(rows)
    suffix_words = pc.split_pattern(runs["words"], " ").flatten()
    words = pa.concat_arrays(
        [pa.array([b""], suffix_words.type), suffix_words]
    ).dictionary_encode()
    is_suffix = (
        np.arange(width) >= batches.unpack_array(runs["shared"], np.uint8)[:, None]
    )
    word_positions = np.zeros(is_suffix.shape, np.int32)
    word_positions[is_suffix] = np.arange(1, len(words), dtype=np.int32)
    run = Run.of(
        words.dictionary,
        words.indices.to_numpy()[np.maximum.accumulate(word_positions)],
        batches.unpack_array(runs["counts"], np.int64),
        batches.unpack_array(runs["depths"], np.uint8),
    )
    group_starts = np.flatnonzero(run.shared() < width)
    return run.take(group_starts)._replace(
        counts=np.add.reduceat(run.counts, group_starts)
    )


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _spill_trie(
    trie: HatTrie, words: list[bytes], hot_prefixes: np.ndarray, partitions: int
):
    """Yield serialised runs for all subtrees, plus the totals of their ancestor prefixes."""
    keys, counts = trie.entries()
    run = Run.of(
        pa.array(words, pa.binary()), keys, counts, np.ones(len(keys), np.uint8)
    )
    hashes = _hash_words(run.vocabulary.to_pylist())

    def partition_by_prefix(entries: Run, prefix_hashes: np.ndarray) -> pa.RecordBatch:
        return _serialize_run(
            entries, batches.mix_hashes(prefix_hashes) % np.uint64(partitions)
        )

    for depth in range(1, trie.width + 1):
        run = run.take(np.flatnonzero(run.keys[:, depth - 1]))
        run.depths[:] = depth
        prefix_hashes = batches.combine_hashes(
            *(hashes[column] for column in run.keys.T[:depth])
        )
        if depth >= _SUBTREE_DEPTH:
            should_split = np.isin(prefix_hashes, hot_prefixes) & (depth < trie.width)
            yield partition_by_prefix(
                run.take(~should_split), prefix_hashes[~should_split]
            )
            run, prefix_hashes = run.take(should_split), prefix_hashes[should_split]
        group_starts = np.flatnonzero(run.shared() < depth)
        totals = run.take(group_starts)._replace(
            counts=np.add.reduceat(run.counts, group_starts)
        )
        totals.keys[:, depth:] = 0
        yield partition_by_prefix(totals, prefix_hashes[group_starts])


def _build_phrase_keys(
    chunk: pa.RecordBatch, ids: dict[bytes, int], max_words: int
) -> np.ndarray:
    """Build one key per word from the ids of its text's label, the word and the following words.

    Positions past the end of the word's segment are padded with 0.
    """
    data, offsets = batches.flatten_bytes(chunk["text"])
    words = batches.Words(batches.ascii_lower(data), offsets, _IN_WORD[data])
    breaks = np.sort(np.append(np.flatnonzero(_ENDS_PIECE[data]), offsets))
    segments = breaks.searchsorted(words.starts, "right")
    word_ids = words.values(ids.__getitem__)
    keys = np.zeros((len(word_ids), 1 + max_words), np.int32)
    keys[:, 0] = np.repeat(
        [ids[label] for label in chunk["label"].to_pylist()], np.diff(words.bounds)
    )
    for shift in range(min(max_words, len(word_ids))):
        end = len(word_ids) - shift
        keys[:end, 1 + shift] = word_ids[shift:] * (segments[shift:] == segments[:end])
    return keys


def _build_runs(
    texts: DataFrame, max_words: int, hot_prefixes: np.ndarray, partitions: int
) -> DataFrame:
    def count_and_spill(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = batches.iter_chunks(rows)
        exhausted = False
        while not exhausted:
            trie = HatTrie(1 + max_words)
            ids = defaultdict(count(1).__next__, {b"": 0})
            for chunk in chunks:
                keys = _build_phrase_keys(chunk, ids, max_words)
                trie.add(keys, np.ones(len(keys), np.int64))
                vocabulary_bytes = sum(map(len, ids)) + _VOCABULARY_ENTRY_BYTES * len(
                    ids
                )
                if max(trie.memory(), vocabulary_bytes) > _TRIE_BYTES:
                    break
            else:
                exhausted = True
            yield from _spill_trie(trie, list(ids), hot_prefixes, partitions)

    return batches.map_batches(texts, count_and_spill, _RUN_SCHEMA)


def _iter_frequent_prefixes(run: Run, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the decoded prefixes whose subtrees have at least ``min_count`` occurrences."""
    lcp = run.shared()
    for depth in range(1, run.keys.shape[1] + 1):
        group_starts = np.flatnonzero(lcp < depth)
        totals = np.add.reduceat(run.counts * (run.depths <= depth), group_starts)
        mask = (totals >= min_count) & (run.keys[group_starts, depth - 1] > 0)
        words = run.vocabulary.take(run.keys[group_starts[mask], :depth].ravel())
        paths = pc.binary_join(
            batches.list_array(words, np.arange(mask.sum() + 1) * depth), b" "
        )
        n_words = np.full(len(paths), depth - 1, np.int32)
        yield pa.record_batch(
            {"path": paths, "n_words": n_words, "count": totals[mask]}
        )


def _count_paths(
    texts: DataFrame, max_words: int, min_count: int, split_crowded: bool
) -> DataFrame:
    """Return ``path`` (a label and its words, space-separated), ``n_words`` and ``count``."""
    total_bytes = text_bytes(texts)
    partitions = max(
        ceil(total_bytes / _TEXT_BYTES_PER_PARTITION), get_shuffle_partitions(texts)
    )
    hot_prefixes = (
        _find_hot_prefixes(texts, max_words)
        if split_crowded
        else np.empty(0, np.uint64)
    )

    def split_by_partition(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bounds = np.flatnonzero(np.diff(batch["partition"], prepend=-1, append=-1))
            yield from (batch[start:end] for start, end in pairwise(bounds.tolist()))

    def merge_runs(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_partition(rows), lambda batch: batch["partition"][0]
        ):
            buffer, pending_bytes = [], 0
            for batch in group:
                buffer.append(batch)
                pending_bytes += batch.nbytes
                if pending_bytes > max(_MERGE_BYTES, buffer[0].nbytes):
                    run = _merge_serialized_runs(buffer, 1 + max_words)
                    buffer = [_serialize_run(run, np.zeros(len(run.keys), np.uint8))]
                    pending_bytes = 0
            yield from _iter_frequent_prefixes(
                _merge_serialized_runs(buffer, 1 + max_words), min_count
            )

    runs = _build_runs(texts, max_words, hot_prefixes, partitions)
    sorted_runs = runs.repartition("partition").sortWithinPartitions("partition")
    return batches.map_batches(
        sorted_runs, merge_runs, "path binary, n_words int, count long"
    )


def _find_hot_prefixes(texts: DataFrame, max_words: int) -> np.ndarray:
    """Return the hashes of the prefixes to split: at most about one per million words per length.

    They are estimated from a sample, which only affects partitioning and never the counts.
    """
    sample = texts.sample(min(_SAMPLED_COUNT / _CROWDED_COUNT, 1.0), seed=1)
    frequent = _count_paths(sample, max_words - 1, _SAMPLED_COUNT, split_crowded=False)
    paths = (
        frequent.filter(col("n_words") + 1 >= _SUBTREE_DEPTH)
        .toArrow()["path"]
        .to_pylist()
    )
    hashes = [
        batches.combine_hashes(*_hash_words(path.split(b" "))[:, None])[0]
        for path in paths
    ]
    return np.array(hashes, np.uint64)


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 1) -> DataFrame:
    """Count phrases per language, keeping those that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``.

    Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces and tabs,
    with A-Z lowercased. A phrase is up to ``max_words`` consecutive words of one segment, joined by
    spaces. Overlapping occurrences are all counted. The empty phrase holds the total word count for
    its language.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, and long texts are never
    truncated. Rows are not deduplicated. Other columns are ignored, and an empty input produces no
    rows.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be at least 1")
    # Hex-encode the language so that any value forms a single word.
    label = concat(lit("#"), F.hex(coalesce(col("lang").cast("string"), lit("und"))))
    texts = docs.select(label.cast("binary").alias("label"), col("text").cast("binary"))
    counts = _count_paths(
        texts, max_words, min_count, split_crowded=max_words >= _SUBTREE_DEPTH
    )
    path = col("path").cast("string")
    return counts.select(
        unhex(substr(substring_index(path, " ", 1), lit(2)))
        .cast("string")
        .alias("lang"),
        expr("substring_index(string(path), ' ', -n_words)").alias("phrase"),
        "n_words",
        "count",
    )
