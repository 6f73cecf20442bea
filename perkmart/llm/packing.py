"""Pack tokenised documents into fixed-length training sequences using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than a
sequence are split. Each task packs its own documents in pools of bounded size, so no shuffle is
needed and a failed task can simply be retried.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from perkmart.llm import batches
from perkmart.llm.tokenization import Transducer

_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class _Documents(NamedTuple):
    ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


class CapacityTree:
    """A max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.waiting: dict[int, list[int]] = {}

    def _set(self, remaining: int, value: int) -> None:
        largest = self.largest
        node = self.leaves + remaining
        while node and largest[node] != value:
            largest[node] = value
            value = max(value, largest[node ^ 1])
            node = node >> 1

    def put(self, remaining: int, seq_idx: int) -> None:
        self.waiting.setdefault(remaining, []).append(seq_idx)
        self._set(remaining, remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence as (remaining capacity, index), or None if none fits."""
        if self.largest[1] < required:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < required)
        remaining = node - self.leaves
        seq_idx = self.waiting[remaining].pop()
        if not self.waiting[remaining]:
            self._set(remaining, 0)
        return remaining, seq_idx


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the segment indices of each sequence. Equal-length segments keep their input order."""
    tree, sequences = CapacityTree(capacity), []
    for segment in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        remaining, seq_idx = tree.take(lengths[segment]) or (capacity, len(sequences))
        if seq_idx == len(sequences):
            sequences.append([])
        sequences[seq_idx].append(segment)
        if remaining > lengths[segment]:
            tree.put(remaining - lengths[segment], seq_idx)
    return sequences


def select_dtype(num_values: int) -> np.dtype:
    """Return the little-endian unsigned dtype used to store integers below ``num_values``."""
    return np.dtype("<u2" if num_values <= 1 << 16 else "<u4")


def _pack_pool(pool: list[_Documents], capacity: int, pad_id: int) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([part.ids for part in pool])
    doc_lengths = np.concatenate([part.lengths for part in pool])
    tokens = np.concatenate([part.tokens for part in pool])
    n_segments = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_segments)
    offsets = (
        np.arange(len(doc_idx)) - batches.lengths_to_offsets(n_segments)[doc_idx]
    ) * capacity
    lengths = np.minimum(doc_lengths[doc_idx] - offsets, capacity).tolist()
    starts = batches.lengths_to_offsets(lengths).tolist()

    sequences = best_fit_decreasing(lengths, capacity)
    input_ids = np.full((len(sequences), capacity), pad_id, tokens.dtype)
    position_ids = np.zeros(input_ids.shape, select_dtype(capacity))
    position_range = np.arange(capacity, dtype=position_ids.dtype)
    cu_seqlens = []
    for row, segments in enumerate(sequences):
        cu_seqlens.append([0])
        for segment in segments:
            dest = slice(cu_seqlens[-1][-1], cu_seqlens[-1][-1] + lengths[segment])
            input_ids[row, dest] = tokens[starts[segment] : starts[segment + 1]]
            position_ids[row, dest] = position_range[: lengths[segment]]
            cu_seqlens[-1].append(dest.stop)

    def serialize_rows(matrix: np.ndarray) -> pa.Array:
        return batches.binary_array(
            matrix, np.arange(len(matrix) + 1) * matrix.strides[0]
        )

    order = np.concatenate(sequences)
    row_offsets = batches.lengths_to_offsets(list(map(len, sequences)))
    return pa.record_batch(
        {
            "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
            "input_ids": serialize_rows(input_ids),
            "position_ids": serialize_rows(position_ids),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": batches.list_array(doc_ids.take(doc_idx[order]), row_offsets),
            "doc_offsets": batches.list_array(offsets[order], row_offsets),
        }
    )


def pack_sequences(
    docs: DataFrame,
    transducer: Transducer,
    length: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into rows of ``length`` tokens, each with a unique ``sequence_id``.

    ``input_ids`` and ``position_ids`` are serialised matrix rows; see :func:`as_matrix`. Positions
    reset to 0 for each segment, and ``cu_seqlens`` holds the cumulative segment lengths from 0 to
    ``n_tokens``. The rest is padded with the end token and position 0. ``doc_ids`` and
    ``doc_offsets`` map each segment to its source, so every document can be reconstructed.

    The end token is appended to each document, so an empty document yields just that token. Rows
    with null text are dropped. All others are packed, including duplicates and rows with a null id.

    Equal-length segments are placed in input row order. Other columns are ignored, and an empty
    input produces no sequences.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    shared_transducer = batches.share(docs.sparkSession, transducer)

    def pack_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model, pool = shared_transducer.value, []
        for chunk in batches.iter_chunks(record_batches):
            ids, offsets = model.encode(chunk["text"])
            tokens = np.insert(
                ids.astype(select_dtype(model.size)), offsets[1:], model.end_id
            )
            # Copy the ids so they don't keep the whole batch of texts in memory.
            doc_ids = chunk["doc_id"].take(np.arange(len(chunk)))
            pool.append(_Documents(doc_ids, np.diff(offsets) + 1, tokens))
            if sum(len(part.tokens) for part in pool) >= pool_tokens:
                yield _pack_pool(pool, length, model.end_id)
                pool = []
        if pool:
            yield _pack_pool(pool, length, model.end_id)

    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("text").isNotNull()
    )
    packed = batches.map_batches(texts, pack_partition, _SCHEMA)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences as Parquet to the new directory ``path`` and read them back.

    Row groups are kept small so that readers can load a few thousand sequences at a time.
    """
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(32 << 20),
    }
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a matrix for a training loop."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, _ = batches.flatten_bytes(column)
    itemsize = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(-1, length)
