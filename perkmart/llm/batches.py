"""Arrow batch utilities for text: size-bounded chunking, tokenization and shingle hashing."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about 2 MB of ``column`` each. Rows are never split."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting memory use outside the JVM heap.

    Sets the Arrow batch limit to 4 MB unless the session already configures one. Python workers
    are reused across operators, so unused memory is released at the end of each task.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def add_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    source: str = "text",
    keep_source: bool = True,
    also_reads: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each chunk of ``source``."""
    added_schema = StructType.fromDDL(schema)
    dropped = {name.lower() for name in added_schema.names} | (
        set() if keep_source else {source}
    )
    retained_indices = [
        index for index, name in enumerate(rows.columns) if name.lower() not in dropped
    ]
    # Spark cannot pass every column name to Python, so passthrough columns get positional aliases.
    input_cols = {source, *also_reads}
    aliased_df = rows.toDF(
        *(n if n in input_cols else f"_{i}" for i, n in enumerate(rows.columns))
    )
    output_schema = StructType(
        [*(aliased_df.schema[index] for index in retained_indices), *added_schema]
    )
    output_cols = output_schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, source):
            yield pa.record_batch(
                [*map(chunk.column, retained_indices), *compute(chunk)], output_cols
            )

    result_df = map_batches(aliased_df, append_columns, output_schema)
    return result_df.toDF(
        *(rows.columns[index] for index in retained_indices), *added_schema.names
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. Workers reuse it, and its caches, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


class BoundedCache(dict):
    """A memoization cache that is cleared when full and does not store long keys."""

    def __init__(self, function: Callable, capacity: int = 200_000):
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.capacity:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and byte offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between ``offsets`` into one binary value, which Spark transfers cheaply."""
    return binary_array(np.ascontiguousarray(values), offsets * values.itemsize)


def unpack_array(values: pa.Array, kind: type) -> np.ndarray:
    """Unpack a column created by :func:`packed` into a flat array of dtype ``kind``."""
    return flatten_bytes(values)[0].view(kind)


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order, distinct values and group offsets of non-negative keys."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    sorted_keys = keys[order].astype(np.int64)
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return order, sorted_keys[group_starts], np.append(group_starts, len(order))


def rows_to_bytes(matrix: np.ndarray) -> np.ndarray:
    """View each row as one byte string, so it can be copied, compared or sorted as a unit."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"S{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & (data - np.uint8(9) > 4)


def digit_mask(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(48) < 10


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ASCII letters, ASCII digits and non-ASCII characters.

    Excludes the whitespace, punctuation and symbol blocks U+0080-00BF and U+2000-2FFF.
    """
    mask = digit_mask(data) | ((data | np.uint8(32)) - np.uint8(97) < 26) | (data > 127)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
        mask[positions[positions < len(data)]] = False
    return mask


def between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the bytes whose two neighbours are both set in ``mask`` and in the same text."""
    enclosed = np.zeros(len(mask) + 1, bool)
    enclosed[1:-2] = mask[:-2] & mask[2:]
    enclosed[offsets] = enclosed[offsets - 1] = False
    return enclosed[:-1]


def find_word_boundaries(
    offsets: np.ndarray, word_mask: np.ndarray, split_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of ``word_mask`` bytes.

    Runs are split at text boundaries and before each byte set in ``split_mask``.
    """
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    if split_mask is not None:
        continues_word[:-1] &= ~split_mask
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


class Words:
    """A tokenized chunk of texts. Words are runs of ``word_mask``, split before ``split_mask``.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` holds the words from
    ``bounds[i]`` to ``bounds[i + 1]``. Words are dictionary-encoded as ``codes`` into
    ``vocabulary``, so Python processes each distinct word only once.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word_mask: np.ndarray,
        split_mask: np.ndarray | None = None,
    ):
        self.starts, self.ends = find_word_boundaries(offsets, word_mask, split_mask)
        self.bounds = np.searchsorted(self.starts, offsets)
        words = binary_array(
            data[word_mask], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def values(self, function: Callable[[bytes], int]) -> np.ndarray:
        """Map each word to a uint64, calling ``function`` once per distinct word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(function, distinct_words), np.uint64)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into order-sensitive 64-bit hashes."""
    combined = hashes[0].astype(np.uint64)
    for next_hash in hashes[1:]:
        combined *= _HASH_MULTIPLIER
        combined += next_hash
    return combined


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash so that any subset of its bits can serve as a shorter hash."""
    mixed = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive words."""
    count = max(len(hashes) - length + 1, 0)
    return combine_hashes(
        *(hashes[offset : offset + count] for offset in range(length))
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the ASCII-lowercased, whitespace-delimited words, and per-text offsets.

    Hashing is vectorized across words, eight bytes at a time. Only very long words are hashed
    individually.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_boundaries(offsets, non_whitespace_mask(data))
    padded = data.tobytes().lower() + bytes(8)
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        block = blocks[starts[pending] + byte_offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - byte_offset, mode="clip"
        )
        hashes[pending] = mix_hashes(
            mix_hashes(hashes[pending] ^ block) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes, starts.searchsorted(offsets)


def iter_shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    hashes, offsets = hash_words(texts)
    windows = hash_windows(hashes, length)
    for start, end in pairwise(offsets.tolist()):
        if end - start < length:
            yield hash_windows(hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(windows[start : end - length + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def byte_to_char_offsets(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Convert the UTF-8 byte offsets in ``places`` to code point offsets."""
    return places - np.searchsorted(np.flatnonzero(data >> 6 == 2), places)
