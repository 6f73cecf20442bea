"""Build fill-in-the-middle (FIM) training examples by moving the middle of each text to its end.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts
are processed as UTF-8 bytes without decoding. Split points are chosen in tokens or code points and
mapped to byte offsets using a sparse index of the multibyte characters.
"""

import hashlib
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, make_valid_utf8, substring_index, when

from perkmart.llm import batches

UNITS = ("token", "character")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark an example's prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        nested = any(left in right for left, right in permutations(markers, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(markers, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                f"{markers} can run into one another, so no text could be restored"
            )


class SparseOffsetIndex:
    """Converts offsets between a coarse unit and a fine unit, such as code points and bytes.

    Only coarse units wider than one fine unit are stored, as a start offset and ``excess`` width.
    Between two such units, coarse and fine offsets differ by a constant.
    """

    def __init__(self, fine_starts: np.ndarray, excess: np.ndarray):
        self.excess_before = batches.lengths_to_offsets(excess)
        self.fine_starts = fine_starts
        self.coarse_starts = fine_starts - self.excess_before[:-1]

    def to_fine(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + self.excess_before[self.coarse_starts.searchsorted(offsets)]

    def to_coarse(self, offsets: np.ndarray) -> np.ndarray:
        """Invert :meth:`to_fine`. Offsets must fall on coarse unit boundaries."""
        return offsets - self.excess_before[self.fine_starts.searchsorted(offsets)]


def _find_multibyte_units(is_continuation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and excess widths of multibyte units, given a continuation byte mask."""
    edges = np.flatnonzero(np.diff(is_continuation, prepend=False, append=False))
    return edges[::2] - 1, edges[1::2] - edges[::2]


def build_character_index(data: np.ndarray) -> SparseOffsetIndex:
    """Build an index from code point offsets to UTF-8 byte offsets. It is empty for ASCII."""
    return SparseOffsetIndex(*_find_multibyte_units(data >> 6 == 2))


def _build_token_index(
    data: np.ndarray, offsets: np.ndarray, char_index: SparseOffsetIndex
) -> SparseOffsetIndex:
    """Build a token-to-code-point index. Only runs of ASCII letters form multi-character tokens."""
    is_letter = (data | np.uint8(32)) - np.uint8(97) < 26
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_letter[:-1] & is_letter[1:]
    is_continuation[offsets] = False
    starts, excess = _find_multibyte_units(is_continuation)
    return SparseOffsetIndex(char_index.to_coarse(starts), excess)


def _generate_seeded_draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Generate four pseudorandom integers per id, deterministic across runs and machines."""
    digests = (
        hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
        for doc_id in ids.to_pylist()
    )
    return (
        np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
    )


def _choose_formats(
    chunk: pa.RecordBatch,
    draws: np.ndarray,
    percent: int,
    spm_percent: int,
    sentinels: Sentinels,
) -> np.ndarray:
    texts = chunk["text"].fill_null("")
    ineligible = [chunk["doc_id"].is_null(), pc.equal(texts, "")]
    ineligible += [pc.match_substring(texts, marker) for marker in astuple(sentinels)]
    is_plain = np.any(
        [*map(np.asarray, ineligible), draws[:, 0] % 100 >= percent], axis=0
    )
    return np.select(
        [is_plain, draws[:, 1] % 100 < spm_percent], ["plain", "spm"], "psm"
    )


def _format_examples(
    texts: pa.Array, parts: pa.Array, formats: np.ndarray, sentinels: Sentinels
) -> pa.Array:
    """Render each text in its format. ``parts`` holds consecutive prefix, middle, suffix triples."""
    is_spm = formats == "spm"
    prefix_indices = 3 * np.arange(len(formats))
    prefix, suffix, middle = (marker.encode() for marker in astuple(sentinels))
    joined = pc.binary_join_element_wise(
        pc.if_else(is_spm, suffix, prefix),
        parts.take(prefix_indices + 2 * is_spm),
        pc.if_else(is_spm, prefix, suffix),
        parts.take(prefix_indices + 2 * ~is_spm),
        middle,
        parts.take(prefix_indices + 1),
        b"",
    )
    return pc.if_else(formats == "plain", texts, joined.cast(texts.type))


def transform(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str = "token",
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
) -> DataFrame:
    """Apply FIM to ``text`` and add ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    About ``percent`` percent of texts are split at two unit boundaries. A token is a run of ASCII
    letters or any other single code point. About ``spm_percent`` percent of the split texts use the
    ``spm`` format (suffix, prefix, middle) and the rest use ``psm``, with each part preceded by its
    sentinel. Split points and formats depend only on ``seed``, ``doc_id`` and the text, so
    duplicate rows produce identical output. If the split points coincide, the middle is empty.

    Unsampled texts, null or empty texts, texts containing a sentinel and rows with a null id use
    the ``plain`` format: the text is unchanged and both lengths are null. Invalid UTF-8 is replaced
    with U+FFFD. Texts are never truncated, other columns are preserved, and empty input returns no
    rows.
    """
    if unit not in UNITS:
        raise ValueError(f"texts are cut by {' or '.join(UNITS)}, not by {unit!r}")

    def transform_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = batches.flatten_bytes(chunk["text"])
        char_index = build_character_index(data)
        draws = _generate_seeded_draws(chunk["doc_id"], seed)
        unit_index = SparseOffsetIndex(*np.empty((2, 0), np.int64))
        if unit == "token":
            unit_index = _build_token_index(data, offsets, char_index)
        bounds = unit_index.to_coarse(char_index.to_coarse(offsets))
        counts = np.diff(bounds)
        splits = np.pad(np.sort(draws[:, :2] % (counts[:, None] + 1)), [(0, 0), (1, 0)])
        starts = unit_index.to_fine(bounds[:-1, None] + splits)
        parts = batches.binary_array(
            data, np.append(char_index.to_fine(starts), len(data))
        )
        formats = _choose_formats(chunk, draws[:, 2:], percent, spm_percent, sentinels)
        return [
            _format_examples(chunk["text"], parts, formats, sentinels),
            pa.array(counts),
            pa.array(formats),
            *(
                pa.array(lengths, mask=formats == "plain")
                for lengths in np.diff(starts).T
            ),
        ]

    schema = (
        "text string, n_units long, form string, prefix_chars long, middle_chars long"
    )
    sanitized_docs = docs.withColumn("text", make_valid_utf8("text"))
    return batches.add_columns(
        sanitized_docs, schema, transform_chunk, also_reads=["doc_id"]
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the transformed ``text`` and its ``form``."""

    def extract_between(text: Column, start: str, end: str) -> Column:
        return substring_index(substring_index(text, start, -1), end, 1)

    head, middle = (substring_index("text", sentinels.middle, side) for side in (1, -1))
    prefix = extract_between(head, sentinels.prefix, end=sentinels.suffix)
    suffix = extract_between(head, sentinels.suffix, end=sentinels.prefix)
    restored = concat(prefix, middle, suffix)
    return when(col("form") == "plain", col("text")).otherwise(restored)
