"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Numbers, names and units are *slots*. A text's template replaces each slot with a placeholder for
its type. Sliding windows over the template and over the verbatim words are hash-joined with the
benchmark's windows. A template match counts only if its slot bindings are consistent across the
occurrence. Very short items and items that are mostly slots would match any prose or numeric table,
so they count only when they appear as complete sentences or lines.

A substitution can change the word count, e.g. "Tom" to "Mary Ann", so a second template collapses
each run of same-type slots into one placeholder. The first template is still needed because
collapsing a run can absorb an unrelated adjacent slot.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    getbit,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from perkmart.llm import batches
from perkmart.llm.corpus import Workspace, select_unique_documents

WINDOW_WORDS = 8

# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed and money. Plurals ending in "s" also match.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches foot feet ft yard mile mg g kg gram kilogram tonne ton ounce oz pound lb ml l milliliter
    millilitre liter litre cup pint gallon second minute hour day week month year mph kph dollar
    cent euro yen rupee usd eur gbp percent degree""".split()
)
# Words that often start a sentence or question, so they are not treated as names when capitalised.
SENTENCE_STARTERS = frozenset(
    """a after all an and answer are as at before but by calculate can did do does each every find
    for from given he her his how i if in is it its let of on question she so suppose that the their
    then there these they this to was we what when where which who why with you""".split()
)

# Code point ranges of scripts written without spaces, including their punctuation.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts, Buginese
    (0x1B00, 0x1B7F),  # Balinese
    (0x3000, 0xA4CF),  # Kana, Bopomofo, Han, Yi
    (0xA980, 0xA9FF),  # Javanese
    (0xF900, 0xFAFF),  # Han
    (0xFE10, 0xFE6F),  # Vertical and small punctuation
    (0xFF00, 0xFFEF),  # Full-width and half-width forms
    (0x20000, 0x3FFFF),  # Han
)

# Weights in tenths of a word: a full word, a syllabic or ideographic character, and a letter
# (e.g. Thai).
_WORD, _SYLLABLE, _LETTER = 10, 5, 2
# Sentence and line terminators, plus the UTF-8 lead bytes of full-width punctuation.
_ENDS_SENTENCE = np.isin(np.arange(256), [*b".!?:\n", 0xE3, 0xEF])

_PLAIN, _NUMBER, _NAME, _UNIT = range(4)
_JOINS, _STANDS_ALONE, _SEPARATES = range(3)
_KIND_BITS = 3
_PLACEHOLDER_HASHES = np.array(
    [
        xxhash.xxh3_64_intdigest(kind)
        for kind in (b"plain", b"number", b"name", b"unit")
    ],
    np.uint64,
)
_READINGS, _VERBATIM = range(3), 0
# The key filter's bitmap has 2^20 64-bit words, regardless of benchmark size.
_WORD_SHIFT, _BIT_SHIFT = 44, 38
_WINDOW_SCHEMA = (
    "id long, words int, reading int, position int, length int, first_word int, last_word int, "
    "slot_bits int, opens boolean, closes boolean, key long, slots array<long>"
)
_WindowFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class _Tokens(NamedTuple):
    """One tokenization of a chunk. Token ``i`` spans words ``edges[i]`` up to ``edges[i + 1]``."""

    hashes: np.ndarray
    is_slot: np.ndarray
    values: np.ndarray
    edges: np.ndarray


def _encode_word(spelling: bytes) -> int:
    """Return a word's case-insensitive hash, with its kind stored in the lowest bits."""
    word = spelling.decode(errors="replace")
    folded = word.casefold()
    if word[0].isdigit() or folded in NUMBER_WORDS:
        kind = _NUMBER
    elif folded in UNITS or (folded.endswith("s") and folded[:-1] in UNITS):
        kind = _UNIT
    else:
        kind = (
            _NAME if word[0].isupper() and folded not in SENTENCE_STARTERS else _PLAIN
        )
    return xxhash.xxh3_64_intdigest(folded.encode()) & ~_KIND_BITS | kind


def _classify_character(spelling: int) -> int:
    """Return a character's word segmentation role, given its UTF-8 bytes as a big-endian int."""
    character = spelling.to_bytes(4, "big").lstrip(b"\0").decode(errors="replace")[0]
    if not any(low <= ord(character) <= high for low, high in UNSPACED_SCRIPT_RANGES):
        return _JOINS
    if unicodedata.category(character)[0] in "PSZ":
        return _SEPARATES
    is_latin = unicodedata.normalize("NFKC", character).isascii()
    return _JOINS if is_latin or character.isdecimal() else _STANDS_ALONE


def _find_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and segmentation role of each three- or four-byte character."""
    starts = np.flatnonzero(data >= 0xE0)
    widths = 3 + (data[starts] >= 0xF0)
    packed = data.take(starts[:, None] + np.arange(4), mode="clip").view(">u4")[:, 0]
    unique_chars, inverse = np.unique(packed >> 8 * (4 - widths), return_inverse=True)
    roles = np.fromiter(map(_classify_character, unique_chars.tolist()), np.uint8)
    return starts, np.minimum(starts + widths, len(data)), roles[inverse]


def _words(data: np.ndarray, offsets: np.ndarray) -> batches.Words:
    """Split text into alphanumeric words. ``1,000.5`` is one word and ``5kg`` is two.

    In scripts written without spaces, each character is a word.
    """
    digit = batches.digit_mask(data)
    separator = ((data == ord(".")) | (data == ord(","))) & batches.between(
        digit, offsets
    )
    after_number = np.append(False, digit)[:-1] & ~digit & ~separator
    in_word = batches.alphanumeric_mask(data) | separator
    splits = np.append(after_number, False)
    starts, ends, roles = _find_wide_characters(data)
    splits[starts[roles == _STANDS_ALONE]] = splits[ends[roles == _STANDS_ALONE]] = True
    for byte_index in range(4):
        in_word[np.minimum(starts + byte_index, ends - 1)[roles == _SEPARATES]] = False
    return batches.Words(data, offsets, in_word, splits[:-1])


def _get_word_weight(spelling: bytes) -> int:
    word = spelling.decode(errors="replace")
    if (
        len(word) > 1
        or _classify_character(int.from_bytes(word.encode())) != _STANDS_ALONE
    ):
        return _WORD
    return _LETTER if unicodedata.east_asian_width(word) == "N" else _SYLLABLE


def _compute_word_weights(chunk: pa.RecordBatch) -> list[pa.Array]:
    words = _words(*batches.flatten_bytes(chunk["text"]))
    return [
        batches.list_array(
            words.values(_get_word_weight).astype(np.int32), words.bounds
        )
    ]


def _sentence_start_mask(data: np.ndarray, words: batches.Words) -> np.ndarray:
    """Flag the words that start a text, line or sentence, plus the position after the last word."""
    marks = np.flatnonzero(_ENDS_SENTENCE[data])
    is_start = np.zeros(len(words.starts) + 1, bool)
    next_word = words.starts.searchsorted(marks, "right")
    is_start[next_word[np.append(0, words.ends)[next_word] <= marks]] = is_start[
        words.bounds
    ] = True
    return is_start


def _build_tokenizations(
    data: np.ndarray, words: batches.Words, encoded: np.ndarray
) -> list[_Tokens]:
    """Build the verbatim, template and collapsed-template (one slot per run) tokenizations.

    Words in a run are separated by a single whitespace character or hyphen. A name is identified by
    its first word, so "Mary Ann" can recur as "Mary". Numbers and units use all their words.
    """
    kind = encoded & np.uint64(_KIND_BITS)
    edges = np.arange(len(encoded) + 1)
    verbatim = encoded | np.uint64(_KIND_BITS)
    is_slot = kind > 0
    template = np.where(is_slot, _PLACEHOLDER_HASHES[kind], verbatim)

    candidates = np.flatnonzero(is_slot[1:] & (kind[1:] == kind[:-1])) + 1
    gap = data[words.starts[candidates] - 1]
    is_adjacent = words.starts[candidates] - words.ends[candidates - 1] == 1
    starts_run = np.ones(len(edges), bool)
    starts_run[
        candidates[
            is_adjacent & (~batches.non_whitespace_mask(gap) | (gap == ord("-")))
        ]
    ] = False
    starts_run[words.bounds] = True
    run_edges = np.flatnonzero(starts_run)
    word_hashes = np.where(
        starts_run[:-1] | (kind != _NAME), encoded - kind, np.uint64(0)
    )
    run_values = np.add.reduceat(word_hashes, run_edges[:-1]) | kind[run_edges[:-1]]
    return [
        _Tokens(verbatim, np.zeros_like(is_slot), encoded, edges),
        _Tokens(template, is_slot, encoded, edges),
        _Tokens(
            template[run_edges[:-1]], is_slot[run_edges[:-1]], run_values, run_edges
        ),
    ]


def _extract_windows(
    texts: DataFrame,
    specs: Sequence[tuple[int, int]],
    predicate: _WindowFilter,
    min_length: int = 0,
) -> DataFrame:
    """Extract the windows of ``texts`` (``id``, ``text``) that satisfy ``predicate``.

    The predicate takes the window keys, the token count of each window's text and the window
    length. ``specs`` lists (tokenization, window length) pairs; the tokenization is output as
    ``reading``. Template windows must contain a slot. Bit ``i`` of ``slot_bits`` is set if token
    ``i`` is a slot. A window shorter than ``min_length`` is kept only if it starts (``opens``) and
    ends (``closes``) at a sentence boundary.
    """
    cache = batches.share(texts.sparkSession, batches.BoundedCache(_encode_word))

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = batches.flatten_bytes(chunk["text"])
        words = _words(data, offsets)
        tokenizations = _build_tokenizations(
            data, words, words.values(cache.value.__getitem__)
        )
        is_boundary = _sentence_start_mask(data, words)
        for tokenization, length in specs:
            tokens = tokenizations[tokenization]
            bounds = tokens.edges.searchsorted(words.bounds)
            keys = batches.hash_windows(tokens.hashes, length)
            counts = np.diff(bounds)
            starts = np.flatnonzero(
                predicate(keys, np.repeat(counts, counts)[: len(keys)], length)
            )
            rows = bounds.searchsorted(starts, "right") - 1
            positions = starts[:, None] + np.arange(length)
            n_slots = tokens.is_slot[positions].sum(axis=1)
            in_bounds = starts + length <= bounds[rows + 1]
            # A text whose windows contain only slots cannot produce a valid occurrence.
            has_plain_word = np.isin(rows, rows[in_bounds & (n_slots < length)])
            starts_sentence, ends_sentence = is_boundary[
                tokens.edges[[starts, starts + length]]
            ]
            valid = (
                in_bounds & has_plain_word & (n_slots >= (tokenization != _VERBATIM))
            )
            valid &= (length >= min_length) | starts_sentence & ends_sentence
            starts = starts[valid]
            rows = rows[valid]
            positions = positions[valid]
            int_columns = {
                "words": np.diff(words.bounds)[rows],
                "reading": np.full(len(starts), tokenization),
                "position": starts - bounds[rows],
                "length": np.full(len(starts), length),
                "first_word": tokens.edges[starts] - words.bounds[rows],
                "last_word": tokens.edges[starts + length] - words.bounds[rows] - 1,
                "slot_bits": tokens.is_slot[positions] @ (1 << np.arange(length)),
            }
            values = tokens.values[positions[tokens.is_slot[positions]]].view(np.int64)
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(rows),
                    **{
                        name: column.astype(np.int32)
                        for name, column in int_columns.items()
                    },
                    "opens": starts_sentence[valid],
                    "closes": ends_sentence[valid],
                    "key": keys[starts].view(np.int64),
                    "slots": batches.list_array(
                        values, batches.lengths_to_offsets(n_slots[valid])
                    ),
                }
            )

    def process_batches(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(record_batches):
            yield from process_chunk(chunk)

    return batches.map_batches(texts, process_batches, _WINDOW_SCHEMA)


def _extract_item_windows(items: DataFrame) -> DataFrame:
    """Extract all benchmark item windows. An item shorter than a window is matched as a whole."""
    return _extract_windows(
        items.select("id", "text"),
        list(product(_READINGS, range(1, WINDOW_WORDS + 1))),
        lambda keys, token_counts, length: np.minimum(token_counts, WINDOW_WORDS)
        == length,
    )


def _build_key_filter(item_windows: DataFrame) -> _WindowFilter:
    """Build an 8 MB bitmap filter of benchmark keys, with no false negatives and few false positives.

    This only prunes windows before the join, which does the exact key matching.
    """
    bit = expr(f"shiftleft(1L, int(shiftrightunsigned(key, {_BIT_SHIFT}) & 63))")
    word_index = shiftrightunsigned("key", _WORD_SHIFT).alias("word")
    set_bits = item_windows.groupBy(word_index).agg(bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << 64 - _WORD_SHIFT, np.uint64)
    bitmap[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        keys: np.ndarray, token_counts: np.ndarray, length: int
    ) -> np.ndarray:
        bits = broadcast_bitmap.value[(keys >> np.uint64(_WORD_SHIFT)).view(np.int64)]
        return bits >> (keys >> np.uint64(_BIT_SHIFT) & np.uint64(63)) & np.uint64(1)

    return might_contain


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that each item value maps to one document value and distinct names stay distinct."""
    names = F.filter(
        bindings, lambda binding: binding["was"].bitwiseAND(_KIND_BITS) == _NAME
    )
    return (size(array_distinct(bindings["was"])) == size(bindings)) & (
        size(array_distinct(names["now"])) == size(names)
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _weighted_word_count(indices_col: str) -> Column:
    """Return the weighted count of the item words at the indices in ``indices_col``."""
    return (
        aggregate(indices_col, lit(0), lambda acc, i: acc + col("weights")[i]) / _WORD
    )


def _find_matching_spans(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows, and merge matches with the same offset into spans."""
    join_keys = ["key", "reading"]
    doc_side = doc_windows.selectExpr(
        *join_keys,
        "id as doc_id",
        "position as place",
        "first_word as word",
        "slots as now",
        "opens",
        "closes",
    )
    matches = doc_side.join(
        item_windows.drop("opens", "closes").withColumnRenamed("slots", "was"),
        join_keys,
    )
    shift = (col("place") - col("position")).alias("shift")
    positions = sequence("position", col("position") + col("length") - 1)
    plain_positions = F.filter(
        positions, lambda _, index: getbit("slot_bits", index) == 0
    )
    is_standalone = "bool_or(opens and first_word = 0) and bool_or(closes and last_word = words - 1)"
    return matches.groupBy("doc_id", "id", "words", "reading", shift).agg(
        F.min(col("word") - col("first_word")).alias("item_start"),
        _collect_array_union(sequence("first_word", "last_word")).alias("covered"),
        _collect_array_union(arrays_zip("was", "now")).alias("bindings"),
        size(_collect_array_union(plain_positions)).alias("plain_words"),
        expr(is_standalone).alias("stands_alone"),
    )


def _merge_consistent_spans(spans: DataFrame) -> DataFrame:
    """Merge spans with nearby item starts into occurrences, keeping those with consistent bindings.

    A span is dropped if a longer span from either template covers the same words.
    """
    partition_cols = ["doc_id", "id", col("reading") == _VERBATIM]
    by_start = Window.partitionBy(*partition_cols).orderBy("item_start")
    has_gap = col("item_start") - lag("item_start").over(by_start) > col("words") / 2
    labeled = spans.withColumn("is_apart", has_gap)
    labeled = labeled.withColumn("occurrence", count_if("is_apart").over(by_start))

    first = array_min("covered").cast("long")
    last = array_max("covered")
    by_extent = Window.partitionBy(*partition_cols, "occurrence").orderBy(
        first * col("words") - last
    )
    max_end = F.max(last).over(by_extent.rangeBetween(Window.unboundedPreceding, -1))
    maximal_spans = labeled.withColumn("reached", max_end).filter(
        last > coalesce("reached", lit(-1))
    )
    occurrences = maximal_spans.groupBy("doc_id", "id", "reading", "occurrence").agg(
        *(
            _collect_array_union(col(name)).alias(name)
            for name in ("covered", "bindings")
        )
    )
    return occurrences.filter(_bindings_are_consistent(col("bindings")))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    min_coverage: float = 0.6,
    short_item_words: int = 5,
    min_plain_words: int = 3,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    An item has leaked if matching eight-word windows cover at least ``min_words`` of its words, or
    at least the fraction ``min_coverage``. Matching ignores case, punctuation and spacing, and a
    substituted slot may have a different word count. The output columns are ``doc_id``,
    ``item_id``, ``matched_words``, ``verbatim_words`` (matched without slot substitution) and
    ``coverage``, with all metrics measured in the item's words. In Chinese, Japanese, Thai and
    other scripts without spaces, each character is a word, but is weighted as a half or a fifth of
    a word for the thresholds and coverage.

    Items shorter than ``short_item_words``, and occurrences with fewer than ``min_plain_words``
    non-slot words, must match in full and align with sentence or line boundaries. Items made up
    entirely of slots only match verbatim. Null and empty texts match nothing. Duplicate items count
    once. Items with a null id are still matched and are reported with that null id.

    Texts are never truncated. Documents with a null id are dropped, and rows with the same id are
    treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_unique_documents(docs).withColumnRenamed("doc_id", "id")
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    items = items.withColumn("id", xxhash64("item_id", "text"))
    items = batches.add_columns(items, "weights array<int>", _compute_word_weights)
    weight = aggregate("weights", lit(0), lambda acc, x: acc + x) / _WORD
    with Workspace() as workspace:
        items = workspace.store(items.withColumn("weight", weight))
        item_windows, items = workspace.store(_extract_item_windows(items)), items.drop(
            "text"
        )
        specs = list(
            map(tuple, item_windows.select("reading", "length").distinct().collect())
        )
        min_length = min(short_item_words, WINDOW_WORDS)
        doc_windows = _extract_windows(
            texts, specs, _build_key_filter(item_windows), min_length
        )

        is_distinctive = (
            (col("weight") >= short_item_words)
            & (col("plain_words") >= min_plain_words)
            & (
                _weighted_word_count("covered")
                >= least(lit(WINDOW_WORDS / 2), "weight")
            )
        )
        is_full_match = col("stands_alone") & (size("covered") == col("words"))
        spans = _find_matching_spans(doc_windows, item_windows).join(items, "id")
        spans = spans.filter(is_distinctive | is_full_match)
        verbatim = when(col("reading") == _VERBATIM, col("covered"))
        matches = (
            _merge_consistent_spans(spans)
            .groupBy("doc_id", "id")
            .agg(
                _collect_array_union(col("covered")).alias("matched"),
                size(_collect_array_union(verbatim)).alias("verbatim_words"),
            )
        )
        coverage = (_weighted_word_count("matched") / col("weight")).alias("coverage")
        is_leak = (_weighted_word_count("matched") >= min_words) | (
            coverage >= min_coverage
        )
        return workspace.result(
            matches.join(items, "id")
            .filter(is_leak)
            .select(
                "doc_id",
                "item_id",
                size("matched").alias("matched_words"),
                "verbatim_words",
                coverage,
            )
        )
