"""Feature extraction for the PII tagger: word shapes, contexts and repeated mentions.

Word-level features do not rely on a gazetteer. They are derived from character classes, entropy,
and whether the word is a common word. When used as context for the next word, an identifier such
as ``dbPassword`` or ``AWS_SECRET_KEY`` is represented by its last subword.
"""

import re
from collections import Counter
from collections.abc import Callable, Container, Iterator
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from perkmart.llm import batches, crf

_PLAIN, _SHORT_NUMBER, _TITLE, _CAPITALS, _NUMBER = range(5)
_SHORT_CODE, _HEXADECIMAL, _LETTERED, _NOISE, _LONG = range(5, 10)
# The low byte of a word descriptor holds the shape and two flags; the remaining bits hold the hash.
_SHAPE = 15
_IS_ORDINARY = 16
_HAS_PARTS = 32
_FORM_BYTE = 255
_SPACE, _SENTENCE, _ASSIGNMENT, _OTHER_GAP = range(4)
_LONG_CODE_CHARACTERS, _NOISE_BITS = 20, 3.5
_MAX_NAME_WORDS = 3
_SUBWORD_BOUNDARY = re.compile(rb"[-_]|(?<=[a-z])(?=[A-Z])")


def _entropy(word: str) -> float:
    return -sum(
        count / len(word) * log2(count / len(word)) for count in Counter(word).values()
    )


def _classify_word_shape(word: str) -> int:
    if len(word) >= _LONG_CODE_CHARACTERS and word.isascii():
        if re.fullmatch("[A-Za-z]{1,4}[0-9]+", word):
            return _LETTERED
        if re.fullmatch("[0-9a-fA-F]+", word):
            return _NUMBER if word.isdigit() else _HEXADECIMAL
        num_runs = len(re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", word))
        if 5 * num_runs >= len(word) and _entropy(word) >= _NOISE_BITS:
            return _NOISE
    if word.isalpha():
        return (
            _PLAIN
            if not word[0].isupper()
            else _CAPITALS if word[1:].isupper() else _TITLE
        )
    if word.isdigit():
        return _SHORT_NUMBER if len(word) < 6 else _NUMBER
    if len(word) < 6 or not word.isascii():
        return _PLAIN
    return _SHORT_CODE if len(word) < _LONG_CODE_CHARACTERS else _LONG


def describe(spelling: bytes, ordinary_words: Container[str] = ()) -> int:
    """Pack a word's shape, flags and hash. The hash ignores case, hyphens and underscores."""
    word = spelling.decode(errors="replace").replace("-", "").replace("_", "")
    flags = _IS_ORDINARY * (word.lower() in ordinary_words)
    flags |= _HAS_PARTS * bool(_SUBWORD_BOUNDARY.search(spelling))
    return (
        xxhash.xxh3_64_intdigest(word.casefold().encode()) & ~_FORM_BYTE
        | flags
        | _classify_word_shape(word)
    )


def _key(*parts: np.ndarray) -> np.ndarray:
    return batches.combine_hashes(
        *(part.astype(np.uint64) for part in np.broadcast_arrays(*parts))
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(value_set)))


class Text:
    """All words in a batch of texts. ``contexts`` holds two left-context keys per word."""

    def __init__(self, texts: pa.Array, describe: Callable[[bytes], int]):
        self.data, self.offsets = data, offsets = batches.flatten_bytes(texts)
        word_mask = batches.alphanumeric_mask(data)
        word_mask |= ((data == ord("-")) | (data == ord("_"))) & batches.between(
            word_mask, offsets
        )
        words = batches.Words(data, offsets, word_mask)
        self.starts = words.starts
        self.ends = words.ends
        self.bounds = words.bounds
        self.owners = words.owners()
        descriptors = words.values(describe)
        self.words = descriptors | _FORM_BYTE
        self.shapes = (descriptors & _SHAPE).astype(np.uint8)
        self.is_ordinary = descriptors & _IS_ORDINARY > 0

        self.tails = self.words.copy()
        compound_idx = np.flatnonzero(descriptors & _HAS_PARTS)
        compounds = words.vocabulary.take(words.codes[compound_idx]).to_pylist()
        self.tails[compound_idx] = [
            describe(_SUBWORD_BOUNDARY.split(word)[-1]) | _FORM_BYTE
            for word in compounds
        ]
        self.gaps = self._gaps()
        positions = np.arange(len(descriptors))
        unigram_ctx = _key(self.tail_at(positions, -1), self.gaps[:-1])
        self.contexts = np.stack(
            [unigram_ctx, _key(self.tail_at(positions, -2), unigram_ctx, 1)]
        )

    def _gaps(self) -> np.ndarray:
        """Classify the separator before each word and after the last one."""
        gaps = np.full(len(self.starts) + 1, _OTHER_GAP, np.uint8)
        is_single_byte = self.starts[1:] - self.ends[:-1] == 1
        gaps[1:-1][is_single_byte & (self.data[self.ends[:-1]] == ord(" "))] = _SPACE
        for gap_type, delimiters in ((_ASSIGNMENT, b":="), (_SENTENCE, b".!?\n")):
            delimiter_offsets = np.flatnonzero(
                np.isin(self.data, list(delimiters), kind="table")
            )
            gaps[self.starts.searchsorted(delimiter_offsets)] = gap_type
        gaps[self.bounds] = _SENTENCE
        return gaps

    def tail_at(self, positions: np.ndarray, offset: int) -> np.ndarray:
        """Return the last-subword hash of the word ``offset`` words away, or 0 outside the text."""
        targets = (positions + offset).clip(0, len(self.owners) - 1)
        in_bounds = (targets == positions + offset) & (
            self.owners[targets] == self.owners[positions]
        )
        return self.tails[targets] * in_bounds

    def characters(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert batch byte offsets to code point offsets within each text."""
        char_offsets = batches.byte_to_char_offsets(
            self.data, np.stack([self.offsets[text_idx], byte_offsets])
        )
        return char_offsets[1] - char_offsets[0]

    def telling_contexts(self, labels: np.ndarray) -> np.ndarray:
        """Return contexts that precede an entity in 5+ texts and at least 1/3 of their texts."""
        keys, key_idx = np.unique(self.contexts, return_inverse=True)
        context_text_pairs = key_idx * len(self.bounds) + self.owners
        text_counts, entity_text_counts = (
            np.bincount(np.unique(pairs) // len(self.bounds), minlength=len(keys))
            for pairs in (context_text_pairs, context_text_pairs[:, labels > 0])
        )
        return keys[(entity_text_counts >= 5) & (3 * entity_text_counts >= text_counts)]


class Tokens:
    """Candidate entity tokens, their word positions (``places``) and their CRF graph.

    A lowercase word or short code is a candidate only if its context is in ``cue_contexts`` or it
    repeats another candidate in the same text, ignoring case. Other words serve only as context.
    """

    def __init__(self, text: Text, cue_contexts: np.ndarray):
        mention_keys = _key(text.owners, text.words)
        has_cue = _is_in(text.contexts[0], cue_contexts) | _is_in(
            text.contexts[1], cue_contexts
        )
        positions = np.flatnonzero(
            _is_in(mention_keys, mention_keys[has_cue | (text.shapes > _SHORT_NUMBER)])
        )
        self.text, self.places = text, positions
        _, first_idx, group_ids = np.unique(
            mention_keys[positions], return_index=True, return_inverse=True
        )
        is_first = first_idx[group_ids] == np.arange(len(positions))
        repeat_idx = np.flatnonzero(~is_first)
        skip_edges = np.stack([first_idx[group_ids[repeat_idx]], repeat_idx])

        # Deduplicate chain edges so the words of a repeated bigram don't over-reinforce a label.
        self.followed = np.flatnonzero(
            (np.diff(positions) == 1) & (text.gaps[positions[1:]] == _SPACE)
        )
        bigram_keys = (
            group_ids[self.followed] * len(first_idx) + group_ids[self.followed + 1]
        )
        bigram_starts = self.followed[np.unique(bigram_keys, return_index=True)[1]]
        chain_edges = np.stack([bigram_starts, bigram_starts + 1])

        templates = self._templates(is_first, np.bincount(group_ids)[group_ids])
        features = [
            _key(*parts, template_id) for template_id, parts in enumerate(templates)
        ]
        self.graph = crf.Graph(np.stack(features), chain_edges, skip_edges)

    def _templates(
        self, is_first: np.ndarray, mention_counts: np.ndarray
    ) -> list[list[np.ndarray]]:
        text, positions = self.text, self.places
        word = text.words[positions]
        shape = text.shapes[positions]
        is_ordinary = text.is_ordinary[positions]
        (unigram_ctx, bigram_ctx), gap = (
            text.contexts[:, positions],
            text.gaps[positions],
        )
        prev_word = text.tail_at(positions, -1)
        next_word = text.tail_at(positions, 1)

        # A run is a sequence of capitalised words separated by single spaces, or one other token.
        same_shape_idx = self.followed[shape[self.followed] == shape[self.followed + 1]]
        continued_idx = same_shape_idx[
            np.isin(shape[same_shape_idx], [_TITLE, _CAPITALS])
        ]
        is_run_start = np.ones(len(positions), bool)
        is_run_start[continued_idx + 1] = False
        run_ids = np.cumsum(is_run_start) - 1
        run_length = np.bincount(run_ids).clip(max=_MAX_NAME_WORDS + 1)[run_ids]
        has_ordinary = np.bincount(run_ids, is_ordinary)[run_ids] > 0

        # Word-level features fire only on the first mention, to avoid counting them repeatedly.
        return [
            [shape, is_ordinary, is_first],
            [word * is_first],
            [shape, gap * is_first, is_first],
            [shape, text.shapes[positions - 1] * (prev_word > 0), gap],
            [shape, unigram_ctx],
            [shape, bigram_ctx],
            [shape == _TITLE, unigram_ctx],
            [shape, has_ordinary, unigram_ctx[is_run_start][run_ids]],
            [shape, run_length, has_ordinary, gap[is_run_start][run_ids] == _SENTENCE],
            [next_word * is_first],
            [(word == prev_word) | (word == next_word)],
            [np.log2(mention_counts).clip(max=5), is_first],
        ]

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Merge adjacent tokens with the same label into (text index, label, start, end) spans."""
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[self.followed + 1] = (
            labels[self.followed] == labels[self.followed + 1]
        )
        first_idx, last_idx = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        text = self.text
        text_idx = self.text.owners[self.places[first_idx]]
        starts = text.characters(text.starts[self.places[first_idx]], text_idx)
        ends = text.characters(text.ends[self.places[last_idx]], text_idx)
        return zip(
            *(column.tolist() for column in (text_idx, labels[first_idx], starts, ends))
        )
