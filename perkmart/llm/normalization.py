"""Character and whitespace normalization, the first stage of SentencePiece tokenization."""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perkmart.llm import batches
from perkmart.llm.piece_model import USER_DEFINED, PieceModel

# Bit masks for a unit of the double-array trie that stores a model's compiled rules.
_LABEL = 0x800000FF
_ACCEPTS = 1 << 8
_FAR = 1 << 9
_VALUE = 0x7FFFFFFF
_UNCHANGED = -1


def select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of greedily selected non-overlapping matches. Input must be sorted by start."""
    selected = np.ones(len(starts), bool)
    selected[1:] = np.maximum.accumulate(ends)[:-1] <= starts[1:]
    last_end = 0
    for index in np.flatnonzero(~selected).tolist():
        if selected[index - 1]:
            last_end = ends[index - 1]
        selected[index] = starts[index] >= last_end
    return selected


class ProtectedSymbols:
    """Matcher for symbols that must be preserved intact wherever they occur."""

    def __init__(self, symbols: Iterable[bytes]):
        alternation = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        self.pattern = re.compile(b"(?=(%b))" % alternation) if alternation else None

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end of the longest match at each position. Matches may overlap."""
        text_bounds = pairwise(offsets.tolist()) if self.pattern else ()
        spans = [
            match.span(1)
            for bounds in text_bounds
            for match in self.pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


class Rewriter:
    """Apply normalization rules such as NFKC by longest match, leaving ``symbols`` unchanged.

    The model already stores its rules as a deterministic transducer, which is run from all start
    positions in a chunk at once.
    """

    def __init__(self, rules: bytes, symbols: ProtectedSymbols):
        trie_size = int.from_bytes(rules[:4], "little")
        self.symbols = symbols
        self.units = np.frombuffer(rules, "<u4", trie_size // 4, 4).astype(np.int64)
        self.bases = np.arange(len(self.units)) ^ self.units >> 10 << (
            (self.units & _FAR) >> 6
        )
        self.outputs = np.frombuffer(rules, np.uint8, offset=4 + trie_size)
        self.output_ends = np.flatnonzero(self.outputs == 0)

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each applied rule's start, end and replacement offset in ``self.outputs``."""
        ends = np.zeros(len(data), np.int64)
        output_offsets = np.full(len(data), _UNCHANGED)
        is_end = np.zeros(len(data) + 1, bool)
        is_end[offsets] = True
        starts = positions = np.flatnonzero(data >> 6 != 2)
        states = np.zeros(len(starts), np.int64)
        while len(starts):
            states = self.bases[states] ^ data[positions]
            matched = self.units[states] & _LABEL == data[positions]
            starts = starts[matched]
            positions = positions[matched] + 1
            states = states[matched]
            accepted = self.units[states] & _ACCEPTS > 0
            ends[starts[accepted]] = positions[accepted]
            output_offsets[starts[accepted]] = (
                self.units[self.bases[states[accepted]]] & _VALUE
            )
            in_bounds = ~is_end[positions]
            starts = starts[in_bounds]
            positions = positions[in_bounds]
            states = states[in_bounds]

        symbol_starts, symbol_ends = self.symbols.find(data, offsets)
        ends[symbol_starts], output_offsets[symbol_starts] = symbol_ends, _UNCHANGED
        starts = np.flatnonzero(ends)
        starts = starts[
            select_non_overlapping(starts, ends[starts])
            & (output_offsets[starts] != _UNCHANGED)
        ]
        return starts, ends[starts], output_offsets[starts]

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(texts)
        starts, ends, output_offsets = self._matches(data, offsets)
        boundaries = np.unique(np.concatenate([offsets, starts, ends]))
        source_offsets = boundaries[:-1].copy()
        lengths = np.diff(boundaries)
        rewritten = boundaries.searchsorted(starts)
        source_offsets[rewritten] = len(data) + output_offsets
        lengths[rewritten] = (
            self.output_ends[self.output_ends.searchsorted(output_offsets)]
            - output_offsets
        )
        result_offsets = batches.lengths_to_offsets(lengths)
        gather_indices = np.repeat(
            source_offsets - result_offsets[:-1], lengths
        ) + np.arange(result_offsets[-1])
        result = np.concatenate([data, self.outputs])[gather_indices]
        return batches.binary_array(
            result, result_offsets[boundaries.searchsorted(offsets)]
        )


class Normalizer:
    """Apply a model's character rules, extra whitespace removal and dummy prefix, in that order."""

    def __init__(self, model: PieceModel):
        self.prefix = b" " * model.add_dummy_prefix
        self.trims = model.remove_extra_whitespace
        symbols = ProtectedSymbols(
            p.text.encode() for p in model.pieces if p.kind == USER_DEFINED
        )
        self.rewriter = Rewriter(model.rules, symbols) if model.rules else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        result = self.rewriter(texts) if self.rewriter else texts
        if self.trims:
            texts = result = pc.replace_substring_regex(result, "^ +| +$|( ) +", r"\1")
        prefixed = pc.binary_join_element_wise(self.prefix, result, b"")
        return pc.if_else(pc.equal(texts, b""), texts, prefixed)
