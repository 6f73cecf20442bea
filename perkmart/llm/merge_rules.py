"""Check which pieces can be adjacent in byte-pair encoding (BPE) output.

A sequence of pieces is valid BPE output if and only if every adjacent pair remains separate when
encoded in isolation (Berglund et al., "Constructing a BPE Tokenization DFA", 2024).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_MERGE = -np.inf
_CACHE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _trace_merges(
    piece: str, scores: dict[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first symbol, last symbol and next merge score at each BPE step.

    The highest-scoring merge is applied first, with ties going to the leftmost pair.
    """
    symbols = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, _NO_MERGE) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=_NO_MERGE)
        yield symbols[0], symbols[-1], best_score
        if best_score == _NO_MERGE:
            return
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class MergeRules:
    """Vectorized BPE adjacency checks for token ID pairs. Non-text tokens never merge."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], size: int):
        self.base = size + 1
        shape = (size + 1, max(map(len, ids), default=1))
        self.first, self.last = np.full((2, *shape), size, np.int32)
        self.scores = np.full(shape, _NO_MERGE, np.float32)
        self.arises = np.ones(shape[0], bool)
        merges = {}
        for piece, piece_id in ids.items():
            first_symbols, last_symbols, step_scores = zip(
                *_trace_merges(piece, scores)
            )
            self.first[piece_id, : len(step_scores)] = [
                ids.get(symbol, size) for symbol in first_symbols
            ]
            self.last[piece_id, : len(step_scores)] = [
                ids.get(symbol, size) for symbol in last_symbols
            ]
            self.scores[piece_id, : len(step_scores)] = step_scores
            self.arises[piece_id] = first_symbols[-1] == piece
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self.base + ids[piece[split:]]] = (
                        scores[piece]
                    )
        self.merges = pd.Index(list(merges), dtype=np.int64)
        self.merge_scores = np.array([*merges.values(), _NO_MERGE], np.float32)
        self._answers = None

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by score and check that no cross-boundary merge applies."""
        is_separate, (left_step, right_step) = self.arises[right], np.zeros(
            (2, len(left)), np.int64
        )
        active = np.flatnonzero(is_separate)
        while len(active):
            left_state = (left[active], left_step[active])
            right_state = (right[active], right_step[active])
            boundary_keys = (
                self.last[left_state].astype(np.int64) * self.base
                + self.first[right_state]
            )
            boundary_scores = self.merge_scores[self.merges.get_indexer(boundary_keys)]
            left_scores = self.scores[left_state]
            right_scores = self.scores[right_state]
            is_separate[active] = (boundary_scores <= left_scores) | (
                boundary_scores < right_scores
            )
            left_step[active] += left_scores >= right_scores
            right_step[active] += left_scores < right_scores
            active = active[
                is_separate[active]
                & (np.maximum(left_scores, right_scores) > _NO_MERGE)
            ]
        return is_separate

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that remain separate under BPE.

        Only a few pairs are frequent, so results are stored in a fixed-size, direct-mapped cache.
        """
        if self._answers is None:
            self._answers = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self.base + right
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        cache_entries = self._answers[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            cache_entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._answers[slots[misses]] = cache_entries[misses]
        return (cache_entries & 1).astype(bool)
