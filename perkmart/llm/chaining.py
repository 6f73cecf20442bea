"""Collinear chaining of seed matches, and alignment along a chain, for one pair of documents.

An anchor (x, y) is a seed match that starts at word x of the query and word y of the source.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil, inf
from typing import NamedTuple

import numpy as np

Anchor = tuple[int, int]
# How far an alignment extends from its anchor: (query words, source words, edits).
Extension = tuple[int, int, int]

# An anchor's score offsets the penalty for a gap of this many words in each document.
_ANCHOR_SCORE = 64
# X-drop threshold: the initial fast extension stops after this many edits that are not offset by
# matches. If it finds no passage, the aligner falls back to an exact search.
_FAST_STALL_LIMIT = 4


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over an array whose values only increase."""

    def __init__(self, size: int, min_value):
        self.nodes = [min_value] * (size + 1)
        self.lowest = min_value

    def offer(self, index: int, value) -> None:
        nodes, index = self.nodes, index + 1
        while index < len(nodes) and value > nodes[index]:
            nodes[index] = value
            index += index & -index

    def before(self, index: int):
        nodes, best = self.nodes, self.lowest
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def score_chains(anchors: Sequence[Anchor]) -> list[tuple[int, int]]:
    """Return the score of the best chain ending at each anchor, and its predecessor index or -1.

    Chains increase in both documents, with a gap penalty of one point per word between anchors.
    The penalty is a sum of one term per anchor, so a prefix maximum finds the predecessor in
    logarithmic time. The anchors must be sorted by x ascending, then y descending.
    """
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in anchors}))}
    tree = MaxFenwickTree(len(ranks), (-1, -1))
    scores = []
    for index, (x, y) in enumerate(anchors):
        prefix_max, predecessor = tree.before(ranks[y])
        prefix_score = prefix_max - x - y
        score = 2 * _ANCHOR_SCORE + max(prefix_score, 0)
        scores.append((score, predecessor if prefix_score > 0 else -1))
        tree.offer(ranks[y], (score + x + y, index))
    return scores


def iter_chains(anchors: Iterable[Anchor]) -> Iterator[list[Anchor]]:
    """Partition the anchors into chains, best first. Reordered passages get separate chains."""
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    scores, used = score_chains(anchors), set()
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and index not in used:
            used.add(index)
            chain.append(anchors[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def _has_enough_shared_words(
    query: list, source: list, min_words: int, min_identity: float
) -> bool:
    """Return whether any query span shares enough words with the source, ignoring word order."""
    is_shared = np.fromiter(map(set(source).__contains__, query), bool)
    surplus = np.append(0, np.cumsum(is_shared - min_identity))
    return (
        surplus[min_words:] - np.minimum.accumulate(surplus)[:-min_words] > -1e-6
    ).any()


def _score_extension(reach: Extension) -> float:
    """Return matches minus edits, a score that rises along a passage and falls beyond its ends."""
    return (reach[0] + reach[1]) / 2 - 2 * reach[2]


class _Aligner:
    """A seed-and-extend aligner that finds matching passages between two texts."""

    def __init__(self, query: list, source: list, min_words: int, min_identity: float):
        self.forward = (query, source)
        self.backward = (query[::-1], source[::-1])
        self.sizes = (len(query), len(source))
        self.min_words = min_words
        self.identity = min_identity
        self.penalty = 1 / max(1 - min_identity, 1e-9)
        # A passage that recovers from a larger match deficit has another passage on one side of it.
        self.slack = 2 * min_words

    def _reaches(
        self,
        sequences: tuple,
        start: Anchor,
        end: Anchor,
        patience: float = inf,
        most_edits: float = inf,
    ) -> list[Extension]:
        """Return the furthest extension for each edit count that reaches a further match.

        Only the furthest point on each diagonal is kept per edit count (Ukkonen, "Algorithms for
        Approximate String Matching", 1985). Points whose score trails the best by ``patience``
        are pruned.
        """
        (query, source), (start_x, start_y), (end_x, end_y) = sequences, start, end
        frontier = {start_y - start_x: start_x}
        visited = {}
        extensions = [(0, 0, 0)]
        edits = best_score = best_surplus = 0
        slack = self.slack if patience < inf else inf
        while frontier and edits <= most_edits + 1e-9:
            match_x = start_x + extensions[-1][0]
            furthest = None
            for diag, x in frontier.items():
                while x < end_x and x + diag < end_y and query[x] == source[x + diag]:
                    x += 1
                prev_x, frontier[diag], visited[diag] = (
                    visited.get(diag, start_y - diag),
                    x,
                    x,
                )
                while x > prev_x and x > match_x:
                    if query[x - 1] == source[x - 1 + diag]:
                        match_x = x
                        furthest = (x - start_x, x + diag - start_y, edits)
                    x -= 1
            if furthest:
                extensions.append(furthest)
                best_score = max(best_score, _score_extension(furthest))
                best_surplus = max(
                    best_surplus, sum(furthest[:2]) / 2 - edits * self.penalty
                )

            min_length = max(
                best_score - patience + 2 * edits,
                best_surplus - slack + edits * self.penalty,
            )
            cutoff = 2 * min_length + start_x + start_y
            next_frontier = {}
            for diag, x in frontier.items():
                if 2 * x + diag > cutoff:
                    for next_diag, next_x in (
                        (diag, x + 1),
                        (diag - 1, x + 1),
                        (diag + 1, x),
                    ):
                        if (
                            next_frontier.get(next_diag, -1) < next_x <= end_x
                            and next_x + next_diag <= end_y
                        ):
                            next_frontier[next_diag] = next_x
            frontier, edits = next_frontier, edits + 1
        return extensions

    def _both_ways(
        self, anchor: Anchor, low: Anchor, high: Anchor, **limits: float
    ) -> list:
        reversed_bounds = (
            (self.sizes[0] - x, self.sizes[1] - y) for x, y in (anchor, low)
        )
        return [
            self._reaches(self.backward, *reversed_bounds, **limits),
            self._reaches(self.forward, anchor, high, **limits),
        ]

    def _exact(self, anchor: Anchor) -> Alignment | None:
        """Find the best passage through ``anchor`` among those too short to contain two others."""
        (x, y), max_length = anchor, ceil(2 * self.min_words / self.identity)
        rows, columns = (
            np.arange(max(position - max_length, 0), min(position + max_length, size))
            for position, size in zip(anchor, self.sizes)
        )
        query, source = (
            words[window[0] : window[-1] + 1]
            for words, window in zip(self.forward, (rows, columns))
        )
        match_indices = np.nonzero(np.array(query)[:, None] == np.array(source))
        rows, columns = rows[match_indices[0]], columns[match_indices[1]]

        # Bound the search: a word can only match if an equal word lies near the anchor's diagonal.
        candidates = np.unique(
            rows[abs(columns - rows - y + x) <= max_length / self.penalty]
        )
        spans = candidates[candidates >= x] - candidates[candidates <= x, None] + 1
        matches = (
            np.flatnonzero(candidates >= x)
            - np.flatnonzero(candidates <= x)[:, None]
            + 1
        )
        feasible = self._accepts(spans, spans, spans - matches)
        if not feasible.any():
            return None
        low = candidates[feasible.any(axis=1).argmax()]
        high = candidates[candidates >= x][feasible.any(axis=0)][-1] + 1
        max_edits = matches[feasible].max() / self.identity / self.penalty
        bounds = (int(low), 0), (int(high), self.sizes[1])
        return self._best(
            anchor, *self._both_ways(anchor, *bounds, most_edits=max_edits)
        )

    def _accepts(self, query_length, source_length, edits):
        """Return whether spans meet the length and identity thresholds, for scalars or arrays."""
        is_similar = (
            edits
            <= (1 - self.identity) * np.maximum(query_length, source_length) + 1e-9
        )
        return is_similar & (query_length >= self.min_words)

    def _best(
        self, anchor: Anchor, backward: list[Extension], forward: list[Extension]
    ) -> Alignment | None:
        """Pair a backward and a forward extension into the best passage, by score then length."""
        left, right = (
            max(reversed(side), key=_score_extension) for side in (backward, forward)
        )
        if not self._accepts(*map(sum, zip(left, right))):
            forward_matrix = np.array(forward[::-1]).T
            best_score = -inf
            for candidate in backward:
                totals = forward_matrix + np.array(candidate)[:, None]
                scores = np.where(
                    self._accepts(*totals), _score_extension(totals), -inf
                )
                if scores.max() >= best_score:
                    best_score = scores.max()
                    left = candidate
                    right = forward[-1 - scores.argmax()]
            if best_score == -inf:
                return None
        x, y = anchor
        return Alignment(
            x - left[0], x + right[0], y - left[1], y + right[1], left[2] + right[2]
        )

    def _continued(
        self, previous: Alignment, anchor: Anchor, left: Extension, right: Extension
    ) -> Alignment | None:
        """Try to extend ``previous`` across a short gap, counting every gap word as an edit."""
        x, y = anchor
        gap = max(x - left[0] - previous.end, y - left[1] - previous.source_end)
        edits = previous.edits + gap + left[2] + right[2]
        merged = previous._replace(
            end=x + right[0], source_end=y + right[1], edits=edits
        )
        is_short_gap = gap * (self.penalty - 1) <= self.slack
        return merged if is_short_gap and merged.identity() >= self.identity else None

    def along(self, chain: Iterable[Anchor]) -> list[Alignment]:
        passages, last_failed = [], None
        (query, source), last_end = self.forward, (0, 0)
        for anchor in chain:
            x, y = anchor
            in_failed_run = (
                last_failed and query[last_failed[0] : x] == source[last_failed[1] : y]
            )
            if x < last_end[0] or in_failed_run or query[x] != source[y]:
                continue
            is_collinear = bool(passages) and y >= last_end[1]
            low = last_end if is_collinear else (0, 0)
            extensions = self._both_ways(
                anchor, low, self.sizes, patience=_FAST_STALL_LIMIT
            )
            best_extensions = (
                max(reversed(side), key=_score_extension) for side in extensions
            )
            if passage := is_collinear and self._continued(
                passages[-1], anchor, *best_extensions
            ):
                passages.pop()
            passage = passage or self._best(anchor, *extensions) or self._exact(anchor)
            last_failed = None if passage else anchor
            if passage:
                passages.append(passage)
                last_end = passage.end, passage.source_end
        return passages


def align(
    query: list,
    source: list,
    anchors: Iterable[Anchor],
    min_identity: float,
    min_words: int = 1,
) -> list[Alignment]:
    """Return the aligned passages along the chains of ``anchors``, best chain first.

    A passage starts and ends with a matching word, spans at least ``min_words`` query words, and
    has an identity of at least ``min_identity``, measured over its longer side. Each anchor not
    yet covered by a passage is extended in both directions, as far as a valid passage allows.
    """
    if not _has_enough_shared_words(query, source, min_words, min_identity):
        return []
    aligner = _Aligner(query, source, min_words, min_identity)
    passages = []
    covered = np.zeros(len(query), bool)
    for chain in iter_chains(anchors):
        for passage in aligner.along(
            [anchor for anchor in chain if not covered[anchor[0]]]
        ):
            passages.append(passage)
            covered[passage.start : passage.end] = True
    return passages
