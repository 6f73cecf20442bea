"""Count word-id sequences with a HAT-trie: a shallow trie with hash containers as leaves.

See Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for Strings" (2007).
Each container covers a range of ids. A full container bursts into two ranges or, if most of its
keys start with the same id, into a trie node for that id. Only frequent prefixes get nodes, and
every hash table stays small enough for the CPU cache. Keys are matrix rows, inserted in batches.
"""

from collections.abc import Iterator

import numpy as np

from perkmart.llm import batches

Entries = tuple[np.ndarray, np.ndarray]


class HashContainer:
    """A linear-probing hash table that maps keys to positive counts."""

    def __init__(self, width: int, slot_bits: int):
        self.slot_bits, self.size = slot_bits, 0
        self.keys = np.zeros((1 << slot_bits, width), np.int32)
        self.counts = np.zeros(1 << slot_bits, np.int64)

    def is_full(self) -> bool:
        return 2 * self.size > len(self.counts)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Entries:
        """Accumulate counts until the table is full, and return the remaining entries."""
        while len(keys) and not self.is_full():
            limit = 3 * len(self.counts) // 4 - self.size
            self._insert(keys[:limit], counts[:limit])
            keys, counts, self.size = (
                keys[limit:],
                counts[limit:],
                np.count_nonzero(self.counts),
            )
        return keys, counts

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = batches.mix_hashes(batches.combine_hashes(*keys.view(np.uint32).T))
        slots = (hashes >> 64 - self.slot_bits).astype(np.intp)
        stored_keys = batches.rows_to_bytes(self.keys)
        keys = batches.rows_to_bytes(keys)
        while len(keys):
            # When keys collide on a free slot, one is stored and the others probe the next slot.
            is_free = self.counts[slots] == 0
            stored_keys[slots[is_free]] = keys[is_free]
            matched = stored_keys[slots] == keys
            np.add.at(self.counts, slots[matched], counts[matched])
            keys, counts = keys[~matched], counts[~matched]
            slots = (slots[~matched] + 1) % len(self.counts)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self.counts)
        return self.keys[occupied], self.counts[occupied]

    def memory(self) -> int:
        return self.keys.nbytes + self.counts.nbytes


class HatTrie:
    """A trie node for keys of ``width`` ids, range-partitioned by their first id.

    ``lows[i]`` is the inclusive lower bound of child ``i``. A container stores full keys. A child
    node represents a single id and stores the key suffixes that follow it.
    """

    def __init__(self, width: int, slot_bits: int = 15):
        self.width, self.slot_bits = width, slot_bits
        self.lows = [0]
        self.children: list[HashContainer | HatTrie] = [HashContainer(width, slot_bits)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        while len(keys):
            child_indices = np.searchsorted(self.lows, keys[:, 0], "right") - 1
            pending = []
            order, unique_indices, bounds = batches.group_indices(child_indices)
            # Iterate in reverse so a burst does not shift the indices of unprocessed children.
            for index, start, end in reversed(
                list(zip(unique_indices, bounds, bounds[1:]))
            ):
                child = self.children[index]
                rows = order[start:end]
                if isinstance(child, HatTrie):
                    child.add(keys[rows, 1:], counts[rows])
                    continue
                overflow = child.add(keys[rows], counts[rows])
                if child.is_full():
                    pending += [overflow, self._burst(index)]
            if not pending:
                return
            keys, counts = map(np.concatenate, zip(*pending))

    def _burst(self, index: int) -> Entries:
        """Replace a container with empty children and return its entries for reinsertion."""
        keys, counts = self.children[index].entries()
        median = int(np.partition(keys[:, 0], len(keys) // 2)[len(keys) // 2])
        is_majority = 2 * np.count_nonzero(keys[:, 0] == median) > len(keys)
        split_points = {median, median + 1} if is_majority else {median}
        lower_bounds = sorted({self.lows[index], *split_points.difference(self.lows)})
        self.lows[index : index + 1] = lower_bounds
        self.children[index : index + 1] = [
            (
                HatTrie(self.width - 1, self.slot_bits)
                if is_majority and low == median
                else HashContainer(self.width, self.slot_bits)
            )
            for low in lower_bounds
        ]
        return keys, counts

    def entries(self) -> Entries:
        """Return all distinct keys and their counts."""
        keys, counts = map(np.concatenate, zip(*self._subtrees()))
        return keys, counts

    def _subtrees(self) -> Iterator[Entries]:
        for low, child in zip(self.lows, self.children):
            keys, counts = child.entries()
            yield (
                np.insert(keys, 0, low, axis=1) if isinstance(child, HatTrie) else keys
            ), counts

    def memory(self) -> int:
        """Return the total size in bytes of all containers under this node."""
        return sum(child.memory() for child in self.children)
