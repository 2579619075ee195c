"""A double-array trie over numbered words that counts phrases at all text positions at once.

A word number is spelled as bytes, so a node has at most 256 children. The
children of a node stand at ``base[node] + byte``, and ``owner`` says to which node
a slot belongs; a step down is therefore two array look-ups, done for all
positions of a text together.
"""

from __future__ import annotations

import numpy as np

#: Nodes with more children than this get 256 slots of their own; smaller ones share.
_WIDE = 8


class PhraseTrie:
    """Counts phrases, given as rows of word numbers from 1 on, filled up with zeros."""

    def __init__(self, phrases: np.ndarray):
        self.phrases = len(phrases)
        self.longest = phrases.shape[1]
        self.bytes_each = max(1, (int(phrases.max(initial=0)).bit_length() + 7) // 8)
        parents, letters, ends = self._edges(phrases)
        self._place(parents, letters, ends)

    def _edges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parent and byte of every node but the root, in order of parents, and each phrase's last node."""
        node, nodes = np.zeros(len(phrases), dtype=np.int64), 1
        parents, letters = [], []
        for column in phrases.T:
            going = np.flatnonzero(column)
            for letter in self._spelled(column[going]):
                keys, child = np.unique(node[going] * 256 + letter, return_inverse=True)
                parents.append(keys >> 8)
                letters.append(keys & 255)
                node[going] = nodes + child
                nodes += len(keys)
        return np.concatenate(parents), np.concatenate(letters), node

    def _spelled(self, numbers: np.ndarray) -> list[np.ndarray]:
        return [(numbers >> 8 * at) & 255 for at in reversed(range(self.bytes_each))]

    def _place(self, parents: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> None:
        nodes = len(parents) + 1
        children = np.bincount(parents, minlength=nodes)
        wide = np.flatnonzero(children > _WIDE)
        size = 256 * (len(wide) + 1) + 4 * len(parents)
        base_of = np.zeros(nodes, dtype=np.int64)
        base_of[wide] = 256 * np.arange(len(wide))
        taken, claimed = np.zeros(size, dtype=bool), np.empty(size, dtype=np.int64)
        settled = children[parents] > _WIDE
        taken[base_of[parents[settled]] + letters[settled]] = True
        open_edges = np.flatnonzero(~settled)
        draw = np.random.default_rng(1)
        while len(open_edges):  # at most a quarter of the slots is ever shared, so most tries succeed
            owners = parents[open_edges]
            base_of[np.unique(owners)] = draw.integers(0, size - 256, len(np.unique(owners)))
            slots = base_of[owners] + letters[open_edges]
            claimed[slots] = owners
            failed = np.unique(owners[taken[slots] | (claimed[slots] != owners)])
            again = np.isin(owners, failed)
            taken[slots[~again]] = True
            open_edges = open_edges[again]
        slot_of = np.append(size, base_of[parents] + letters)
        self.root = size
        self.base, self.owner = np.zeros(size + 1, dtype=np.int32), np.full(size + 1, -1, dtype=np.int32)
        self.phrase = np.full(size + 1, -1, dtype=np.int32)
        self.base[slot_of] = base_of
        self.owner[slot_of[1:]] = slot_of[parents]
        self.phrase[slot_of[ends]] = np.arange(len(ends))

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in a sequence of word numbers; zeros break it."""
        counts = np.zeros(self.phrases, dtype=np.int64)
        spelled = self._spelled(np.append(words, np.zeros(self.longest, dtype=words.dtype)))
        at = np.flatnonzero(words)
        state = np.full(len(at), self.root)
        for depth in range(self.longest):
            for letter in spelled:
                below = self.base[state] + letter[at + depth]
                real = self.owner[below] == state
                at, state = at[real], below[real]
            found = self.phrase[state]
            counts += np.bincount(found[found >= 0], minlength=self.phrases)
        return counts
