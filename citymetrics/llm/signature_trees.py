"""Signature trees for finding similar pairs within a size-bounded tile of shingle sets.

A set's signature is a bitmap with one bit per shingle that occurs at least twice in the tile, since
only those can contribute to an overlap. Each tree node stores the bitwise OR of its members'
bitmaps and the range of their set sizes. The number of bits two nodes share is an upper bound on
the overlap between their sets, so a dual-tree traversal prunes node pairs that cannot reach the
threshold. For two individual bitmaps, the number of shared bits is the exact overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from citymetrics.llm.shingles import Similarity

_LEAF_SETS = 32


@dataclass(frozen=True)
class Node:
    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    most_bits: int
    children: tuple["Node", ...] = ()


def _bitmaps(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = counts > 1
    is_shared = shared[shingle_ids]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bits = (np.cumsum(shared) - 1)[shingle_ids[is_shared]]
    num_words = int(shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * num_words + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(len(sets), num_words)


class Tile:
    """A batch of non-empty shingle sets, each identified by its index in ``sets``."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity):
        self._similarity = similarity
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._bitmaps = _bitmaps(sets, self.sizes)
        self._bits = np.bitwise_count(self._bitmaps).sum(axis=1, dtype=np.int64)
        self.pairs_compared = 0

    def tree(self, members: np.ndarray) -> Node:
        """Build a balanced tree, clustering sets into leaves by first set bit and then by size."""
        first_word = (self._bitmaps[members] != 0).argmax(axis=1)
        word = self._bitmaps[members, first_word]
        return self._node(
            members[np.lexsort((self.sizes[members], word & -word, first_word))]
        )

    def _node(self, members: np.ndarray) -> Node:
        if len(members) <= _LEAF_SETS:
            children, bitmaps = (), self._bitmaps[members]
        else:
            children = tuple(self._node(half) for half in np.array_split(members, 2))
            bitmaps = [child.bitmap for child in children]
        sizes = self.sizes[members]
        bitmap = np.bitwise_or.reduce(bitmaps)
        return Node(
            members,
            bitmap,
            sizes.min(),
            sizes.max(),
            self._bits[members].max(),
            children,
        )

    def _may_link(self, a: Node, b: Node) -> bool:
        shared_bits = int(np.bitwise_count(a.bitmap & b.bitmap).sum())
        max_overlap = min(shared_bits, a.most_bits, b.most_bits, a.largest, b.largest)
        return self._similarity.holds(
            max_overlap, max(a.smallest, max_overlap), max(b.smallest, max_overlap)
        )

    def _leaf_links(self, a: Node, b: Node) -> Iterator[tuple[int, int, int]]:
        shared_words = np.flatnonzero(a.bitmap & b.bitmap)
        left, right = (
            self._bitmaps[np.ix_(node.members, shared_words)] for node in (a, b)
        )
        overlaps = np.bitwise_count(left[:, None] & right).sum(axis=2, dtype=np.int64)
        self.pairs_compared += overlaps.size
        sizes = self.sizes[a.members, None], self.sizes[b.members]
        is_similar = self._similarity.holds(overlaps, *sizes)
        rows, columns = np.nonzero(np.triu(is_similar, 1) if a is b else is_similar)
        matches = (a.members[rows], b.members[columns], overlaps[rows, columns])
        return zip(*(values.tolist() for values in matches))

    def links(
        self, left: Node, right: Node, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the similar pairs between two trees, with their overlaps.

        Pass the same tree twice for a self-join. With ``spanning``, pairs that are already
        connected are skipped, yielding a spanning forest with the same connected components.
        """
        components = np.arange(len(self.sizes))
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if (
                spanning
                and np.ptp(components[np.concatenate([a.members, b.members])]) == 0
            ):
                continue
            if not self._may_link(a, b):
                continue
            if a is b and a.children:
                first, second = a.children
                stack += [(first, second), (second, second), (first, first)]
            elif a.children or b.children:
                larger, smaller = (a, b) if len(a.members) >= len(b.members) else (b, a)
                stack += [(child, smaller) for child in larger.children]
            else:
                for src, dst, overlap in self._leaf_links(a, b):
                    if components[src] != components[dst]:
                        yield src, dst, overlap
                        if spanning:
                            components[components == components[dst]] = components[src]
