"""Joining two small groups of sets by Jaccard similarity, with an R-tree over count vectors.

The tokens are hashed into groups, and a set becomes the point of its counts per group. Two sets
share at most the sum of their coordinates' minima. The same bound holds between a set and the
upper corner of a box, so one test can rule out a whole subtree.

A set's size is given apart from its tokens. Tokens that no other set holds can so be left out,
which makes the boxes smaller.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rosterlint.llm.arrays import sizes_to_offsets

_LEAF_CAPACITY = 16
_FANOUT = 4
# Unrelated sets differ in most coordinates as long as a group holds only a few tokens of each.
_TOKENS_PER_GROUP = 8
_GROUP_COUNT_BOUNDS = 16, 2048


def meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Whether this overlap is enough for two sets, in whole numbers. Takes arrays or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def count_vectors(sets: Sequence[np.ndarray], groups: int) -> np.ndarray:
    counts = [np.bincount(tokens % groups, minlength=groups) for tokens in sets]
    return np.array(counts, np.int32).reshape(len(sets), groups)


@dataclass(frozen=True)
class RTree:
    """Some points with the sizes of their sets, and the upper corner of the box around them."""

    members: np.ndarray
    points: np.ndarray
    sizes: np.ndarray
    corner: np.ndarray
    children: Sequence["RTree"]

    @classmethod
    def load(
        cls, points: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> "RTree":
        """Bulk-load from the top, cutting each box along its longest side."""
        corner, children = points.max(axis=0), []
        if len(points) > _LEAF_CAPACITY:
            order = np.argsort(
                points[:, np.argmax(corner - points.min(axis=0))], kind="stable"
            )
            parts = np.array_split(
                order, min(_FANOUT, -(-len(points) // _LEAF_CAPACITY))
            )
            children = [
                cls.load(points[part], sizes[part], members[part]) for part in parts
            ]
        return cls(members, points, sizes, corner, children)

    def search(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        queries: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaf by leaf, the pairs of a query and a member that the bound lets through."""
        overlap = np.minimum(points, self.corner).sum(axis=1)
        alive = meets_threshold(
            overlap, sizes, np.maximum(overlap, self.sizes.min()), threshold
        )
        if not alive.any():
            return
        points = points[alive]
        queries = queries[alive]
        sizes = sizes[alive]
        for child in self.children:
            yield from child.search(points, sizes, queries, threshold)
        if not self.children:
            overlaps = np.minimum(points[:, None], self.points).sum(axis=2)
            close = meets_threshold(overlaps, sizes[:, None], self.sizes, threshold)
            query, member = np.nonzero(close)
            yield queries[query], self.members[member]


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """The positions `a < b`, from `left` and `right`, of the sets that are similar enough."""
    points = count_vectors(
        sets, int(np.clip(sizes.mean() // _TOKENS_PER_GROUP, *_GROUP_COUNT_BOUNDS))
    )
    tree = RTree.load(points[right], sizes[right], right)
    bitmaps = _build_token_bitmaps(sets)
    verified = [np.empty((2, 0), np.int64)]
    for a, b in tree.search(points[left], sizes[left], left, threshold):
        a, b = a[a < b], b[a < b]
        overlap = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
        verified.append(
            np.stack([a, b])[:, meets_threshold(overlap, sizes[a], sizes[b], threshold)]
        )
    return tuple(np.concatenate(verified, axis=1))


def _build_token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """A row of bits per set, with a bit for each token that several of the sets hold."""
    _, token, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit = sizes_to_offsets(holders > 1)
    is_shared = (holders > 1)[token]
    owner = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])[is_shared]
    bits = bit[token[is_shared]]
    bitmaps = np.zeros((len(sets), bit[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitmaps, (owner, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps
