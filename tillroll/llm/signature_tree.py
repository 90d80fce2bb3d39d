"""Signature trees for finding similar pairs of sets within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import parent_indices

SETS_PER_LEAF = 32


def build_bitmaps(tokens: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Encode each consecutive set as a row of 64-bit words, with one bit per token found in multiple sets.

    No two tokens share a bit, so the number of bits two rows have in common is their exact intersection size.
    """
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_indices]
    bit_indices = (np.cumsum(is_shared) - 1)[token_indices[shared_mask]]
    bitmaps = np.zeros((len(set_sizes), int(is_shared.sum()) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        parent_indices(set_sizes)[shared_mask] * bitmaps.shape[1] + bit_indices // 64,
        1 << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the set bits shared by each pair of `left` and `right` bitmaps."""
    word_indices = np.flatnonzero(
        np.bitwise_or.reduce(left) & np.bitwise_or.reduce(right)
    )
    return np.bitwise_count(
        left[:, None, word_indices] & right[None, :, word_indices]
    ).sum(axis=2, dtype=np.int64)


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node holding the OR of its member sets' bitmaps, their size range and their maximum popcount."""

    members: np.ndarray
    signature: np.ndarray
    smallest: int
    largest: int
    most_bits: int
    children: tuple["Node", ...]


class SignatureTrees:
    """Builds and searches trees over sets with the given `bitmaps` and full `sizes`, at a Jaccard `threshold`."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self._bitmaps = bitmaps
        self._sizes = sizes
        self._threshold = threshold
        self._bits = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    def build(self, members: np.ndarray) -> Node:
        """Build a tree over the set indices in `members`, which must not be empty."""
        children = (
            tuple(map(self.build, self._halves(members)))
            if len(members) > SETS_PER_LEAF
            else ()
        )
        signatures = [child.signature for child in children] or self._bitmaps[members]
        sizes = self._sizes[members]
        bounds = int(sizes.min()), int(sizes.max()), int(self._bits[members].max())
        return Node(members, np.bitwise_or.reduce(signatures), *bounds, children)

    def similar(
        self, left: Node, right: Node
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find similar pairs by traversing two trees together, or one tree against itself.

        For each pair of leaves that could not be pruned, yields their members and a boolean matrix of
        matches. Each matching pair is reported once.
        """
        if not self._may_match(left, right):
            return
        if left is right and left.children:
            first, second = left.children
            child_pairs = [(first, first), (first, second), (second, second)]
        elif left.children or right.children:
            child_pairs = [
                (left_node, right_node)
                for left_node in left.children or [left]
                for right_node in right.children or [right]
            ]
        else:
            overlap = intersection_sizes(
                self._bitmaps[left.members], self._bitmaps[right.members]
            )
            is_similar = self._reaches(
                overlap,
                self._sizes[left.members, None] + self._sizes[right.members] - overlap,
            )
            yield left.members, right.members, (
                np.triu(is_similar, 1) if left is right else is_similar
            )
            return
        for pair in child_pairs:
            yield from self.similar(*pair)

    def _reaches(
        self, overlap: np.ndarray | int, union: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _may_match(self, left: Node, right: Node) -> bool:
        if not self._reaches(
            min(left.largest, right.largest), max(left.smallest, right.smallest)
        ):
            return False
        max_overlap = min(
            int(np.bitwise_count(left.signature & right.signature).sum()),
            left.most_bits,
            right.most_bits,
        )
        return self._reaches(max_overlap, left.smallest + right.smallest - max_overlap)

    def _halves(self, members: np.ndarray) -> list[np.ndarray]:
        """Split in half by size if size alone can prune pairs, otherwise by overlap with the first member."""
        sort_keys = self._sizes[members]
        if self._reaches(sort_keys.min(), sort_keys.max()):
            sort_keys = intersection_sizes(
                self._bitmaps[members[:1]], self._bitmaps[members]
            )[0]
        return np.array_split(members[np.argsort(sort_keys, kind="stable")], 2)
