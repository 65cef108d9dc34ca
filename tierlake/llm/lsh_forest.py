"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree gives a set a label of eight one-byte MinHash values, packed into a 64-bit integer. The
sorted labels form a prefix trie, in which a node is a run of labels with the same prefix.
Two sets of Jaccard similarity ``s`` share a node at depth ``d`` with probability ``s ** d``.
"""

from dataclasses import dataclass

import numpy as np

from tierlake.llm.arrays import mix64, odd_multipliers

DEPTH = 8
TREE_SHIFT = 56


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries that finds each similar pair with probability ``recall``."""

    trees: int = 32
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not 0 < self.trees < 128:
            raise ValueError("a forest has between 1 and 127 trees")

    def reaches_recall(
        self, similarity: float | np.ndarray, depth: int
    ) -> bool | np.ndarray:
        """Return whether this prefix length meets the target recall for sets of this similarity."""
        return (1 - similarity**depth) ** self.trees <= 1 - self.recall

    def shortest_prefix(self, threshold: float) -> int:
        """Return the greatest depth that meets the target recall at similarity ``threshold``.

        Searches never need a shorter prefix than this.
        """
        for depth in range(DEPTH, 0, -1):
            if self.reaches_recall(threshold, depth):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach the recall at similarity {threshold}"
        )

    def labels(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of labels, one per tree, for each set of hashes. Sets must be non-empty."""
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        minhashes = np.empty((self.trees * DEPTH, len(offsets) - 1), np.uint32)
        for row, multiplier in zip(
            minhashes, odd_multipliers(len(minhashes)).astype(np.uint32)
        ):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, permuted), offsets[:-1], out=row
            )
        return np.ascontiguousarray(mix64(minhashes).astype(np.uint8).T).view("<u8")

    def nodes(self, labels: np.ndarray, depth: int) -> np.ndarray:
        """Return the key of each label's node at ``depth``, with the tree index in the top byte."""
        tree_bits = np.arange(self.trees) << TREE_SHIFT
        return tree_bits | (
            mix64(_prefixes(labels, depth)) >> np.uint64(64 - TREE_SHIFT)
        ).view(np.int64)


class LshTries:
    """A small in-memory forest for finding candidate pairs between ``left`` and ``right`` rows."""

    def __init__(self, labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        order = np.argsort(labels.T, axis=1)
        self._tree = np.arange(len(order))[:, None]
        self._sorted = labels.T[self._tree, order]
        ranks = np.argsort(order, axis=1)
        self._left = ranks[:, left]
        self._right = ranks[:, right]

    def meet(self, depth: int, trees: slice = slice(None)) -> np.ndarray:
        """Return a mask of the pairs that share a node at ``depth`` in any of the given trees."""
        prefixes = _prefixes(self._sorted, depth)
        node_ids = np.zeros(prefixes.shape, np.min_scalar_type(prefixes.shape[1]))
        node_ids[:, 1:] = np.cumsum(prefixes[:, 1:] != prefixes[:, :-1], axis=1)
        left = node_ids[self._tree, self._left][trees]
        right = node_ids[self._tree, self._right][trees]
        return (left[:, :, None] == right[:, None, :]).any(axis=0)

    def search(
        self, forest: LshForest, candidate_mask: np.ndarray, similarity: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs that collide as the prefix is shortened.

        All trees are traversed bottom-up together. A pair is pruned once sets of its
        ``similarity`` would have collided with probability at least the forest's recall.
        """
        found = np.zeros_like(candidate_mask)
        for depth in range(DEPTH, 0, -1):
            if not candidate_mask.any():
                break
            found |= candidate_mask & self.meet(depth)
            candidate_mask = candidate_mask & ~found
            candidate_mask[candidate_mask] = ~forest.reaches_recall(
                similarity[candidate_mask], depth
            )
        return found


def _prefixes(labels: np.ndarray, depth: int) -> np.ndarray:
    return labels >> np.uint64(8 * (DEPTH - depth))
