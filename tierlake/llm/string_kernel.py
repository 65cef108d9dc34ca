"""A support vector machine using the gap-weighted subsequence kernel (Lodhi et al., 2002).

Words are similar if they share three-letter subsequences. The weight of an occurrence decays with
each skipped letter, so a word with inserted characters stays close to the original.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tierlake.llm.arrays import odd_multipliers, parent_indices, runs, slices_by_size
from tierlake.llm.words import code_points, is_letter

GAP_DECAY = 0.7
MAX_GAPS = 3
_FEATURE_BITS = 22
_GAP_BITS = MAX_GAPS.bit_length()
_LETTERS_PER_CHUNK = 1 << 14


def embed(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embed words as sparse unit vectors whose dot products give the kernel.

    Returns (word index, feature, value) arrays, where a feature is the hash of a subsequence.
    Non-letters are ignored, and a boundary marker is added at each end of the word.
    """
    chars, offsets = code_points([f" {word} " for word in words])
    keep_mask = is_letter(chars)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    word_idx = parent_indices(offsets)[keep_mask] << _FEATURE_BITS + _GAP_BITS
    first_hash, middle_hash, last_hash = (
        odd_multipliers(3).astype(np.uint32)[:, None] * chars[keep_mask]
    )
    packed_keys = []
    for gaps in range(MAX_GAPS + 1):
        starts = np.flatnonzero(word_idx[: -gaps - 2] == word_idx[gaps + 2 :])
        outer_hash = first_hash[starts] + last_hash[starts + gaps + 2]
        tags = word_idx[starts] | gaps
        for middle in range(1, gaps + 2):
            features = (outer_hash + middle_hash[starts + middle]) >> 32 - _FEATURE_BITS
            packed_keys.append(tags | features << _GAP_BITS)
    occurrences = np.sort(np.concatenate(packed_keys))
    weights = (GAP_DECAY ** np.arange(MAX_GAPS + 1)).take(
        occurrences & (1 << _GAP_BITS) - 1
    )
    entries = occurrences >> _GAP_BITS
    run_starts = runs(entries)[:-1]
    entries = entries[run_starts]
    values = np.add.reduceat(weights, run_starts)
    word_idx = entries >> _FEATURE_BITS
    feature = entries & (1 << _FEATURE_BITS) - 1
    return (
        word_idx,
        feature,
        values / np.sqrt(np.bincount(word_idx, values * values))[word_idx],
    )


class NystroemApproximation:
    """Nystroem approximation that represents words by kernel values against a few landmarks."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        word_idx, feature, value = embed(landmarks)
        self.features, feature_idx = np.unique(feature, return_inverse=True)
        self._vectors = np.zeros((len(self.features), len(landmarks)), np.float32)
        self._vectors[feature_idx, word_idx] = value
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks))
        self._whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        word_idx, feature, value = embed(words)
        is_shared = np.isin(feature, self.features)
        word_idx = word_idx[is_shared]
        value = value[is_shared].astype(np.float32)
        feature_idx = np.searchsorted(self.features, feature[is_shared])
        result = np.zeros((len(words), self._vectors.shape[1]))
        bounds = runs(word_idx)
        for start, stop in zip(bounds, bounds[1:]):
            result[word_idx[start]] = (
                value[start:stop] @ self._vectors[feature_idx[start:stop]]
            )
        return result

    def coordinates(self, words: Sequence[str]) -> np.ndarray:
        """Return dense vectors whose dot products approximate the kernel (exact for landmarks)."""
        return self.kernel(words) @ self._whitening

    def feature_weights(self, coef: np.ndarray) -> np.ndarray:
        """Convert coefficients in the Nystroem space to one weight per entry in ``features``."""
        return self._vectors @ (self._whitening @ coef).astype(np.float32)


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM decision function for words.

    The weighted sum of landmark kernels is precomputed as one weight per subsequence, so inference
    cost is independent of the number of landmarks.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        nystroem: NystroemApproximation,
        words: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Minimize the squared hinge loss with Newton's method (Keerthi and DeCoste, 2005)."""
        signed_features = np.column_stack(
            [nystroem.coordinates(words), np.ones(len(words))]
        )
        signed_features *= labels[:, None]

        def objective(coef: np.ndarray) -> float:
            return (
                coef @ coef
                + sample_weights @ np.maximum(1 - signed_features @ coef, 0) ** 2
            )

        coef = np.zeros(signed_features.shape[1])
        while True:
            violates_margin = signed_features @ coef < 1
            sqrt_weights = np.sqrt(sample_weights[violates_margin])
            support = signed_features[violates_margin] * sqrt_weights[:, None]
            newton_coef = np.linalg.solve(
                support.T @ support + np.eye(len(coef)), sqrt_weights @ support
            )
            next_coef = min(
                (coef + (newton_coef - coef) / 2**k for k in range(8)), key=objective
            )
            if objective(next_coef) >= 0.999 * objective(coef):
                return cls(
                    nystroem.features, nystroem.feature_weights(coef[:-1]), coef[-1]
                )
            coef = next_coef

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's signed distance from the decision boundary, in margin widths."""
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        result = np.full(len(words), float(self.bias))
        for chunk in slices_by_size(
            np.fromiter(map(len, words), np.int64), _LETTERS_PER_CHUNK
        ):
            word_idx, feature, value = embed(words[chunk])
            result[chunk] += np.bincount(
                word_idx, value * weights.take(feature), len(result[chunk])
            )
        return result
