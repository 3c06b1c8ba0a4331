"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM that uses it.

Two words are similar if they share three-character subsequences, with word boundaries counted as
characters. A subsequence's weight is multiplied by ``decay`` for each character it skips, making
the kernel robust to insertions and deletions. The kernel is normalised to 1 for identical words,
and the SVM is fitted on its Nyström approximation (Williams and Seeger, 2001).
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Characters use 7-bit codes: 0 for a word boundary, 1 to 26 for a to z, and all other characters
# are hashed into the remaining codes.
_BITS = 7
_FIRST_FOLDED = 27
_CELLS_PER_BATCH = 1 << 18


@functools.cache
def _index_triples(length: int) -> np.ndarray:
    return np.array(list(itertools.combinations(range(length), 3))).T


def _by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as indices and character codes (one column per word)."""
    word_array = np.array(words, np.str_)
    code_points = word_array.view(np.int32).reshape(
        len(word_array), word_array.itemsize // 4
    )
    lengths = np.count_nonzero(code_points, axis=1)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        num_batches = (
            1 + len(indices) * _index_triples(length + 2).shape[1] // _CELLS_PER_BATCH
        )
        for batch_indices in np.array_split(indices, num_batches):
            chars = code_points[batch_indices, :length].T
            hashed_codes = _FIRST_FOLDED + chars % (2**_BITS - _FIRST_FOLDED)
            codes = np.zeros((length + 2, len(batch_indices)), np.int32)
            is_ascii_lower = (chars >= ord("a")) & (chars <= ord("z"))
            codes[1:-1] = np.where(is_ascii_lower, chars - ord("a") + 1, hashed_codes)
            yield batch_indices, codes


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted subsequence kernel for non-empty words. Its cost is cubic in word length."""

    decay: float = 0.6

    def _subsequences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of each subsequence (row) of each word (column), and each row's weight."""
        first, middle, last = _index_triples(len(codes))
        keys = (codes << 2 * _BITS)[first] | (codes << _BITS)[middle] | codes[last]
        return keys, (self.decay ** (last - first - 2)).astype(np.float32)

    def _norms(self, codes: np.ndarray) -> np.ndarray:
        """Compute each word's feature-space norm from character matches with a match either side."""
        gaps = np.subtract.outer(np.arange(len(codes)), np.arange(len(codes))) - 1
        gap_weights = np.where(gaps >= 0, self.decay ** gaps.clip(0), 0).astype(
            np.float32
        )
        matches = (codes.T[:, :, None] == codes.T[:, None, :]).astype(
            np.float32, order="C"
        )
        prefix_scores = gap_weights @ matches @ gap_weights.T
        suffix_scores = gap_weights.T @ matches @ gap_weights
        return np.sqrt(
            np.einsum("wij,wij,wij->w", matches, prefix_scores, suffix_scores)
        )

    def _features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each word's index with the keys and normalised weights of its subsequences."""
        for indices, codes in _by_length(words):
            keys, weights = self._subsequences(codes)
            yield from zip(indices, keys.T, weights / self._norms(codes)[:, None])

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between words (rows) and landmarks (columns)."""
        features = list(self._features(landmarks))
        landmark_keys = np.unique(np.concatenate([keys for _, keys, _ in features]))
        key_to_row = np.full(2 ** (3 * _BITS), len(landmark_keys), np.int32)
        key_to_row[landmark_keys] = np.arange(len(landmark_keys))
        feature_matrix = np.zeros((len(landmark_keys) + 1, len(landmarks)), np.float32)
        for column, keys, weights in features:
            np.add.at(feature_matrix[:, column], key_to_row[keys], weights)
        gram_matrix = np.zeros((len(words), len(landmarks)))
        for index, keys, weights in self._features(words):
            gram_matrix[index] = weights @ feature_matrix[key_to_row[keys]]
        return gram_matrix

    def combination(
        self, landmarks: Sequence[str], coefficients: Sequence[float]
    ) -> np.ndarray:
        """Return the weighted sum of the landmark feature vectors, indexed by subsequence key."""
        feature_weights = np.zeros(2 ** (3 * _BITS), np.float32)
        for index, keys, weights in self._features(landmarks):
            np.add.at(feature_weights, keys, coefficients[index] * weights)
        return feature_weights

    def positive_parts(
        self, words: Sequence[str], feature_weights: np.ndarray
    ) -> np.ndarray:
        """Return each word's kernel value with a :meth:`combination`, clipping negatives to 0."""
        scores = np.zeros(len(words))
        for indices, codes in _by_length(words):
            keys, weights = self._subsequences(codes)
            raw_scores = weights @ feature_weights.take(keys)
            scores[indices[raw_scores > 0]] = raw_scores[raw_scores > 0] / self._norms(
                codes[:, raw_scores > 0]
            )
        return scores


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM that scores words.

    A word's margin is ``bias`` plus the weighted sum of its kernel values with the landmarks, if
    that sum is positive. The weighted landmarks are summed in feature space once, so scoring time
    is independent of the number of landmarks. Bigram scores are only meaningful if the bigram
    contains one of the ``anchors``, since no others appear in training.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    anchors: frozenset[str] = frozenset()

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin. Values above 0 indicate the positive class."""
        return self.bias + self.kernel.positive_parts(
            words, _compute_feature_weights(self)
        )


@functools.lru_cache(maxsize=1)
def _compute_feature_weights(machine: KernelMachine) -> np.ndarray:
    return machine.kernel.combination(machine.landmarks, machine.coefficients)


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    signed_costs: np.ndarray,
) -> KernelMachine:
    """Fit a kernel SVM by minimising squared hinge loss. The sign of a word's cost is its label."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel.gram(words, landmarks) @ whitening, np.ones(len(words))]
    )
    *weights, bias = _fit_linear_svm(
        features, np.sign(signed_costs), np.abs(signed_costs)
    )
    coefficients = tuple((whitening @ weights).tolist())
    return KernelMachine(kernel, tuple(landmarks), coefficients, float(bias))


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method, refitting on margin violators until convergence."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights + costs @ (1 - labels * (features @ weights)).clip(0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = labels * (features @ weights) < 1
        weighted_features = features[violates_margin].T * costs[violates_margin]
        hessian = weighted_features @ features[violates_margin] + np.eye(len(weights))
        step = (
            np.linalg.solve(hessian, weighted_features @ labels[violates_margin])
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-7):
            return weights
        weights = next_weights
