"""Gradient-boosted trees for binary classification (Friedman, 2001), small enough to ship to tasks.

Inference runs in the task that parsed the page, so its nodes are never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 32
_RIDGE = 1.0


class Tree(NamedTuple):
    """A complete binary tree, with nodes numbered from 1.

    Node ``n`` branches to ``2n + 1`` if its threshold is exceeded, and to ``2n`` otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def values(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in an ``(n_features, n_samples)`` matrix."""
        n_samples = samples.shape[1]
        flat = samples.ravel()
        columns = np.arange(n_samples)
        offsets = self.features * n_samples
        node = np.ones(n_samples, np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                flat.take(offsets.take(node) + columns) > self.thresholds.take(node)
            )
        return self.leaves.take(node - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted tree ensemble."""

    trees: tuple[Tree, ...]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds per sample of an ``(n_features, n_samples)`` matrix."""
        return sum(
            (tree.values(samples) for tree in self.trees), np.zeros(samples.shape[1])
        )


@dataclass(frozen=True)
class Boosting:
    """A gradient boosting trainer and its hyperparameters.

    Each tree is fitted on about ``points_per_tree`` samples, drawn by gradient magnitude.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.25
    points_per_tree: int = 6000
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimise the logistic loss, fitting one tree per Newton step."""
        samples = np.ascontiguousarray(samples)
        bin_edges = np.array([_compute_bin_edges(values) for values in samples])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples)], np.uint8
        )
        rng = np.random.default_rng(self.seed)
        log_odds = np.zeros(len(labels))
        trees = []
        for _ in range(self.trees):
            probability = 1 / (1 + np.exp(-log_odds))
            gradient = probability - labels
            hessian = probability * (1 - probability)
            weights = np.abs(gradient) + 1e-9
            inclusion_prob = np.minimum(
                1, weights * self.points_per_tree / weights.sum()
            )
            sampled = np.flatnonzero(rng.random(len(labels)) < inclusion_prob)
            gradient_stats = (
                np.array([gradient[sampled], hessian[sampled]])
                / inclusion_prob[sampled]
            )
            trees.append(self._grown(binned[:, sampled], bin_edges, gradient_stats))
            log_odds += trees[-1].values(samples)
        return BoostedTrees(tuple(trees))

    def _grown(
        self, binned: np.ndarray, bin_edges: np.ndarray, gradient_stats: np.ndarray
    ) -> Tree:
        """Grow one tree level by level from histograms of the gradients and Hessians."""
        n_features, n_samples = binned.shape
        flat_bins = binned + _BINS * np.arange(n_features)[:, None]
        tiled_stats = np.tile(gradient_stats, n_features)
        node, features, thresholds = np.zeros(n_samples, np.int64), [0], [0.0]
        for level in range(self.depth):
            shape = (2**level, n_features, _BINS)
            indices = (flat_bins + node * n_features * _BINS).ravel()
            histograms = [
                np.bincount(indices, values, np.prod(shape)) for values in tiled_stats
            ]
            left = np.reshape(histograms, (2, *shape)).cumsum(axis=-1)
            right = left[..., -1:] - left
            gain = left[0] ** 2 / (left[1] + _RIDGE) + right[0] ** 2 / (
                right[1] + _RIDGE
            )
            feature, split_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), _BINS
            )
            node = 2 * node + (
                binned[feature[node], np.arange(n_samples)] > split_bin[node]
            )
            features += feature.tolist()
            thresholds += bin_edges[feature, split_bin].tolist()
        gradient, hessian = (
            np.bincount(node, values, 2**self.depth) for values in gradient_stats
        )
        leaves = -self.learning_rate * gradient / (hessian + _RIDGE)
        return Tree(np.array(features), np.array(thresholds, np.float32), leaves)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: its distinct values, or quantiles if it has too many."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)
