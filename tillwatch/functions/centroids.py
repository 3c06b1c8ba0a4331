"""Core k-means algorithm: initialisation, centre updates, start selection and convergence.

Data is accessed only through :class:`Points`, so a distributed table and one store's rows inside a
task get the same fit. Every step covers all the rows:

1. Two scans sample several times as many candidates as there are clusters, weighted by squared
   distance (k-means||; Bahmani et al., 2012).
2. One scan aggregates the rows into small cells around the candidates.
3. All starts are initialised, fitted and ranked on those cells, without a scan. Every row is in a
   cell, so starts are ranked by the exact error of their clustering of the whole table.
4. The best start is run to convergence on the rows. Once its centres move little, the triangle
   inequality shows that most rows cannot change cluster, and only the others are scanned
   (Hamerly, 2010).

This module is pickled by value for Spark's Python workers, so it imports nothing from the package.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

NEUTRAL_RISK = 0.5
RISK_FEATURES = 3

# Each row has a 62-bit hash. Its pseudo-random value in a sampling round is that hash times the
# round's multiplier, modulo this prime, with the hash's top bits as a fractional tie-breaker.
SAMPLING_MODULUS = 2**31 - 1
HASH_RANGE = 2**62

# To absorb rounding error, squared distances within this ratio tie and those below the floor are 0.
TIE_RATIO = 1 + 1e-9
DISTANCE_FLOOR = 1e-20

# Number of candidate sampling scans, and candidates per cluster in each scan.
_CANDIDATE_SCANS = 2
_OVERSAMPLING = 2

# A candidate's rows are bucketed into cells by whether they exceed it on each of the first axes.
CELL_AXES = 6
CELL_MARGIN = 1e-9

# Bounds allow for this many more moves the size of the last, and must skip this fraction of rows.
_LOOKAHEAD_MOVES = 3
_MIN_SKIPPED_FRACTION = 0.5

# Step multiplier for a centre that keeps its direction. Below 2, the error still decreases.
_OVERRELAXATION_FACTOR = 1.9


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres, with the size, mean and sum of squared errors of each cluster.

    An empty cluster has a NaN mean, and no points are assigned to a NaN centre.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    errors: np.ndarray

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> KMeansFit:
        """Build a fit from per-cluster counts, squared errors and coordinate sums."""
        sizes = totals[..., 0]
        means = totals[..., 2:] / np.where(sizes > 0, sizes, np.nan)[..., None]
        return cls(centres, sizes.astype(np.int64), means, totals[..., 1])

    def has_settled(self, tolerance: float) -> np.ndarray:
        """Check whether all centres have converged to their means, relative to cluster variance."""
        squared_shifts = ((self.means - self.centres) ** 2).sum(axis=-1)
        thresholds = tolerance * self.errors / self.sizes.clip(1) + DISTANCE_FLOOR
        return ~(squared_shifts > thresholds).any(axis=-1)


class Points(Protocol):
    """Interface for scanning all points for several models at once.

    ``centres`` holds the centres of every model, and ``models`` selects those to evaluate. The
    totals of a set of points are its count, its squared error and the sum of each coordinate.
    """

    dimensions: int

    def totals(self, centres: np.ndarray, models: np.ndarray) -> np.ndarray:
        """Return the totals per model and cluster."""

    def draw(
        self,
        centres: np.ndarray,
        models: np.ndarray,
        multipliers: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Sample one point per model and bucket, weighted by squared distance; NaN if none.

        ``buckets`` gives each model's bucket count. Points are assigned to buckets at random.
        """

    def cells(self, centres: np.ndarray) -> list[np.ndarray]:
        """Return each model's totals for its non-empty cells, ordered by centre and side."""

    def split(
        self, centres: np.ndarray, models: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Points]:
        """Return the totals of safe and of border points, and the border points to rescan.

        A point is safe if its two nearest centres differ in distance by more than the margin.
        """


def fit_kmeans_variants(
    points: Points,
    variants: Sequence[tuple[int, int]],
    starts: int,
    tolerance: float,
    max_iterations: int,
) -> list[KMeansFit]:
    """Fit k-means for each (cluster count, seed) pair, from the best of ``starts`` initialisations.

    The points must be centred. The variants share their scans, and do not affect each other.
    """
    counts = np.array([count for count, _ in variants])
    rngs = [np.random.default_rng(seed) for _, seed in variants]
    state = _KMeansState(BoundedScans(points), counts, rngs)
    for model, cells in enumerate(
        points.cells(_sample_candidate_centres(points, counts, rngs))
    ):
        start_rngs = rngs[model].spawn(starts)
        centres = _select_initial_centres(
            cells, counts[model], start_rngs, tolerance, max_iterations
        )
        state.centres[model, : counts[model]] = centres
    if not state.settle(tolerance, max_iterations):
        logging.getLogger(__name__).warning(
            "k-means was stopped after %d iterations and may not have settled",
            max_iterations,
        )
    return [state.fit_of(model) for model in range(len(counts))]


def _draw_hash_multipliers(
    rngs: Sequence[np.random.Generator], models: np.ndarray
) -> np.ndarray:
    multipliers = np.zeros(len(rngs), np.int64)
    multipliers[models] = [
        rngs[model].integers(1, SAMPLING_MODULUS) for model in models
    ]
    return multipliers


def _sample_candidate_centres(
    points: Points, counts: np.ndarray, rngs: Sequence[np.random.Generator]
) -> np.ndarray:
    """Return each model's candidates: the global mean plus points sampled with k-means||."""
    models = np.arange(len(counts))
    candidates = np.zeros((len(counts), 1, points.dimensions))
    for _ in range(_CANDIDATE_SCANS):
        samples = points.draw(
            candidates,
            models,
            _draw_hash_multipliers(rngs, models),
            _OVERSAMPLING * counts,
        )
        candidates = np.concatenate([candidates, samples], axis=1)
    return candidates


def _select_initial_centres(
    cells: np.ndarray,
    count: int,
    rngs: Sequence[np.random.Generator],
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Cluster the cells with one k-means++ start per RNG and return the lowest-error centres."""
    sizes = cells[:, 0]
    hashes = np.random.default_rng(0).integers(HASH_RANGE, size=len(cells))
    cell_means = ArrayPoints(cells[:, 2:] / sizes[:, None], hashes, sizes)
    state = _KMeansState(cell_means, np.full(len(rngs), count), rngs)
    for _ in range(count):
        state.add_centres(np.arange(len(rngs)))
    state.settle(tolerance, max_iterations)
    errors = state.totals[..., 1].sum(axis=1)
    return state.centres[(errors <= errors.min() * TIE_RATIO + DISTANCE_FLOOR).argmax()]


class BoundedScans:
    """Computes totals over all points while skipping those that cannot have changed cluster.

    The gap between a point's two nearest centres shrinks by at most the two largest centre moves.
    Points with a wide gap are aggregated once and skipped until the drift reaches the margin.
    """

    def __init__(self, points: Points) -> None:
        self.points = points
        self.dimensions = points.dimensions
        self.draw = points.draw
        self._last: np.ndarray | None = None
        self._bounds: _Bounds | None = None

    def totals(self, centres: np.ndarray, models: np.ndarray) -> np.ndarray:
        """See :meth:`Points.totals`. A model omitted once must be omitted from all later calls."""
        previous, self._last = self._last, centres.copy()
        if previous is None:
            return self.points.totals(centres, models)
        if self._bounds and self._bounds.hold_for(centres, models):
            return self._bounds.totals(centres, models)
        margins = _LOOKAHEAD_MOVES * _centre_drift(previous, centres)
        safe, border, border_points = self.points.split(centres, models, margins)
        all_safe = np.zeros((len(centres), *safe.shape[1:]))
        all_safe[models] = safe
        use_bounds = (
            safe[..., 0].sum() >= _MIN_SKIPPED_FRACTION * (safe + border)[..., 0].sum()
        )
        self._bounds = (
            _Bounds(self._last, margins, all_safe, border_points)
            if use_bounds
            else None
        )
        return safe + border


@dataclass(frozen=True)
class _Bounds:
    """Cached totals of the points that were ``safe`` at ``anchors``, and the points to rescan."""

    anchors: np.ndarray
    margins: np.ndarray
    safe: np.ndarray
    border: Points

    def hold_for(self, centres: np.ndarray, models: np.ndarray) -> bool:
        return bool((_centre_drift(self.anchors, centres) < self.margins)[models].all())

    def totals(self, centres: np.ndarray, models: np.ndarray) -> np.ndarray:
        safe = self.safe[models]
        old = np.nan_to_num(self.anchors[models])
        new = np.nan_to_num(centres[models])
        sizes, sums = safe[..., :1], safe[..., 2:]
        safe[..., 1] += ((new - old) * (sizes * (new + old) - 2 * sums)).sum(axis=2)
        safe[..., 1] = safe[..., 1].clip(0)
        return safe + self.border.totals(centres, models)


def _centre_drift(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Sum each model's two largest centre moves; infinite if a centre was added or removed."""
    moves = np.nan_to_num(np.linalg.norm(after - before, axis=2))
    moves[np.isnan(before[..., 0]) != np.isnan(after[..., 0])] = np.inf
    return np.sort(moves, axis=1)[:, -2:].sum(axis=1)


class _KMeansState:
    """The current centres of several models, and their totals from the latest scan."""

    def __init__(
        self,
        points: Points | BoundedScans,
        counts: np.ndarray,
        rngs: Sequence[np.random.Generator],
    ) -> None:
        self.points = points
        self.counts = counts
        self.streams = rngs
        self.centres = np.full((len(counts), counts.max(), points.dimensions), np.nan)
        self.last_moves = np.zeros_like(self.centres)
        self.totals = np.zeros((len(counts), counts.max(), 2 + points.dimensions))

    def add_centres(self, models: np.ndarray) -> None:
        """Sample a centre for the first cluster without one in each of the given models."""
        multipliers = _draw_hash_multipliers(self.streams, models)
        buckets = np.ones_like(self.counts)
        samples = self.points.draw(self.centres, models, multipliers, buckets)
        self.centres[models, np.isnan(self.centres[models, :, 0]).argmax(axis=1)] = (
            samples[:, 0]
        )

    def settle(self, tolerance: float, max_iterations: int) -> bool:
        """Run Lloyd's algorithm, skipping converged models, and return whether all converged."""
        models = np.arange(len(self.counts))
        self.totals = self.points.totals(self.centres, models)
        for _ in range(max_iterations):
            fit = KMeansFit.from_totals(self.centres[models], self.totals[models])
            has_residual = fit.errors.sum(axis=1) > DISTANCE_FLOOR * fit.sizes.sum(
                axis=1
            )
            needs_centre = has_residual & (
                (fit.sizes > 0).sum(axis=1) < self.counts[models]
            )
            active = needs_centre | ~fit.has_settled(tolerance)
            if not active.any():
                return True
            self._move(models[active], (fit.means - fit.centres)[active])
            if needs_centre.any():
                self.add_centres(models[needs_centre])
            models = models[active]
            self.totals[models] = self.points.totals(self.centres, models)
        return False

    def _move(self, models: np.ndarray, moves: np.ndarray) -> None:
        same_direction = (moves * self.last_moves[models]).sum(
            axis=2, keepdims=True
        ) > 1e-12
        self.centres[models] += (
            np.where(same_direction, _OVERRELAXATION_FACTOR, 1.0) * moves
        )
        self.last_moves[models] = moves

    def fit_of(self, model: int) -> KMeansFit:
        """Return the current fit of one model."""
        count = self.counts[model]
        return KMeansFit.from_totals(
            self.centres[model, :count], self.totals[model, :count]
        )


class ArrayPoints:
    """In-memory implementation of :class:`Points`, with a hash and a weight per point.

    ``weights`` is a scalar, one value per point, or one value per model and point.
    """

    _CHUNK_ROWS = 20_000

    def __init__(
        self, points: np.ndarray, hashes: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> None:
        self.points = points
        self.hashes = hashes
        self.weights = weights
        self.dimensions = points.shape[1]

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centre and the two smallest squared distances per model and point."""
        centres = np.where(np.isnan(centres), np.inf, centres)
        centre_ids = np.arange(centres.shape[1])[:, None]
        chunks = []
        for start in range(0, len(self.points), self._CHUNK_ROWS):
            axes = enumerate(self.points[start : start + self._CHUNK_ROWS].T)
            distances = sum(
                (values - centres[:, :, axis, None]) ** 2 for axis, values in axes
            )
            min_distances = distances.min(axis=1)
            labels = (distances <= min_distances[:, None] * TIE_RATIO).argmax(axis=1)
            other_distances = np.where(centre_ids == labels[:, None], np.inf, distances)
            chunks.append((labels, min_distances, other_distances.min(axis=1)))
        return tuple(map(np.hstack, zip(*chunks, strict=True)))

    def totals(self, centres: np.ndarray, models: np.ndarray) -> np.ndarray:
        labels, distances, _ = self.nearest(centres[models])
        return self._summed(
            labels, centres.shape[1], distances, self._weights(centres)[models]
        )

    def draw(
        self,
        centres: np.ndarray,
        models: np.ndarray,
        multipliers: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        distances = np.nan_to_num(self.nearest(centres[models])[1], posinf=1.0)
        rates = (
            np.where(distances > DISTANCE_FLOOR, distances, 0)
            * self._weights(centres)[models]
        )
        mixed_hashes = (
            self.hashes
            % SAMPLING_MODULUS
            * multipliers[models, None]
            % SAMPLING_MODULUS
        )
        sample_keys = -np.log1p(
            -(mixed_hashes + self.hashes / HASH_RANGE) / SAMPLING_MODULUS
        )
        sample_keys = np.where(
            rates > 0, sample_keys / rates.clip(DISTANCE_FLOOR), np.inf
        )
        samples = np.full((len(models), buckets.max(), self.dimensions), np.nan)
        for bucket in range(buckets.max()):
            keys = np.where(
                mixed_hashes % buckets[models, None] == bucket, sample_keys, np.inf
            )
            has_sample = np.isfinite(keys.min(axis=1))
            samples[has_sample, bucket] = self.points[keys.argmin(axis=1)[has_sample]]
        return samples

    def cells(self, centres: np.ndarray) -> list[np.ndarray]:
        labels, distances, _ = self.nearest(centres)
        cell_ids = labels
        axes = min(self.dimensions, CELL_AXES)
        for axis in range(axes):
            centre_coords = np.take_along_axis(centres[..., axis], labels, axis=1)
            cell_ids = 2 * cell_ids + (
                self.points[:, axis] > centre_coords + CELL_MARGIN
            )
        totals = self._summed(
            cell_ids, centres.shape[1] << axes, distances, self._weights(centres)
        )
        return [cells[cells[:, 0] > 0] for cells in totals]

    def split(
        self, centres: np.ndarray, models: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, ArrayPoints]:
        labels, distances, second = self.nearest(centres[models])
        weights = self._weights(centres)
        border_weights = weights.copy()
        border_weights[models] *= (
            np.sqrt(second) <= np.sqrt(distances) + margins[models, None]
        )
        safe, border = (
            self._summed(labels, centres.shape[1], distances, subset_weights[models])
            for subset_weights in (weights - border_weights, border_weights)
        )
        return safe, border, ArrayPoints(self.points, self.hashes, border_weights)

    def _weights(self, centres: np.ndarray) -> np.ndarray:
        return np.broadcast_to(self.weights, (len(centres), len(self.points)))

    def _summed(
        self, groups: np.ndarray, count: int, distances: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted totals per model and group."""
        bin_ids = (groups + count * np.arange(len(groups))[:, None]).ravel()
        terms = ((weights * term).ravel() for term in (1, distances, *self.points.T))
        sums = [np.bincount(bin_ids, term, len(groups) * count) for term in terms]
        return np.stack(sums, axis=1).reshape(len(groups), count, -1)


def cluster_risks(means: np.ndarray) -> np.ndarray:
    """Score cluster risk from 0 to 1 by the mean of the first three features in original units.

    All risks are neutral with fewer features, or if that mean is the same for every cluster.
    """
    scores = means[:, :RISK_FEATURES].mean(axis=1)
    low, high = np.nanmin(scores), np.nanmax(scores)
    if means.shape[1] < RISK_FEATURES or np.isclose(low, high, rtol=1e-12, atol=1e-15):
        return np.full(len(means), NEUTRAL_RISK)
    return (scores - low) / (high - low)


def cluster_rows(
    values: np.ndarray,
    hashes: np.ndarray,
    count: int,
    seed: int,
    starts: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Standardise and cluster rows in memory, returning each row's cluster and cluster risk."""
    is_constant = values.min(axis=0) == values.max(axis=0)
    mean = np.where(is_constant, values[0], values.mean(axis=0))
    stddev = np.where(is_constant, 1.0, values.std(axis=0))
    points = ArrayPoints((values - mean) / stddev, hashes)
    (fit,) = fit_kmeans_variants(
        points, [(count, seed)], starts, tolerance, max_iterations
    )
    labels = points.nearest(fit.centres[None])[0][0]
    return labels.astype(np.int32), cluster_risks(fit.means * stddev + mean)[labels]
