"""Brute-force reference implementations in Python and NumPy for validating Spark results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

from tillwatch.settings import BEHAVIOUR_METRICS, EMPLOYEE_MONTH

KEY_COLUMNS = list(EMPLOYEE_MONTH)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def read_archive_pdf(sf_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{sf_dir}/employee_archive.parquet").sort_values(
        KEY_COLUMNS, ignore_index=True
    )


def beside(archive_pdf: pd.DataFrame, result_df) -> pd.DataFrame:
    """Join the result's new columns onto the archive, asserting that their keys match exactly."""
    result_pdf = result_df.toPandas()
    assert sorted(map(tuple, result_pdf[KEY_COLUMNS].values)) == sorted(
        map(tuple, archive_pdf[KEY_COLUMNS].values)
    )
    return archive_pdf.merge(
        result_pdf[KEY_COLUMNS + [c for c in result_pdf if c not in archive_pdf]],
        on=KEY_COLUMNS,
    )


def rates(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(BEHAVIOUR_METRICS)].fillna(0).to_numpy(float)


def standardize(values: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    by = values if by is None else by
    return (values - by.mean(0)) / np.where(np.ptp(by, axis=0) > 0, by.std(0), np.inf)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(2)


def best_kmeans_inertia(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest inertia (sum of squared distances) across ten k-means++ runs."""
    if len(np.unique(points, axis=0)) <= n_clusters:
        return 0.0
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            weights = squared_distances(points, centroids).min(1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(1)
            new_centroids = np.array(
                [points[labels == label].mean(0) for label in np.unique(labels)]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        inertias.append(squared_distances(points, centroids).min(1).sum())
    return min(inertias)


def evaluate_clustering(points: np.ndarray, labels) -> tuple[np.ndarray, int]:
    """Return squared distances to assigned centroids and the number of points closer to another."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[assignments == i].mean(0) for i in range(len(cluster_ids))]
    )
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), assignments]
    return assigned_distances, int((distances.min(1) < assigned_distances - 1e-9).sum())


def cluster_risks(values: np.ndarray, labels) -> np.ndarray:
    cluster_means = (
        pd.Series(values[:, :3].mean(1))
        .groupby(np.asarray(labels))
        .transform("mean")
        .values
    )
    span = np.ptp(cluster_means)
    return (
        (cluster_means - cluster_means.min()) / span
        if span > 1e-12
        else np.full(len(cluster_means), 0.5)
    )


def assert_valid_kmeans(
    values: np.ndarray, labels, risks, n_clusters: int = 5
) -> np.ndarray:
    """Assert convergence, near-optimal inertia and correct risks, and return the squared errors."""
    points = standardize(values)
    squared_errors, n_misassigned = evaluate_clustering(points, labels)
    assert len(set(labels)) == min(n_clusters, len(np.unique(points, axis=0)))
    assert n_misassigned <= 0.01 * len(points)
    assert squared_errors.sum() <= 1.1 * best_kmeans_inertia(points, n_clusters) + 1e-9
    np.testing.assert_allclose(risks, cluster_risks(values, labels), atol=1e-9)
    return squared_errors


def is_within_rank_error(
    values, estimate: float, probability: float, relative_error: float
) -> bool:
    values, count = np.asarray(values), len(values)
    return (
        values.min() <= estimate <= values.max()
        and (values < estimate).sum() <= (probability + relative_error) * count + 1
        and (values <= estimate).sum() >= (probability - relative_error) * count - 1
    )


def find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
