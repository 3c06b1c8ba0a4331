"""Test behaviour clustering against NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import assert_same_rows, frame, spark_conf
from tillwatch import Inputs
from tillwatch.distributed import kmeans
from tillwatch.distributed.groups import MAX_GROUP_ROWS_SETTING
from tillwatch.functions import centroids
from tillwatch.jobs import model_store
from tillwatch.operators import clustering
from tillwatch.plans.clusters import queries
from tillwatch.settings import BEHAVIOUR_METRICS, EXCEPTION_RATES, ClusterOptions
from tillwatch.sources.schemas import ARCHIVE
from tillwatch.sources.workspace import materialize


def fit_and_assign_clusters(rows, **options):
    return clustering.with_clusters(
        rows, clustering.fit_clusters(rows, ClusterOptions(**options))
    )


def create_archive_at_levels(spark, levels):
    records = (
        {
            "employee_id": employee_id,
            "year_month": "2024-01",
            **dict.fromkeys(EXCEPTION_RATES, level),
        }
        for employee_id, level in enumerate(levels)
    )
    return frame(spark, ARCHIVE, records)


def test_behaviour_clusters_converge_to_near_optimal_fit(spark, folder):
    result_pdf = brute.beside(
        brute.read_archive_pdf(folder), queries.behaviour_clusters(spark, folder)
    )
    squared_errors = brute.assert_valid_kmeans(
        brute.rates(result_pdf), result_pdf.cluster, result_pdf.cluster_risk
    )
    assert set(result_pdf.cluster) == set(range(5))
    np.testing.assert_allclose(
        result_pdf.centre_distance, np.sqrt(squared_errors), atol=1e-9
    )


def test_fit_is_valid_on_larger_dataset(spark, medium):
    result_pdf = brute.beside(
        brute.read_archive_pdf(medium), queries.behaviour_clusters(spark, medium)
    )
    brute.assert_valid_kmeans(
        brute.rates(result_pdf), result_pdf.cluster, result_pdf.cluster_risk
    )


def test_mllib_produces_valid_clusters(spark, folder):
    result_pdf = brute.beside(
        brute.read_archive_pdf(folder), queries.cluster_risk_mllib(spark, folder)
    )
    squared_errors = brute.assert_valid_kmeans(
        brute.rates(result_pdf), result_pdf.cluster, result_pdf.cluster_risk
    )
    np.testing.assert_allclose(
        result_pdf.centre_distance, np.sqrt(squared_errors), atol=1e-9
    )
    brute.assert_valid_kmeans(
        brute.rates(result_pdf), *[result_pdf.default_cluster_risk] * 2
    )


@pytest.mark.parametrize("options", [{}, {"method": "mllib", "starts": 2}], ids=str)
def test_clusters_do_not_depend_on_partitioning(spark, small, options):
    archive_df = Inputs.in_folder(spark, small).archive
    repartitioned_df = materialize(archive_df.repartition(7, "cash_rate"))
    assert_same_rows(
        fit_and_assign_clusters(repartitioned_df, **options),
        fit_and_assign_clusters(archive_df, **options),
    )


@pytest.mark.parametrize(
    ("levels", "risks"),
    [
        ([0.0, None, 0.1, 0.1, 0.4, 0.4], [0, 0, 0.25, 0.25, 1, 1]),
        ([0.1, 0.1, 0.1], [0.5, 0.5, 0.5]),
        ([0.3], [0.5]),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, levels, risks):
    rows = (
        fit_and_assign_clusters(create_archive_at_levels(spark, levels))
        .orderBy("employee_id")
        .collect()
    )
    assert [row.cluster_risk for row in rows] == pytest.approx(risks)
    assert len({row.cluster for row in rows}) == len(set(risks))


def test_risk_is_neutral_with_fewer_than_three_features(spark):
    df = create_archive_at_levels(spark, [0.0, 0.1, 0.4]).select(
        "employee_id", "refund_rate", "void_rate"
    )
    assert {row.cluster_risk for row in fit_and_assign_clusters(df).collect()} == {0.5}


def test_warns_when_max_iterations_is_reached(spark, caplog):
    fit_and_assign_clusters(
        create_archive_at_levels(spark, np.linspace(0, 1, 200) ** 2),
        starts=1,
        max_iterations=1,
    )
    assert "may not have settled" in caplog.text


class ScanTrackingPoints(centroids.ArrayPoints):
    """Record the fraction of points read by each scan."""

    def __init__(self, points, scans, weights=1.0):
        hashes = np.random.default_rng(0).integers(
            centroids.HASH_RANGE, size=len(points)
        )
        super().__init__(points, hashes, weights)
        self.scans = scans

    def nearest(self, centres):
        self.scans.append(np.mean(self.weights))
        return super().nearest(centres)

    def split(self, centres, models, margins):
        stable_stats, boundary_stats, boundary_points = super().split(
            centres, models, margins
        )
        return (
            stable_stats,
            boundary_stats,
            ScanTrackingPoints(self.points, self.scans, boundary_points.weights),
        )


@pytest.mark.parametrize("seed", range(4))
def test_distance_bounds_limit_full_scans_without_changing_fit(
    medium, monkeypatch, seed
):
    points = brute.standardize(brute.rates(brute.read_archive_pdf(medium)))
    scans = []
    (bounded_fit,) = centroids.fit_kmeans_variants(
        ScanTrackingPoints(points, scans), [(5, seed)], 10, 2.5e-5, 300
    )
    assert scans.count(1) <= 8 and min(scans) <= 0.5
    assert bounded_fit.errors.sum() <= 1.01 * brute.best_kmeans_inertia(points, 5)
    monkeypatch.setattr(centroids, "BoundedScans", lambda unbounded: unbounded)
    (unbounded_fit,) = centroids.fit_kmeans_variants(
        ScanTrackingPoints(points, []), [(5, seed)], 10, 2.5e-5, 300
    )
    assert list(bounded_fit.sizes) == list(unbounded_fit.sizes)
    np.testing.assert_allclose(
        [*bounded_fit.centres, bounded_fit.errors],
        [*unbounded_fit.centres, unbounded_fit.errors],
    )


def test_rare_outliers_form_separate_cluster(spark):
    inliers = np.random.default_rng(0).normal(0.02, 0.002, 20_000)
    high_risk_df = fit_and_assign_clusters(
        create_archive_at_levels(spark, [0.9, 0.9, 0.9, *inliers])
    ).where("cluster_risk > 0.5")
    assert sorted(row.employee_id for row in high_risk_df.collect()) == [0, 1, 2]


def test_rescans_only_points_near_cluster_boundary(spark):
    df = spark.range(101).selectExpr("id / 100 AS _x0")
    points = kmeans.DataFramePoints(df, 1)
    model_indices = np.array([0])
    stable_stats, boundary_stats, boundary_points = points.split(
        np.array([[[0.25], [0.75]]]), model_indices, np.array([0.05])
    )
    assert sorted(row["_x0"] for row in boundary_points.points.collect()) == [
        0.48,
        0.49,
        0.5,
        0.51,
        0.52,
    ]
    assert (list(stable_stats[0, :, 0]), list(boundary_stats[0, :, 0])) == (
        [48, 48],
        [3, 2],
    )
    points.release()
    assert not boundary_points.points.storageLevel.useMemory


def test_rejects_infinite_rates(spark):
    with pytest.raises(ValueError, match="infinite"):
        fit_and_assign_clusters(create_archive_at_levels(spark, [0.1, float("inf")]))


def test_reproducible_clusters_match_reference_implementation(spark, folder):
    result_pdf = brute.beside(
        brute.read_archive_pdf(folder), queries.reproducible_clusters(spark, folder)
    )
    points = brute.standardize(brute.rates(result_pdf))

    def squared_distances(centres):
        return brute.squared_distances(points, np.array(list(centres))).round(9)

    centres = {0: points[squared_distances([np.zeros(5)]).argmin()]}
    while len(centres) < 5 and squared_distances(centres.values()).min(1).max() > 0:
        centres[len(centres)] = points[
            squared_distances(centres.values()).min(1).argmax()
        ]
    for _ in range(11):
        labels = np.array(list(centres))[squared_distances(centres.values()).argmin(1)]
        centres = {
            label: points[labels == label].mean(0) for label in np.unique(labels)
        }
    assert list(result_pdf.cluster) == list(labels)
    np.testing.assert_allclose(
        result_pdf.cluster_risk,
        brute.cluster_risks(brute.rates(result_pdf), labels),
        atol=1e-9,
    )


def test_sweep_reports_near_optimal_fit_for_each_k(spark, folder):
    features = brute.rates(brute.read_archive_pdf(folder))
    points = brute.standardize(features)
    sweep_pdf = (
        queries.cluster_count_sweep(spark, folder)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert sweep_pdf.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    for num_clusters, clusters_pdf in sweep_pdf.groupby("k"):
        centres = brute.standardize(brute.rates(clusters_pdf), by=features)
        distances = brute.squared_distances(points, centres)
        labels = distances.argmin(1)
        assert list(clusters_pdf.member_count) == list(np.bincount(labels))
        np.testing.assert_allclose(
            clusters_pdf.within_ss, np.bincount(labels, distances.min(1)), atol=1e-6
        )
        for label, centre in enumerate(centres):
            assert np.linalg.norm(points[labels == label].mean(0) - centre) < 0.1
        assert clusters_pdf.within_ss.sum() <= 1.1 * brute.best_kmeans_inertia(
            points, num_clusters
        )


def test_saved_model_assigns_new_months_to_historical_clusters(spark, folder):
    result_df = queries.saved_cluster_model_scoring(spark, folder)
    result_pdf = brute.beside(brute.read_archive_pdf(folder), result_df)
    assert list(result_pdf.trained) == list(result_pdf.year_month < "2023-01")
    train_pdf = result_pdf[result_pdf.trained]
    brute.assert_valid_kmeans(
        brute.rates(train_pdf), train_pdf.cluster, train_pdf.cluster_risk
    )
    points = brute.standardize(brute.rates(result_pdf), by=brute.rates(train_pdf))
    centres = np.array(
        [
            points[result_pdf.trained & (result_pdf.cluster == c)].mean(0)
            for c in range(5)
        ]
    )
    assert (
        brute.squared_distances(points, centres).argmin(1) == result_pdf.cluster
    ).mean() >= 0.99
    assert result_pdf.groupby("cluster").cluster_risk.nunique().max() == 1


def test_assigns_no_clusters_without_training_months(spark, odd):
    result_df = queries.saved_cluster_model_scoring(
        spark, odd, first_new_month="1990-01"
    )
    assert_same_rows(
        result_df.drop("employee_id", "year_month").distinct(), [(False, None, None)]
    )


@pytest.mark.parametrize("method", ["best_start", "auditable", "mllib"])
def test_saved_model_round_trips_exactly(spark, tmp_path, method):
    train_df = create_archive_at_levels(spark, [0.0, 0.1, 0.4])
    model = clustering.fit_clusters(train_df, ClusterOptions(method))
    model_store.save_cluster_model(spark, model, str(tmp_path))
    reloaded = model_store.load_cluster_model(spark, str(tmp_path))
    scoring_df = create_archive_at_levels(spark, [0.02, 0.3, 0.9]).withColumn(
        "cash_rate", F.lit(0.7)
    )
    assert_same_rows(
        clustering.with_clusters(scoring_df, reloaded),
        clustering.with_clusters(scoring_df, model),
        0,
    )


def test_fits_valid_clusters_per_store(spark, folder):
    archive_pdf = brute.read_archive_pdf(folder).dropna(subset="store_id")
    result_pdf = brute.beside(
        archive_pdf, queries.store_behaviour_clusters(spark, folder)
    )
    inertia = best_inertia = misassigned = 0
    for _, store_pdf in result_pdf.groupby("store_id"):
        features = brute.rates(store_pdf)
        points = brute.standardize(features)
        squared_errors, store_misassigned = brute.evaluate_clustering(
            points, store_pdf.cluster
        )
        inertia = inertia + squared_errors.sum()
        misassigned = misassigned + store_misassigned
        best_inertia += brute.best_kmeans_inertia(points, 5)
        assert set(store_pdf.cluster) == set(
            range(min(5, len(np.unique(points, axis=0))))
        )
        expected_risks = brute.cluster_risks(features, store_pdf.cluster)
        np.testing.assert_allclose(store_pdf.cluster_risk, expected_risks, atol=1e-9)
    assert misassigned <= 0.01 * len(result_pdf) and inertia <= 1.1 * best_inertia


def test_store_clusters_match_between_single_task_and_distributed_fits(spark, odd):
    single_task_result = queries.store_behaviour_clusters(spark, odd).toArrow()
    with spark_conf(spark, {MAX_GROUP_ROWS_SETTING: 15}):
        assert_same_rows(
            queries.store_behaviour_clusters(spark, odd), single_task_result
        )


def test_stability_reports_risk_range_across_fits(spark, folder):
    result_pdf = brute.beside(
        brute.read_archive_pdf(folder), queries.cluster_stability(spark, folder)
    )
    fit_counts = result_pdf[["monitor_fits", "moderate_fits", "high_fits"]]
    required_columns = ["store_id", *EXCEPTION_RATES, "late_night_txn_pct"]
    is_scored = result_pdf[required_columns].notna().all(axis=1)
    assert list(fit_counts.sum(axis=1)) == list(is_scored * 10)
    scored_pdf = result_pdf[is_scored]
    min_band, max_band = (
        np.digitize(scored_pdf[f"{bound}_risk_score"], [70, 85])
        for bound in ("min", "max")
    )
    assert list(scored_pdf.band_changes) == list(min_band != max_band)
    assert (
        scored_pdf.band_changes.any() and not result_pdf[~is_scored].band_changes.any()
    )
    np.testing.assert_allclose(
        scored_pdf.max_risk_score - scored_pdf.min_risk_score,
        20 * (scored_pdf.max_cluster_risk - scored_pdf.min_cluster_risk),
        atol=2e-6,
    )


def test_constant_feature_scales_to_exactly_zero(spark):
    scaled_df = clustering.standardize(
        create_archive_at_levels(spark, [0.1] * 7), BEHAVIOUR_METRICS
    )
    assert {row.refund_rate_scaled for row in scaled_df.collect()} == {0.0}
