"""Tests for peer statistics: hand-computed cases and invariants of the stricter variants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import assert_same_rows, frame
from tillwatch import Inputs
from tillwatch.operators import outliers, peers
from tillwatch.plans.peers.queries import trimmed_peer_baselines
from tillwatch.settings import EXCEPTION_RATES, OutlierRules
from tillwatch.sources.schemas import ARCHIVE

REFUND_RATES_BY_STORE = {
    1: [0.1, 0.2, 0.2, 0.5, None],
    2: [0.25],
    3: [0.5, 0.5],
    4: [None],
    None: [0.25],
}


def create_refund_rates_df(spark, rates_by_store):
    records = (
        {
            "employee_id": employee_id,
            "year_month": "2024-01",
            "store_id": store_id,
            "refund_rate": rate,
        }
        for store_id, rates in rates_by_store.items()
        for employee_id, rate in enumerate(rates)
    )
    return frame(spark, ARCHIVE, records).select(
        *brute.KEY_COLUMNS, "store_id", "refund_rate"
    )


def test_peer_comparisons_handle_ties_nulls_and_small_stores(spark):
    peer_df = peers.with_peer_comparisons(
        create_refund_rates_df(spark, REFUND_RATES_BY_STORE)
    )
    stat_cols = (
        f"refund_rate_{n}" for n in ("store_mean", "store_std", "zscore", "percentile")
    )
    stddev = 0.03**0.5
    expected = [
        (1, 0.25, stddev, -0.15 / stddev, 0.25),
        *[(1, 0.25, stddev, -0.05 / stddev, 0.625)] * 2,
        (1, 0.25, stddev, 0.25 / stddev, 1),
        (1, 0.25, stddev, None, None),
        (2, 0.25, 0, 0, 1),
        *[(3, 0.5, 0, 0, 0.75)] * 2,
        (4, 0, 0, None, None),
        (None, None, None, None, None),
    ]
    assert_same_rows(peer_df.select("store_id", *stat_cols), expected)
    assert "void_rate_zscore" not in peer_df.columns
    assert {row.time_anomaly for row in peer_df.collect()} == {0}


def test_zscores_are_exactly_zero_for_large_store_with_constant_rate(spark):
    peer_df = peers.with_peer_comparisons(
        create_refund_rates_df(spark, {1: [0.1] * 20_000})
    )
    assert_same_rows(
        peer_df.select("refund_rate_zscore").distinct(), [(0,)], tolerance=0
    )


def test_outlier_flags_are_added_only_for_available_columns(spark):
    peer_df = peers.with_peer_comparisons(
        create_refund_rates_df(spark, {1: REFUND_RATES_BY_STORE[1]})
    )
    flagged_df = outliers.with_outlier_flags(peer_df, OutlierRules(z_limit=0.8))
    flag_cols = [f"refund_rate_outlier_{rule}" for rule in outliers.OUTLIER_RULES]
    assert_same_rows(
        flagged_df.select("refund_rate", *flag_cols),
        [
            (0.1, 1, 0, 0),
            (0.2, 0, 0, 0),
            (0.2, 0, 0, 0),
            (0.5, 1, 1, 1),
            (None, 0, 0, 0),
        ],
    )
    zscore_only_df = outliers.with_outlier_flags(peer_df.select("refund_rate_zscore"))
    assert zscore_only_df.columns == ["refund_rate_zscore", "refund_rate_outlier_z"]


def test_colleague_only_zscores_ignore_other_months_of_same_employee(spark, odd):
    archive = Inputs.in_folder(spark, odd).archive
    is_target = F.col("employee_id").isin(1, 61)
    in_month = F.col("year_month") == "2023-01"
    inflated_rate = F.when(is_target & ~in_month, 1e12).otherwise(F.col("refund_rate"))
    before, after = (
        peers.colleague_only_zscores(df).filter(is_target & in_month)
        for df in (archive, archive.withColumn("refund_rate", inflated_rate))
    )
    assert before.count() == 2
    assert_same_rows(after, before)


def test_colleague_only_zscores_are_unaffected_by_bucket_collisions(
    spark, odd, monkeypatch
):
    archive = Inputs.in_folder(spark, odd).archive
    expected = peers.colleague_only_zscores(archive)
    monkeypatch.setattr(peers, "_COLLEAGUE_BUCKETS", 3)
    assert_same_rows(peers.colleague_only_zscores(archive), expected)


def test_point_in_time_zscores_ignore_future_months(spark, odd):
    archive = Inputs.in_folder(spark, odd).archive
    before_cutoff = F.col("year_month") < "2023-01"
    assert_same_rows(
        peers.point_in_time_zscores(archive).filter(before_cutoff),
        peers.point_in_time_zscores(archive.filter(before_cutoff)),
    )


def expected_trimmed_statistics(folder):
    def stddev(values):
        return values.std(ddof=1) if len(values) > 1 else 0.0

    for store_id, store_pdf in brute.read_archive_pdf(folder).groupby("store_id"):
        for metric in EXCEPTION_RATES:
            all_values = inliers = store_pdf[metric].dropna().to_numpy()
            passes = 0
            while len(inliers) and passes < 10:
                is_outlier = (
                    np.abs(inliers - inliers.mean()) / max(stddev(inliers), 1e-6)
                ).round(6) > 2.5
                if not is_outlier.any():
                    break
                inliers, passes = inliers[~is_outlier], passes + 1
            if len(all_values):
                counts = (passes, len(inliers), len(all_values) - len(inliers))
                yield int(store_id), metric, *counts, inliers.mean(), stddev(inliers)


def test_trimmed_baselines(spark, folder):
    assert_same_rows(
        trimmed_peer_baselines(spark, folder), expected_trimmed_statistics(folder)
    )


@pytest.mark.usefixtures("hot_groups")
def test_trimmed_baselines_with_skewed_groups(spark, odd):
    assert_same_rows(
        trimmed_peer_baselines(spark, odd), expected_trimmed_statistics(odd)
    )
