"""Feature store tests: monthly partitions, bucketing to avoid shuffles, and quantile sketches."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    get_physical_plan,
    spark_conf,
)
from tillwatch import InputError, Inputs
from tillwatch.cli import main
from tillwatch.distributed.quantiles import exact_quantiles
from tillwatch.jobs import outlier_run, risk_run
from tillwatch.operators import patterns
from tillwatch.plans.catalogue import load_sql
from tillwatch.sources.errors import OccupiedOutputError
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.schemas import ARCHIVE
from tillwatch.sources.workspace import create_small_dataframe

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def months(spark, *records):
    return create_small_dataframe(
        spark, records, "employee_id bigint, year_month string, refund_rate double"
    )


@pytest.fixture(scope="module")
def stored_archive(spark, odd, tmp_path_factory) -> Inputs:
    folder = str(tmp_path_factory.mktemp("store"))
    FeatureStore(spark, folder, buckets=3).replace_months(
        Inputs.in_folder(spark, odd).archive
    )
    return Inputs(spark, Inputs.in_folder(spark, odd).sources | {ARCHIVE.name: folder})


def test_per_employee_queries_avoid_shuffle(spark, odd, stored_archive):
    archive = stored_archive.archive
    latest = patterns.latest_pattern_counts(archive)
    assert_matches_sql(latest, odd, load_sql("latest_pattern_counts"))
    for result in (latest, patterns.pattern_history(archive)):
        assert "Exchange" not in get_executed_plan(result)


def test_scoring_shuffles_only_by_store(spark, odd, stored_archive):
    unbucketed, bucketed = map(
        risk_run.employee_risk, (Inputs.in_folder(spark, odd), stored_archive)
    )
    with spark_conf(spark, NO_BROADCAST_CONF):
        shuffle_keys = [
            re.findall(r"Exchange \w+\((\w+)", get_physical_plan(df))
            for df in (unbucketed, bucketed)
        ]
        assert_same_rows(bucketed, unbucketed)
    assert shuffle_keys[0].count("employee_id") == 2 and shuffle_keys[1] == ["store_id"]


def test_outlier_job_flags_same_rows_from_feature_store(
    spark, odd, stored_archive, tmp_path
):
    expected = outlier_run.run_outliers(
        Inputs.in_folder(spark, odd), str(tmp_path / "plain")
    )
    assert_same_rows(
        outlier_run.run_outliers(stored_archive, str(tmp_path / "stored")), expected
    )


def test_writes_are_atomic_and_rewrite_only_affected_partitions(spark, tmp_path):
    folder = tmp_path / "o'clock store"
    special_char_month = "it's 10%/a:b"
    store = FeatureStore(spark, str(folder), buckets=2)
    initial = [
        (1, "2024-01", 0.1),
        (1, "2024-02", 0.2),
        (2, "2024-02", None),
        (None, special_char_month, 0.3),
    ]
    store.upsert(months(spark, *initial))
    snapshot = store.read()
    store.upsert(months(spark, (1, "2024-02", 0.9), (3, "2024-03", 0.4)))
    assert_same_rows(snapshot, initial)

    reopened = FeatureStore(spark.newSession(), str(folder))
    updated = [initial[0], (1, "2024-02", 0.9), *initial[2:], (3, "2024-03", 0.4)]
    assert_same_rows(reopened.read(), updated)
    assert {path.name[-7:] for path in folder.glob("000002-*/rows/y*")} == {
        "2024-02",
        "2024-03",
    }
    assert_same_rows(
        reopened.sketches().select("year_month"), {(row[1],) for row in updated}
    )
    plan = get_physical_plan(reopened.read().filter("year_month = '2024-03'"))
    assert re.search(r"PartitionFilters: \[.*2024-03", plan)

    next(folder.glob("000002-*/layout.json")).unlink()
    assert_same_rows(store.read(), initial)
    store.replace_months(months(spark, (7, "2024-02", 0.5)))
    assert_same_rows(store.read(), [initial[0], initial[3], (7, "2024-02", 0.5)])


def test_rejects_null_months_and_non_store_folders(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    with pytest.raises(PySparkException, match="has no year_month"):
        store.upsert(months(spark, (1, None, 0.1)))
    with pytest.raises(InputError, match="no complete batch"):
        store.read()
    with pytest.raises(OccupiedOutputError):
        FeatureStore(spark, str(tmp_path)).upsert(months(spark))


def test_job_updates_existing_feature_store(spark, odd, tmp_path):
    store = FeatureStore(spark, str(tmp_path), buckets=2)
    store.replace_months(Inputs.in_folder(spark, odd).archive)
    assert main(["feature-store", "--data", odd, "--output", str(tmp_path)]) == 0
    history = patterns.pattern_history(store.read())
    assert_matches_sql(history, odd, load_sql("stored_pattern_history"))


class ScanCountingTable:
    """DataFrame test double that counts each aggregation as a scan."""

    def __init__(self, rows):
        self.rows, self.scans = rows, 0

    def coalesce(self, num_partitions):
        return self

    def agg(self, *aggregates):
        self.scans += 1
        return self.rows.agg(*aggregates)


def test_stored_sketches_reduce_scans_without_changing_quartiles(spark, tmp_path):
    rng = np.random.default_rng(0)
    store = FeatureStore(spark, str(tmp_path), buckets=2)
    rates = {
        "2024-01": rng.beta(1, 30, 20_000),
        "2024-02": rng.beta(9, 9, 30_000).round(3),
    }

    def get_quartiles_and_scan_count(rows, sketches):
        table = ScanCountingTable(rows)
        actual = exact_quantiles(table, ["refund_rate"], [0.25, 0.75], 1000, sketches)
        return pytest.approx(actual["refund_rate"], rel=1e-14), table.scans

    written_rates, sketch_snapshots = [], []
    for month, values in rates.items():
        store.upsert(
            months(spark, *((n, month, rate) for n, rate in enumerate(values)))
        )
        written_rates += list(values)
        expected = list(np.quantile(written_rates, [0.25, 0.75]))
        assert get_quartiles_and_scan_count(store.read(), None) == (expected, 3)
        assert get_quartiles_and_scan_count(store.read(), store.sketches()) == (
            expected,
            1,
        )
        sketch_snapshots.append(store.sketches())

    assert (
        get_quartiles_and_scan_count(store.read(), sketch_snapshots[0])[0] == expected
    )
    doubled = store.read().selectExpr("2 * refund_rate AS refund_rate")
    assert get_quartiles_and_scan_count(doubled, store.sketches())[0] == [
        2 * q for q in expected
    ]
