"""Tests for atomic release publishing, data quality metrics and the month-end job."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import awkward, brute
from tests.support import (
    count_jobs,
    read_records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)
from tests.test_jobs import assert_tuned_threshold, read_csv_parts
from tillwatch import InputError, Inputs, Settings
from tillwatch.cli import main
from tillwatch.jobs import merges, month_end, risk_run
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.scoring import queries
from tillwatch.settings import EXCEPTION_RATES, PATTERN_COUNTS, TerminalWeights
from tillwatch.sources import files
from tillwatch.sources.errors import OccupiedOutputError
from tillwatch.sources.meter import QualityObserver
from tillwatch.sources.releases import CONTENTS, DraftRelease, Releases
from tillwatch.sources.schemas import EMPLOYEES, SALE_LINES, STORES
from tillwatch.sources.stored_table import StoredTable

OUTPUTS = (risk_run.EMPLOYEE_RISK, risk_run.TERMINAL_RISK, risk_run.PATTERN_REPORT)


def publish(releases: Releases, size: int):
    with releases.drafting() as draft:
        for name, file_format in (("a", "csv"), ("b", "json")):
            draft.write(name, releases.spark.range(size), file_format)
        return draft.publish(size=size)


def sizes(release) -> list[int]:
    return [release.read(name).count() for name in release.outputs]


def stop(*arguments, **options):
    raise InterruptedError


def test_release_is_published_atomically(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.current() is None
    first_df = publish(releases, 1).read("a")
    with releases.drafting() as draft:
        for name in "ab":
            draft.write(name, spark.range(2))
            assert sizes(releases.current()) == [1, 1]
        draft.publish()
    assert [sizes(release) for release in releases.all()] == [
        [1, 1],
        [2, 2],
    ] and first_df.count() == 1
    restored = releases.restore(1)
    assert (restored.number, restored.facts, sizes(releases.current())) == (
        3,
        {"size": 1},
        [1, 1],
    )
    with pytest.raises(InputError, match="no release 7"):
        releases.restore(7)


def test_interrupted_manifest_write_publishes_nothing(spark, tmp_path, monkeypatch):
    releases = Releases(spark, str(tmp_path))
    publish(releases, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # Disable cleanup to simulate a killed process.
        patch.setattr(files, "discard", lambda *arguments: None)
        patch.setattr(files, "rename", stop)
        publish(releases, 2)
    assert sizes(releases.current()) == [1, 1]
    assert publish(releases, 3).number == 2 and sizes(releases.current()) == [3, 3]


def test_concurrent_runs_publish_only_first_commit(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(
        OccupiedOutputError, match="another run"
    ), releases.drafting() as stale_draft:
        stale_draft.write("a", spark.range(9))
        publish(releases, 1)
        stale_draft.publish()
    assert (
        sizes(releases.current()) == [1, 1]
        and len(list((tmp_path / CONTENTS).iterdir())) == 1
    )


def test_failed_run_leaves_published_outputs_unchanged(
    spark, odd, tmp_path, monkeypatch, capsys
):
    def read_current_release():
        release = Releases(spark, str(tmp_path)).current()
        return release.number, [
            to_sorted_tuples(release.read(name)) for name in OUTPUTS
        ]

    run = risk_run.run_scoring(Inputs.in_folder(spark, odd), str(tmp_path))
    before = read_current_release()
    new_settings = Settings(terminal_weights=TerminalWeights(scale=1))
    monkeypatch.setattr(risk_run, "report_errors", stop)
    with pytest.raises(InterruptedError):
        risk_run.run_scoring(Inputs.in_folder(spark, odd), str(tmp_path), new_settings)
    assert read_current_release() == before and all(before[1])
    assert main(["releases", "--output", str(tmp_path)]) == 0
    assert run.release.folder(risk_run.TERMINAL_RISK) in capsys.readouterr().out


def test_run_reports_input_and_output_row_counts(spark, odd):
    def compute_metrics(pdf: pd.DataFrame) -> tuple:
        ids = pdf.filter(["employee_id", "pos_terminal_id", "store_id"])
        rates = pdf.filter(EXCEPTION_RATES)
        violation_masks = (ids.isna(), rates.isna(), (rates < 0) | (rates > 1))
        return len(pdf), *(mask.any(axis=1).sum() for mask in violation_masks)

    counts = {
        row[:2]: row[2:] for row in queries.risk_run_row_counts(spark, odd).collect()
    }
    input_names = [name for direction, name in counts if direction == "in"]
    assert len(input_names) == 4 and len(counts) == 10
    for name in input_names:
        assert counts["in", name] == compute_metrics(
            pd.read_parquet(f"{odd}/{name}.parquet")
        )
    terminals = run_sql(odd, load_sql("terminal_risk_scores")).to_pandas()
    assert counts["out", risk_run.TERMINAL_RISK] == compute_metrics(terminals)
    assert (
        counts["out", risk_run.EMPLOYEE_RISK][:2]
        == counts["in", "employee_archive"][:2]
    )


def test_observer_triggers_no_extra_spark_jobs(spark, odd):
    archive = Inputs.in_folder(spark, odd).archive
    observer = QualityObserver()

    def count_aggregation_jobs(df):
        store_counts = df.groupBy("store_id").count()
        return count_jobs(spark, lambda: (store_counts.collect(), observer.readings()))

    assert count_aggregation_jobs(archive) == count_aggregation_jobs(
        observer.watch("archive", archive)
    )
    assert observer.readings()["archive"]["row_count"] == archive.count()


def test_observer_does_not_block_on_pruned_scan(spark):
    observer = QualityObserver()
    empty_df = observer.watch("labels", spark.range(5)).where("hash(id) = 0").distinct()
    assert (
        len(
            observer.watch("rows", spark.range(3))
            .join(empty_df, "id", "left")
            .collect()
        )
        == 3
    )
    counts = {
        name: metrics["row_count"] for name, metrics in observer.readings().items()
    }
    assert counts in ({"rows": 3}, {"rows": 3, "labels": 5})


def test_month_end_scores_ledger_and_reports_alert_changes(spark, small, tmp_path):
    ledger = merges.merge_exports_into_ledger(
        Inputs.in_folder(spark, small), f"{tmp_path}/ledger"
    )
    tables = {spec.name: read_records(small, spec) for spec in (EMPLOYEES, STORES)}
    tables[SALE_LINES.name] = ledger.toArrow().to_pylist()
    ledger_features = run_sql(
        write_tables(tmp_path / "merged", tables), load_sql("employee_feature_build")
    )
    archive = brute.read_archive_pdf(small)
    upserted = pd.concat([ledger_features.to_pandas(), archive]).drop_duplicates(
        brute.KEY_COLUMNS
    )
    upserted = upserted.sort_values(brute.KEY_COLUMNS)

    history = queries.month_end_release(spark, small)
    published = history.toPandas().sort_values(brute.KEY_COLUMNS)
    high_risk_keys = []
    for release_no, features in ((1, archive), (2, upserted)):
        release_df = history.where(f"release_no = {release_no}")
        score_cols = (
            "cluster_risk",
            "risk_score",
            "reason_code",
            "threshold",
            "risk_flag",
        )
        pdf = brute.beside(features, release_df.select(*brute.KEY_COLUMNS, *score_cols))
        assert_tuned_threshold(pdf, small)
        actual = published[published.release_no == release_no]
        latest = (
            pdf.groupby("employee_id")[list(PATTERN_COUNTS)].transform("last").fillna(0)
        )
        np.testing.assert_array_equal(actual[list(PATTERN_COUNTS)], latest)
        np.testing.assert_allclose(actual.refund_rate, pdf.refund_rate.fillna(0))
        high_risk_keys.append(
            set(map(tuple, pdf[pdf.risk_flag == "High"][brute.KEY_COLUMNS].values))
        )

    transitions = [["none", "raised"], ["cleared", "standing"]]
    for row in published.itertuples():
        was_flagged, is_flagged = (
            (row.employee_id, row.year_month) in keys for keys in high_risk_keys
        )
        assert row.alert_change == (
            transitions[was_flagged][is_flagged] if row.release_no == 2 else None
        )
    assert published.alert_change.nunique() == 4


def test_month_end_resumes_and_publishes_only_for_changed_input(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", awkward.tables())
    out_dir = str(tmp_path / "out")
    releases = Releases(spark, out_dir)
    original_publish = DraftRelease.publish

    def run_month_end():
        return month_end.release_month_end(Inputs.in_folder(spark, data_dir), out_dir)

    def fail_after_first_publish(draft, **metadata):
        return stop() if releases.current() else original_publish(draft, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DraftRelease, "publish", fail_after_first_publish)
        run_month_end()
    first = releases.current()
    assert first.number == 1 and not any(first.read(name).isEmpty() for name in OUTPUTS)

    monkeypatch.setattr(month_end.ingest, "load_exports", stop)
    second = run_month_end()
    assert main(["month-end", "--data", data_dir, "--output", out_dir]) == 0
    assert [release.manifest for release in releases.all()] == [
        first.manifest,
        second.manifest,
    ]
    before, after = (
        read_csv_parts(Path(r.folder(risk_run.EMPLOYEE_RISK))) for r in (first, second)
    )
    assert len(after) > len(before)
    assert (
        not StoredTable(spark, f"{out_dir}/{month_end.EXPORTS}/quarantine")
        .read()
        .isEmpty()
    )

    os.utime(f"{data_dir}/anomaly_employees.parquet", (0, 1e9))
    changes = (
        month_end.alert_history([second, run_month_end()])
        .where("release_no = 3")
        .collect()
    )
    assert len(changes) == len(after)
    assert not {"raised", "cleared"} & {row.alert_change for row in changes}
