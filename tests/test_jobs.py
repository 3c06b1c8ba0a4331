"""End-to-end job tests, from input tables to output files."""

from __future__ import annotations

import json
import logging
import os
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import tillwatch
from tests import awkward, brute
from tests.support import assert_same_rows, frame, read_records, run_sql, write_tables
from tillwatch import InputError, Inputs, Settings, Source
from tillwatch.cli import main
from tillwatch.jobs import csv_load, diagnosis, feature_build, risk_run
from tillwatch.plans.catalogue import all_queries, load_sql
from tillwatch.plans.scoring import queries
from tillwatch.settings import EXCEPTION_RATES, PATTERN_COUNTS, Targets
from tillwatch.sources import schemas
from tillwatch.sources.releases import Releases
from tillwatch.sources.schemas import (
    ARCHIVE,
    EMPLOYEES,
    LABELS,
    SALE_LINES,
    TERMINAL_FEED,
)


def read_csv_parts(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, folder.glob("part-*.csv")), ignore_index=True)


def get_published_path(spark, output_dir, name: str) -> Path:
    return Path(Releases(spark, str(output_dir)).current().folder(name))


def export_as_csv(source_dir, target_dir) -> str:
    """Export the input tables to CSV with pandas to simulate an external tool."""
    for spec in diagnosis.RUN_INPUTS:
        pdf = pd.read_parquet(f"{source_dir}/{spec.name}.parquet")
        pdf.to_csv(target_dir / f"{spec.name}.csv", index=False)
    return str(target_dir)


def expected_scores(pdf: pd.DataFrame) -> pd.Series:
    """Validate clusters and reason codes, then return the expected scores (NaN if undefined)."""
    brute.assert_valid_kmeans(brute.rates(pdf), pdf.cluster_risk, pdf.cluster_risk)
    by_store = pdf.groupby("store_id")

    def scaled_zscore(rate):
        stddev = by_store[rate].transform("std").fillna(0).clip(lower=1e-6)
        return (
            ((pdf[rate] - by_store[rate].transform("mean")) / stddev / 3)
            .abs()
            .clip(upper=1)
        )

    components = pd.DataFrame(
        {
            "refund": 30 * scaled_zscore("refund_rate"),
            "void": 20 * scaled_zscore("void_rate"),
            "override": 20 * scaled_zscore("override_rate"),
            "cluster": 20 * pdf.cluster_risk,
            "time": 10 * by_store.late_night_txn_pct.rank(pct=True),
        }
    )
    assert list(pdf.reason_code) == list(components.round(9).idxmax(axis=1))
    return components.sum(axis=1, skipna=False)


def expected_fixed_bands(scores):
    bands = ("Monitor", "Moderate", "High")
    return [
        None if np.isnan(score) else bands[np.digitize(score, [70, 85])]
        for score in scores
    ]


def assert_tuned_threshold(pdf: pd.DataFrame, folder: str) -> None:
    np.testing.assert_allclose(
        pdf.risk_score, expected_scores(pdf).fillna(0), atol=5.1e-7
    )
    fraud_ids = [
        c["employee_id"] for c in read_records(folder, LABELS) if c["ground_truth"] == 1
    ]
    positive = pdf.employee_id.isin(fraud_ids).to_numpy()
    scores = pdf.risk_score.to_numpy()
    threshold = min(
        score
        for score in set(scores)
        if (scores[positive] >= score).mean() >= 0.75
        and (scores[~positive] >= score).mean() <= 0.1
    )
    assert set(pdf.threshold) == {threshold}
    assert list(pdf.risk_flag) == list(np.where(scores >= threshold, "High", "Monitor"))


def test_employee_risk_table(spark, folder):
    archive = brute.read_archive_pdf(folder)
    risk_df = queries.employee_risk_scores(spark, folder)
    scores = expected_scores(brute.beside(archive, risk_df))
    actual = risk_df.toPandas().sort_values(brute.KEY_COLUMNS, ignore_index=True)
    np.testing.assert_allclose(actual.risk_score, scores.fillna(0), atol=1e-9)
    assert list(actual.risk_flag) == expected_fixed_bands(scores)
    rate_cols = list(EXCEPTION_RATES)
    count_cols = list(PATTERN_COUNTS)
    np.testing.assert_array_equal(actual[rate_cols], archive[rate_cols].fillna(0))
    np.testing.assert_array_equal(actual.store_id, archive.store_id)
    percentiles = archive.groupby("store_id").refund_rate.rank(pct=True).fillna(0)
    np.testing.assert_allclose(actual.peer_percentile, 100 * percentiles)
    latest = (
        run_sql(folder, load_sql("latest_pattern_counts"))
        .to_pandas()
        .set_index("employee_id")
    )
    np.testing.assert_array_equal(
        actual[count_cols], latest.loc[actual.employee_id, count_cols]
    )


def test_scoring_supports_auditable_clustering(spark, odd, tmp_path):
    settings = Settings.from_mapping({"clusters": {"method": "auditable"}})
    risk_df = risk_run.score_employees(
        Inputs.in_folder(spark, odd), str(tmp_path), settings
    )
    expected = all_queries()["reproducible_clusters"](spark, odd).drop("cluster")
    assert_same_rows(risk_df.select(expected.columns), expected)


def test_scoring_run_flags_at_tuned_threshold(spark, folder):
    result = queries.risk_scoring_run(spark, folder)
    assert_tuned_threshold(brute.beside(brute.read_archive_pdf(folder), result), folder)


def test_run_from_sale_lines_scores_built_features(spark, small):
    features = run_sql(small, load_sql("employee_feature_build")).to_pandas()
    assert_tuned_threshold(
        brute.beside(features, queries.transactions_to_risk_run(spark, small)), small
    )


def test_rerun_from_csv_publishes_identical_outputs(spark, odd, tmp_path, caplog):
    out_dir = tmp_path / "out"

    def read_outputs():
        part_files = get_published_path(spark, out_dir, "repeat_patterns").glob(
            "part-*.json"
        )
        report = [
            json.loads(line) for part_file in part_files for line in part_file.open()
        ]
        tables = (
            read_csv_parts(get_published_path(spark, out_dir, name))
            for name in ("employee_risk", "pos_risk")
        )
        sorted_tables = [
            table.sort_values(list(table), ignore_index=True) for table in tables
        ]
        return *sorted_tables, sorted(report, key=str)

    run = risk_run.run_scoring(Inputs.in_folder(spark, odd), str(out_dir))
    assert run.tuning.rates["recall"] >= 0.75 and run.tuning.rates["fpr"] <= 0.1
    employees, terminals, report = read_outputs()
    assert set(employees.risk_flag) == {"High", "Monitor"}
    assert_same_rows(run.terminal_risk, run_sql(odd, load_sql("terminal_risk_scores")))
    assert {store["store_id"] for store in report} == {0, 1, 2, 3, 99, None}
    for store in report:
        counts = list(store["top_patterns"].values())
        assert (
            counts == sorted(counts, reverse=True)
            and sum(counts) == store["total_patterns"]
        )

    input_args = ["--data", export_as_csv(odd, tmp_path), "--format", "csv"]
    with caplog.at_level(logging.INFO, "tillwatch"):
        assert main(["score", *input_args, "--output", str(out_dir)]) == 0
    assert (
        "precision" in caplog.text and "Pattern counts of 64 employees" in caplog.text
    )
    rerun_outputs = read_outputs()
    pd.testing.assert_frame_equal(rerun_outputs[0], employees)
    pd.testing.assert_frame_equal(rerun_outputs[1], terminals)
    assert rerun_outputs[2] == report


def test_scoring_falls_back_to_fixed_bands_without_labels(spark, odd, tmp_path):
    sources = Inputs.in_folder(spark, odd).sources | {
        LABELS.name: str(tmp_path / "nothing")
    }
    run = risk_run.run_scoring(Inputs(spark, sources), str(tmp_path))
    pdf = brute.beside(brute.read_archive_pdf(odd), run.employee_risk)
    assert run.tuning is None and list(pdf.risk_flag) == expected_fixed_bands(
        expected_scores(pdf)
    )


def test_failed_tuning_reports_errors_at_high_band_threshold(spark, odd, tmp_path):
    settings = Settings(targets=Targets(recall=1.0, fpr=0.0))
    run = risk_run.run_scoring(Inputs.in_folder(spark, odd), str(tmp_path), settings)
    pdf = run.employee_risk.toPandas()
    positive = pdf.employee_id.isin(awkward.FRAUD_EMPLOYEE_IDS)
    flagged = pdf.risk_flag == "High"
    assert run.threshold is None and "Moderate" in set(pdf.risk_flag)
    assert run.errors.totals == {
        "false_negative": (positive & ~flagged).sum(),
        "false_positive": (~positive & flagged).sum(),
    }
    by_type = read_csv_parts(
        get_published_path(spark, tmp_path, risk_run.MISSED_FRAUD_TYPES)
    )
    missed_counts = by_type.set_index("fraud_type").missed_rows
    assert missed_counts["combined"] == ((pdf.employee_id == 1) & ~flagged).sum()
    summary = read_csv_parts(get_published_path(spark, tmp_path, risk_run.EVALUATION))
    assert summary.to_dict("records") == [{"threshold": 85, **run.errors.totals}]
    misclassified = read_csv_parts(
        get_published_path(spark, tmp_path, risk_run.MISCLASSIFIED)
    )
    assert_same_rows(
        misclassified[brute.KEY_COLUMNS].values,
        pdf[positive != flagged][brute.KEY_COLUMNS].values,
    )


def test_error_report_evaluates_published_scores(spark, odd):
    report = all_queries()["risk_run_error_report"](spark, odd).toPandas()
    published = (
        queries.risk_scoring_run(spark, odd).select(*report.columns[:6]).toPandas()
    )
    sorted_tables = (
        t.sort_values(brute.KEY_COLUMNS, ignore_index=True)
        for t in (report.iloc[:, :6], published)
    )
    pd.testing.assert_frame_equal(*sorted_tables)
    cases = [case for case in read_records(odd, LABELS) if case["ground_truth"] == 1]
    outcomes = [
        ["true_negative", "false_positive"],
        ["false_negative", "true_positive"],
    ]
    for row in report.itertuples():
        fraud_types = {
            case["fraud_type"]
            for case in cases
            if case["employee_id"] == row.employee_id
        }
        assert (row.positive, row.fraud_types) == (
            bool(fraud_types),
            ",".join(sorted(fraud_types - {None})),
        )
        assert (
            row.outcome == outcomes[bool(fraud_types)][row.risk_score >= row.threshold]
        )


def test_reports_all_missed_fraud_types(spark, tmp_path):
    risk_df = spark.range(150).selectExpr("id AS employee_id", "84.9D AS risk_score")
    cases = [
        {"employee_id": n, "ground_truth": 1, "fraud_type": f"kind {n}"}
        for n in range(150)
    ]
    with Releases(spark, str(tmp_path)).drafting() as draft:
        report = risk_run.report_errors(
            risk_df, frame(spark, LABELS, cases), 85.0, draft
        )
        assert_same_rows(
            report.missed_fraud_types, [(f"kind {n}", 1, 1, 1) for n in range(150)]
        )


def test_outlier_job_accepts_csv_and_settings(spark, tmp_path):
    csv_rows = "".join(
        f"{n},2024-01,{rate}\n" for n, rate in enumerate([0.1, 0.2, 0.3, 0.4, 0.9])
    )
    (tmp_path / f"{ARCHIVE.name}.csv").write_text(
        f"employee_id,year_month,void_rate\n{csv_rows}"
    )
    (tmp_path / f"{EMPLOYEES.name}.csv").write_text("employee_id,store_id\n3,7\n4,7\n")
    (tmp_path / "wide.json").write_text('{"outliers": {"fence_multiplier": 3}}')

    def run_and_get_top_row(*options):
        io_args = [
            "--data",
            str(tmp_path),
            "--format",
            "csv",
            "--output",
            str(tmp_path / "out"),
        ]
        assert main(["outliers", *io_args, *options]) == 0
        pdf = pd.read_parquet(tmp_path / "out").set_index("employee_id")
        assert len(pdf) == 5 and "refund_rate_zscore" not in pdf
        return list(pdf.loc[4, ["store_id", "time_anomaly", "void_rate_outlier_iqr"]])

    assert run_and_get_top_row() == [7, 0, 1]
    assert run_and_get_top_row("--settings", str(tmp_path / "wide.json")) == [7, 0, 0]


def test_malformed_csv_is_rejected_without_blocking_other_inputs(
    spark, tmp_path, capsys
):
    # Synthetic malformed record: a decimal comma gives the second record an extra field.
    feed_path = tmp_path / f"{TERMINAL_FEED.name}.csv"
    stores_path = tmp_path / "store_master.csv"
    feed_path.write_text("pos_terminal_id,refund_rate,void_rate\n1,0.01,0\n2,0,04,0\n")
    stores_path.write_text('remarks,store_id\n" a\nb",3\nNA,4\nNone,\n')
    sources = {"feed": feed_path, "store_master": stores_path}
    report = csv_load.load_csv_inputs(spark, sources, str(tmp_path / "typed"))
    expected = [
        ("feed", None, False, None, None, None, None, None),
        ("store_master", "remarks", True, 3, 1, None, 8, 1),
        ("store_master", "store_id", True, 3, 1, 7, None, None),
    ]
    assert_same_rows(report.drop("error"), expected)
    assert "feed has a record" in report.where("NOT loaded").first().error
    assert [table.name for table in (tmp_path / "typed").iterdir()] == [
        "store_master.parquet"
    ]
    assert [row.row_count for row in diagnosis.diagnose(spark, sources).collect()] == [
        None,
        3,
    ]
    for job in ("load", "terminals"):
        io_args = [
            "--data",
            str(tmp_path),
            "--format",
            "csv",
            "--output",
            str(tmp_path / job),
        ]
        assert main([job, *io_args]) == 1
        assert "features_pos_monthly has a record" in capsys.readouterr().err
    assert not (tmp_path / "terminals").exists()


@pytest.mark.parametrize(
    "spec", [ARCHIVE, TERMINAL_FEED, EMPLOYEES], ids=lambda spec: spec.name
)
def test_missing_or_empty_input_fails_before_writing_output(
    spark, odd, empty, tmp_path, spec
):
    for input_dir, reason in ((empty, "empty"), (tmp_path, "missing")):
        sources = Inputs.in_folder(spark, odd).sources | {
            spec.name: f"{input_dir}/{spec.name}.parquet"
        }
        with pytest.raises(InputError, match=f"{spec.name} is {reason}"):
            risk_run.run_scoring(Inputs(spark, sources), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_restart_reuses_only_complete_features_for_unchanged_inputs(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", awkward.tables())
    out_dir = tmp_path / "out"

    def raise_interrupted(*args):
        raise InterruptedError

    def interrupt_run_and_list_builds():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(risk_run, "score_features", raise_interrupted)
            risk_run.run_from_sale_lines(
                Inputs.in_folder(spark, data_dir), str(out_dir)
            )
        return list(out_dir.glob(f"{risk_run.FEATURES}/*/*/*"))

    (partial_build,) = interrupt_run_and_list_builds()
    (partial_build / "_SUCCESS").unlink()
    # Corrupt a part file to simulate an interrupted write.
    next(partial_build.glob("part-*")).write_bytes(b"cut off")
    assert len(interrupt_run_and_list_builds()) == 2

    resumed_run = risk_run.run_from_sale_lines(
        Inputs.in_folder(spark, data_dir), str(out_dir)
    )
    clean_run = risk_run.run_from_sale_lines(
        Inputs.in_folder(spark, data_dir), str(tmp_path / "other")
    )
    assert_same_rows(resumed_run.employee_risk, clean_run.employee_risk)
    assert len(interrupt_run_and_list_builds()) == 2

    os.utime(f"{data_dir}/{SALE_LINES.name}.parquet", (0, 1e9))
    assert len(interrupt_run_and_list_builds()) == 3


def test_scores_built_features_with_multiline_remarks(spark, odd, tmp_path):
    features = feature_build.build_employee_features(
        Inputs.in_folder(spark, odd), f"{tmp_path}/built"
    )
    assert features.where("remarks_x LIKE '%\\n%'").count() > 0
    inputs = Inputs(spark, {ARCHIVE.name: f"{tmp_path}/built"})
    assert (
        risk_run.score_employees(inputs, f"{tmp_path}/out").count() == features.count()
    )


def test_scoring_jobs_accept_built_features(spark, tiny, tmp_path):
    input_args = ["--data", export_as_csv(tiny, tmp_path), "--format", "csv"]
    for build_job, score_job, spec in (
        ("features", "employees", ARCHIVE),
        ("terminal-features", "terminals", TERMINAL_FEED),
    ):
        features_dir = tmp_path / build_job
        scores_dir = tmp_path / score_job
        assert main([build_job, *input_args, "--output", str(features_dir)]) == 0
        assert (
            main(
                [
                    score_job,
                    "--input",
                    f"{spec.name}={features_dir}",
                    "--output",
                    str(scores_dir),
                ]
            )
            == 0
        )
    from_parquet = tmp_path / "from-parquet"
    feature_build.build_employee_features(
        Inputs.in_folder(spark, tiny), str(from_parquet)
    )
    tables = [
        read_csv_parts(f).sort_values(brute.KEY_COLUMNS)
        for f in (tmp_path / "features", from_parquet)
    ]
    pd.testing.assert_frame_equal(*(table.reset_index(drop=True) for table in tables))
    assert len(read_csv_parts(tmp_path / "employees")) == len(tables[0])
    terminal_months = run_sql(tiny, load_sql("terminal_feature_build"))
    assert len(read_csv_parts(tmp_path / "terminals")) == len(terminal_months)


def test_string_ids_are_supported_end_to_end(spark, tiny, tmp_path):
    for spec in diagnosis.RUN_INPUTS:
        pdf = pd.DataFrame(read_records(tiny, spec), dtype=object)
        for id_col in set(schemas.ID_COLUMNS) & set(pdf):
            pdf[id_col] = pdf[id_col].map("ID-{}".format, na_action="ignore")
        pdf.to_csv(tmp_path / f"{spec.name}.csv", index=False)
    input_args = ["--data", str(tmp_path), "--format", "csv", "--text-ids"]
    assert main(["run", *input_args, "--output", str(tmp_path / "out")]) == 0
    employee_ids = run_sql(tiny, load_sql("employee_feature_build"))[
        "employee_id"
    ].to_pylist()
    actual = read_csv_parts(
        get_published_path(spark, tmp_path / "out", "employee_risk")
    )
    assert sorted(actual.employee_id) == sorted(map("ID-{}".format, employee_ids))


def test_scores_features_missing_store_id_and_most_metrics(spark, tmp_path):
    header = "employee_id,year_month,refund_rate,high_discount_cash_count,refund_no_receipt_count"
    (tmp_path / "f.csv").write_text(
        f"{header}\n1,2024-01,0.1,1,\n2,2024-01,0.3,,2\n3,NaT,0.2,,\n"
    )
    (tmp_path / "e.csv").write_text("employee_id,store_id\n1,0\n2,0\n")
    inputs = Inputs(
        spark, {ARCHIVE.name: tmp_path / "f.csv", EMPLOYEES.name: tmp_path / "e.csv"}
    )
    score = 10 + 10 * 0.5**0.5
    assert_same_rows(
        risk_run.score_employees(inputs, str(tmp_path / "out")),
        [
            (1, "2024-01", 0, 0.5, score, 0.1, 0, 0, 50, "Monitor", "cluster", 1, 0),
            (2, "2024-01", 0, 0.5, score, 0.3, 0, 0, 100, "Monitor", "cluster", 0, 2),
            (3, "NaT", None, 0.5, 0, 0.2, 0, 0, 0, None, "cluster", 0, 0),
        ],
    )


def test_diagnosis_continues_after_unreadable_inputs(spark, odd, empty, tmp_path):
    # Synthetic corrupt file: a .parquet extension with non-Parquet contents.
    (tmp_path / "broken.parquet").write_bytes(b"not parquet")
    (tmp_path / "plain.txt").write_text("a.b,c\n1,\n")
    labels_path = f"{odd}/{LABELS.name}.parquet"
    spark.read.parquet(labels_path).repartition(5).createOrReplaceTempView(
        "shuffled_labels"
    )
    sources = {
        "broken": tmp_path / "broken.parquet",
        "absent": tmp_path / "absent",
        "labels": labels_path,
        "shuffled": "table:shuffled_labels",
        "empty": f"{empty}/{LABELS.name}.parquet",
        "text": Source(str(tmp_path / "plain.txt"), "csv"),
    }
    report = {
        row.input_name: row for row in diagnosis.diagnose(spark, sources).collect()
    }
    for name in ("broken", "absent"):
        assert (
            report[name][1:6] == (False, None, None, None, None) and report[name].error
        )
    records = read_records(odd, LABELS)
    assert report["labels"][1:5] == (
        True,
        len(records),
        3,
        "employee_id,ground_truth,fraud_type",
    )
    assert json.loads(report["labels"].example_row) in records
    assert report["shuffled"][1:] == report["labels"][1:]
    assert (report["empty"].row_count, report["empty"].example_row) == (0, None)
    assert json.loads(report["text"].example_row) == {"a.b": "1", "c": None}


def test_validation_reports_missing_key_column(spark, odd, tmp_path):
    (tmp_path / "feed.csv").write_text("pos_terminal_id,store_id\n1,1\n")
    sources = Inputs.in_folder(spark, odd).sources | {
        TERMINAL_FEED.name: tmp_path / "feed.csv"
    }
    with pytest.raises(InputError, match="features_pos_monthly.*year_month"):
        diagnosis.validate(Inputs(spark, sources))


def test_cli_applies_settings_and_reports_invalid_inputs(
    spark, odd, empty, tmp_path, capsys
):
    (tmp_path / "settings.json").write_text('{"terminal_weights": {"scale": 1}}')
    options = [
        "--output",
        str(tmp_path / "out"),
        "--settings",
        str(tmp_path / "settings.json"),
    ]
    assert main(["terminals", "--data", odd, *options]) == 0
    assert read_csv_parts(tmp_path / "out").risk_score.max() < 100
    assert main(["terminals", "--data", empty, *options]) == 1
    assert "features_pos_monthly is empty" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, odd, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert main(["query", "refund_no_receipt_counts", "--data", odd]) == 0
    assert "match_count" in capsys.readouterr().out


def test_queries_are_discovered_in_zipped_package(tmp_path):
    root = Path(tillwatch.__file__).parents[1]
    zip_path = shutil.make_archive(str(tmp_path / "package"), "zip", root, "tillwatch")
    script = f"import sys; sys.path.insert(0, {zip_path!r}); import tillwatch.__main__"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, "queries"], cwd=tmp_path
    )
    assert len(stdout.splitlines()) == len(all_queries())


def test_cli_reports_unknown_setting(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"targets": {"fpx": 0.05}}')
    with pytest.raises(SystemExit):
        main(
            [
                "score",
                "--output",
                str(tmp_path),
                "--settings",
                str(tmp_path / "settings.json"),
            ]
        )
    assert "unknown setting in targets: fpx" in capsys.readouterr().err


@pytest.mark.parametrize(
    "overrides",
    [{"wieghts": {}}, {"weights": {"refunds": 1}}, {"clusters": {"method": "audit"}}],
)
def test_unknown_settings_are_rejected(overrides):
    with pytest.raises(ValueError, match="unknown"):
        Settings.from_mapping(overrides)
