"""Test risk scores, bands, reason codes and thresholds against hand-computed values."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, frame, read_records, run_sql, write_tables
from tillwatch.operators import evaluation, scoring
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.scoring.queries import score_restatement
from tillwatch.settings import Bands, Targets, TerminalWeights, Weights
from tillwatch.sources.schemas import ARCHIVE, TERMINAL_FEED
from tillwatch.sources.workspace import create_small_dataframe

SIGNALS_SCHEMA = (
    "refund_rate_zscore double, void_rate_zscore double, override_rate_zscore double,"
    " cluster_risk double, time_anomaly double"
)


def verdict(spark, signals, **options):
    scored_df = scoring.with_risk_score(
        create_small_dataframe(spark, [signals], SIGNALS_SCHEMA), **options
    )
    return scored_df.select("risk_score", "risk_flag", "reason_code")


@pytest.mark.parametrize("decimals", [None, 6])
@pytest.mark.parametrize(
    ("signals", "expected"),
    [
        ((0, 0, 0, 0, 0), (0, "Monitor", "refund")),
        ((-1.5, 0, 0, 0.5, 0.5), (30, "Monitor", "refund")),
        ((0, 3, 3, None, 0), (40, "Monitor", "void")),
        ((0, 0, 0.3, 0.1, 0.9), (13, "Monitor", "time")),
        ((3, 3, 3, 0, 0), (70, "Moderate", "refund")),
        ((9, 9, 9, 1, 1), (100, "High", "refund")),
        ((None, 3, 0, 0, 0), (0, None, "void")),
    ],
)
def test_employee_score(spark, signals, expected, decimals):
    assert_same_rows(verdict(spark, signals, decimals=decimals), [expected])


def test_weights_are_not_normalised_and_bands_are_configurable(spark):
    out_of_range_df = verdict(spark, (3, 3, 3, 1, 1), weights=Weights(void=0.5))
    assert_same_rows(out_of_range_df, [(130, None, "void")])
    assert_same_rows(
        verdict(spark, (3, 0, 0, 0, 0), bands=Bands(10, 30)), [(30, "High", "refund")]
    )


def test_terminal_score(spark):
    cases = {
        (0.01, 0.01, 0.01, 0.0): (60, "Monitor"),
        (0.04, 0.0, 0.0, 0.0): (80, "Moderate"),
        (0.045, 0.0, 0.0, 0.0): (90, "High"),
        (0.05, 0.0, 0.0, 0.0): (100, None),
        (0.0, 0.0, 0.0, 0.5): (2000, None),
        (-1.0, 0.0, 0.0, 0.0): (-2000, None),
        (float("nan"), 0.0, 0.0, 0.0): (None, None),
    }
    columns = list(TERMINAL_FEED.types)[3:]
    feed_df = frame(
        spark, TERMINAL_FEED, (dict(zip(columns, case, strict=True)) for case in cases)
    )
    scored_df = scoring.terminal_risk_table(feed_df)
    assert_same_rows(scored_df.select("risk_score", "risk_flag"), cases.values())


def test_missing_terminal_columns_default_to_zero(spark):
    feed_df = create_small_dataframe(
        spark, [(7, 0.5)], "pos_terminal_id long, void_rate double"
    )
    scored_df = scoring.terminal_risk_table(feed_df, TerminalWeights(scale=1))
    assert_same_rows(scored_df, [(7, 10, 0.5, "Monitor")])


@pytest.fixture
def labelled(spark):
    rows = [(s, 1) for s in (90, 80, 60, 20)] + [
        (s, 0) for s in (88, 50, 40, *[30] * 17)
    ]
    return create_small_dataframe(spark, rows, "risk_score double, label int")


def test_selects_lowest_threshold_that_meets_targets(labelled):
    assert_same_rows(
        evaluation.find_best_threshold(labelled),
        [(True, 50, 3, 2, 1, 18, 0.6, 0.75, 0.1)],
    )
    assert (
        evaluation.with_calibrated_flag(labelled, 50)
        .filter("risk_flag = 'High'")
        .count()
        == 5
    )


def test_returns_no_threshold_when_targets_cannot_be_met(labelled):
    assert_same_rows(
        evaluation.find_best_threshold(labelled, Targets(recall=1)),
        [(False, *[None] * 8)],
    )


def test_finds_zero_threshold_when_all_labels_are_positive(spark):
    df = create_small_dataframe(spark, [(0, 1), (5, 1)], "risk_score double, label int")
    assert_same_rows(
        evaluation.find_best_threshold(df), [(True, 0, 2, 0, 0, 0, 1, 1, 0)]
    )
    assert (
        evaluation.with_calibrated_flag(df, 0.0).filter("risk_flag = 'High'").count()
        == 2
    )


def test_metrics_and_errors_at_one_threshold(labelled):
    expected = [(85, 1, 1, 3, 19, 0.5, 0.25, 0.05)]
    assert_same_rows(evaluation.threshold_metrics(labelled, [85]), expected)
    errors_df = evaluation.misclassified(labelled, 85)
    assert evaluation.count_errors(errors_df) == {
        "false_negative": 3,
        "false_positive": 1,
    }


def test_score_restatement(spark, folder, tmp_path):
    def get_baseline_scores(input_dir):
        rows = run_sql(input_dir, load_sql("baseline_scores")).to_pylist()
        return {
            (row["employee_id"], row["year_month"], row["store_id"]): row
            for row in rows
        }

    older_rows = [
        row for row in read_records(folder, ARCHIVE) if row["year_month"] < "2023-01"
    ]
    new_scores = get_baseline_scores(folder)
    expected = [
        (
            *key,
            old_row["score"],
            new_scores[key]["score"],
            old_row["band"],
            new_scores[key]["band"],
        )
        for key, old_row in get_baseline_scores(
            write_tables(tmp_path, {ARCHIVE.name: older_rows})
        ).items()
        if old_row["band"] != new_scores[key]["band"]
    ]
    assert expected
    assert_same_rows(score_restatement(spark, folder), expected)
