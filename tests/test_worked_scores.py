"""Test queries over stored features against hand-calculated results.

In the shared fixture, all rates at known stores are 0 except one employee-month in stores 1 and 3.

- Store 1 has 16 rows. The outlier has z = 3.75 and scores 70 + 10 + 10. The others have z = 0.25
  and tie at rank 8, so they score 70 / 12 + 5 + 10.
- Store 3 has 9 rows. The outlier has z = 8 / 3 and scores 70 * 8 / 9 + 10 + 10. The others have
  z = 1 / 3 and score 70 / 9 + 5 + 10.
- Store 2 has one row, which scores 20. One more row has a null store and scores 0.

The outliers belong to employees 1 and 5, who are labelled positive and have 7 of the 27 rows.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    NO_RECEIPT_REFUND,
    assert_same_rows,
    frame,
    tuples_to_records,
    sale,
    write_tables,
)
from tillwatch.operators import evaluation, outliers, patterns, peers, profiles
from tillwatch.plans.catalogue import all_queries
from tillwatch.settings import EXCEPTION_RATES, LATE_NIGHT_METRIC
from tillwatch.sources import schemas
from tillwatch.sources.schemas import ARCHIVE, PROFILES
from tillwatch.sources.workspace import create_small_dataframe

MONTHS = ["2023-11", "2023-12", "2024-01", "2024-03"]
USUAL_IN_1 = 20.833333
PEAK_IN_3 = 82.222222
USUAL_IN_3 = 22.777778


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    archive_keys = [
        (employee, month, 1) for employee in (1, 2, 3, 4) for month in MONTHS
    ]
    archive_keys += [
        (employee, month, 3) for employee in (5, 6, 7) for month in MONTHS[:3]
    ]
    archive_keys += [(8, "NaT", 2), (-1, "2023-12", None)]
    rate_overrides = {(1, "2024-01"): 1.0, (5, "2023-12"): 1.0, (-1, "2023-12"): 0.5}
    rate_columns = (*EXCEPTION_RATES, LATE_NIGHT_METRIC)
    rows_by_table = {
        "anomaly_employees": [
            (1, 1, "a"),
            (1, 1, "b"),
            (5, 1, "a"),
            (9, 1, "c"),
            (2, 0),
        ]
        * 2,
        "employee_master": [(1, 1, "Ash")],
        "features_pos_monthly": [
            (100, 1, "2024-01", 0.01, 0.0, 0.0, 0.0),
            (100, 1, "2024-01", 0.0, 0.0, 0.0, 0.01),
            (None, 9, "2024-01", None, 0.0, 0.0, 0.0),
        ],
        "fraud_periods": [
            (1, date(2023, 9, 30), date(2023, 9, 1)),
            (1, date(2024, 1, 31), None),
            (5, date(2023, 1, 1), date(2022, 12, 31)),
            (5, date(2023, 12, 1), date(2023, 12, 1)),
        ],
        "scoring_profiles": [
            ("standard", 0.3, 0.2, 0.2, 0.2, 0.1, 70.0, 85.0, 0.75, 0.1),
            ("nights", 0.0, 0.0, 0.0, 0.0, 1.0, 40.0, 50.0, 0.25, 0.05),
        ],
    }
    tables = tuples_to_records(rows_by_table)
    tables[ARCHIVE.name] = [
        dict(zip(ARCHIVE.types, key))
        | dict.fromkeys(rate_columns, rate_overrides.get(key[:2], 0.0))
        for key in archive_keys
    ]
    tables[schemas.SALE_LINES.name] = [
        sale(
            1,
            payment_type="Cash",
            discount_amount=5.0,
            till_note="both",
            **NO_RECEIPT_REFUND,
        ),
        sale(2, **NO_RECEIPT_REFUND),
        sale(2, received="2024-02-01", employee_id=5, **NO_RECEIPT_REFUND),
        sale(3, employee_id=None, void_flag=None),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda name: all_queries()[name](spark, data_dir)


def create_monthly_df(spark, column, values):
    rows = [
        {"employee_id": 1, "year_month": month, column: v}
        for month, v in values.items()
    ]
    return frame(spark, ARCHIVE, rows)


def test_watchlist_breaks_ties_by_id_and_selects_latest_peak_month(run):
    expected = [
        (1, 1, 1, "Ash", 1, 90, "2024-01"),
        *(
            (1, employee, employee, None, 0, USUAL_IN_1, "2024-03")
            for employee in (2, 3, 4)
        ),
        (2, 1, 8, None, 0, 20, "NaT"),
        (3, 1, 5, None, 1, PEAK_IN_3, "2023-12"),
        *(
            (3, employee - 4, employee, None, 0, USUAL_IN_3, "2024-01")
            for employee in (6, 7)
        ),
    ]
    assert_same_rows(run("store_watchlist"), expected)


def test_store_summary_includes_months_from_either_table(run):
    expected = [
        (1, "2024-01", 4, 0, 1, (90 + 3 * USUAL_IN_1) / 4, 1, 40),
        (3, "2024-01", 3, 0, 0, USUAL_IN_3, 0, None),
        (9, "2024-01", 0, 0, 0, None, 0, None),
    ]
    assert_same_rows(
        run("store_risk_summary").filter("year_month = '2024-01'"), expected
    )


def test_terminal_risk_counts_known_staff_and_all_lines(run):
    assert_same_rows(
        run("terminal_staff_risk"), [(100, "2024-01", 2, 0.5, 40 / 2 + 20 * 3 / 4)]
    )


def test_case_files_exclude_lines_reassigned_to_another_employee(run):
    cases_df = run("high_risk_case_files")
    expected = [
        (1, "high_discount_cash", 90, "both"),
        (1, "refund_no_receipt", 90, "both"),
    ]
    assert_same_rows(
        cases_df.select("transaction_id", "pattern", "peak_score", "till_note"),
        expected,
    )


def test_band_transitions_span_year_boundary_but_not_missing_months(run):
    expected = [
        ("Monitor", "Monitor", 11, 11 / 13),
        ("Monitor", "Moderate", 1, 1 / 13),
        ("Monitor", "High", 1, 1 / 13),
        ("Moderate", "Monitor", 1, 1),
    ]
    assert_same_rows(run("risk_band_transitions"), expected)


def test_score_drift_includes_empty_bins(run):
    month_counts = [0, 0, 1, 0, 0, 0, 0, 0, 0, 0]
    overall_counts = [1, 0, 24, 0, 0, 0, 0, 0, 1, 1]
    proportions = [
        ((p + 0.5) / 6, (q + 0.5) / 32) for p, q in zip(month_counts, overall_counts)
    ]
    psi = sum((p - q) * math.log(p / q) for p, q in proportions)
    assert_same_rows(
        run("score_drift").filter("year_month = 'NaT'"), [("NaT", 1, 20, psi)]
    )


def test_ranking_quality_gives_half_credit_for_ties(run):
    rate_metrics = (
        (20 + 20 + 2 * 17 + 3 * 8) / 140,
        (1 + 1 + 2 * 4 / 10 + 3 * 7 / 25) / 7,
    )
    time_metrics = ((2 * 19.5 + 5 * 10) / 140, (2 * 2 / 3 + 5 * 7 / 26) / 7)
    expected = [
        (signal, *rate_metrics) for signal in ("score", "refund", "void", "override")
    ]
    assert_same_rows(run("ranking_quality"), [*expected, ("time", *time_metrics)])


def test_review_count_is_rounded_up(run):
    gains_df = run("review_capacity_gains").filter(
        "review_percent IN (11, 12, 23, 100)"
    )
    expected = [
        (11, 1, 1, 1, 0.5),
        (12, 2, 2, 1, 1),
        (23, 3, 2, 2 / 3, 1),
        (100, 9, 2, 2 / 9, 1),
    ]
    assert_same_rows(gains_df, expected)


def test_percentile_flags_single_row_group_and_iqr_flags_null_store_row(run):
    quality_df = run("outlier_rule_quality").filter(
        "metric IN ('refund_rate', 'cash_rate')"
    )
    expected = [
        ("refund_rate", "z", 2, 0, 5, 20, 1, 2 / 7, 0),
        *(
            ("refund_rate", rule, 2, 1, 5, 19, 2 / 3, 2 / 7, 0.05)
            for rule in ("pct", "iqr")
        ),
        *(("cash_rate", rule, 0, 0, 7, 20, 0, 0, 0) for rule in ("z", "pct", "iqr")),
    ]
    assert_same_rows(quality_df, expected)


def test_bands_include_lower_bound_and_end_at_100(run):
    expected = [
        ("standard", "High", 1, 1, 1),
        ("standard", "Moderate", 1, 1, 1),
        ("standard", "Monitor", 24, 8, 5),
        ("standard", "Unscored", 1, 1, 0),
        ("nights", "Unbanded", 3, 3, 2),
        ("nights", "High", 23, 7, 5),
        ("nights", "Unscored", 1, 1, 0),
    ]
    assert_same_rows(run("profile_band_counts"), expected)


def test_false_positive_rate_limit_is_inclusive(run):
    expected = [
        ("standard", False, *[None] * 4),
        ("nights", True, 100, 2 / 3, 2 / 7, 0.05),
    ]
    assert_same_rows(run("profile_best_thresholds"), expected)


def test_detection_delay_uses_earliest_fraud_period_even_if_it_predates_archive(run):
    stats = {
        "a": (2, 2, 1, 4, 4, 4),
        "b": (1, 1, 1, 4, 4, 4),
        "c": (1, 0, 0, None, None, None),
    }
    expected = [
        (kind, rule, *stats[kind]) for kind in stats for rule in ("default", "tuned")
    ]
    assert_same_rows(run("detection_delay"), expected)


def test_collect_profiles_has_no_row_limit(spark):
    df = create_small_dataframe(
        spark, [(str(i), *[0.5] * 9) for i in range(1500)], PROFILES.ddl
    )
    assert len(profiles.collect_profiles(df)) == 1500


def test_cross_validation_skips_tuning_when_training_folds_have_no_positives(spark):
    rows = [(5, 80.0, 1), (10, 60.0, 1), (1, 10.0, 0), (-1, 60.0, 0)]
    labelled_df = create_small_dataframe(
        spark, rows, "employee_id bigint, risk_score double, label int"
    )
    expected = [(0, *[None] * 5), (1, *[None] * 5), (4, 60, 0, 1, 0, 0)]
    assert_same_rows(evaluation.cross_validate_threshold(labelled_df), expected)


def test_streak_spans_year_boundary_but_breaks_on_null_or_missing_month(spark):
    counts = {"2023-11": 1, "2023-12": 2, "2024-01": 4, "2024-02": None, "2024-03": 1}
    counts |= {"2024-04": 1, "2024-06": 1, "2024-07": 1, "NaT": 1}
    streaks_df = patterns.pattern_streaks(
        create_monthly_df(spark, "refund_no_receipt_count", counts)
    )
    assert_same_rows(streaks_df, [(1, "refund_no_receipt", "2023-11", "2024-01", 3, 7)])


def test_history_shift_requires_six_non_null_prior_months(spark):
    rates = [0.0, 0.0, None, 0.0, 0.0, 0.0, 0.06, 0.9]
    history_df = create_monthly_df(
        spark, "void_rate", {f"2023-0{n}": r for n, r in enumerate(rates, 1)}
    )
    stddev = 0.0006**0.5
    expected = [(1, "2023-08", "void_rate", 0.9, 6, 0.01, stddev, 0.89 / stddev)]
    assert_same_rows(outliers.own_history_shifts(history_df), expected)


def test_low_volume_month_shrinks_most_toward_store_mean(spark):
    rows = [
        (1, "2024-01", 1, 10, 1.0),
        (2, "2024-01", 1, 90, 0.0),
        (3, "2024-01", 1, 900, None),
    ]
    features_df = frame(spark, ARCHIVE, [dict(zip(ARCHIVE.types, row)) for row in rows])
    adjusted_df = peers.volume_adjusted_rates(features_df, ["refund_rate"]).drop(
        "year_month", "store_id"
    )
    assert_same_rows(
        adjusted_df, [(1, 10, 15 / 60, 9), (2, 90, 5 / 140, -9), (3, 900, None, None)]
    )
