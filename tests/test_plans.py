"""Tests for the built-in queries: physical plan efficiency and empty input handling."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows, count_jobs, get_executed_plan, spark_conf
from tillwatch import InputError, Inputs
from tillwatch.distributed import joins
from tillwatch.operators.features import employee_features
from tillwatch.operators.outliers import trimmed_baselines
from tillwatch.plans.catalogue import all_queries, has_sql

QUERIES = all_queries()
QUERIES_REQUIRING_ROWS = {
    "employee_risk_scores",
    "month_end_release",
    "peer_outlier_run",
    "risk_run_error_report",
    "risk_run_row_counts",
    "risk_scoring_run",
    "terminal_risk_scores",
    "transactions_to_risk_run",
}
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_profile": 17,
    "approx_quartile_fences": 6,
    "detection_confidence_intervals": 3,
}


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_ROWS))
def test_scoring_jobs_reject_empty_tables(spark, empty, name):
    with pytest.raises(InputError, match="is empty"):
        QUERIES[name](spark, empty)


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if not has_sql(n) and n not in QUERIES_REQUIRING_ROWS]
)
def test_other_queries_accept_empty_tables(spark, empty, name):
    assert len(QUERIES[name](spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_empty_columns_have_zero_distinct_count(spark, empty):
    profile = QUERIES["approx_column_profile"](spark, empty).collect()
    assert {row[1:] for row in profile} == {(0, 0, 0)}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    with spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(QUERIES["refund_no_receipt_counts"](spark, tiny))
    assert "EqualTo(refund_flag,1), EqualTo(receipt_provided,0)" in plan
    assert "struct<employee_id:bigint,refund_flag:int,receipt_provided:int>" in plan


def test_feature_build_scans_once_and_aggregates_before_shuffle(spark, tiny):
    inputs = Inputs.in_folder(spark, tiny)
    plan = get_executed_plan(
        employee_features(inputs.sale_lines, inputs.employees, inputs.stores)
    )
    assert plan.count("FileScan") == 3 and "till_note" not in plan
    plan_nodes = re.findall(
        r"Window |Exchange hashpartitioning|functions=\[partial", plan
    )
    assert [node[:6] for node in plan_nodes] == ["Window", "Exchan", "Exchan", "functi"]


@pytest.mark.parametrize(
    ("name", "windows"), [("peer_comparisons", 7), ("baseline_risk_scores", 1)]
)
def test_all_peer_statistics_share_one_shuffle(spark, tiny, name, windows):
    plan = get_executed_plan(QUERIES[name](spark, tiny))
    assert (plan.count("Exchange "), plan.count("Window ")) == (1, windows)


def test_skewed_stores_rank_all_metrics_in_one_salted_shuffle(spark, odd, hot_groups):
    plan = get_executed_plan(QUERIES["peer_comparisons"](spark, odd))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    # Shuffles: one to rank, two to join ranks back, one for non-skewed stores, three to aggregate.
    counts = [
        sum(f"{key}#" in keys for keys in shuffles)
        for key in ("_salt", "_row", "_scatter")
    ]
    assert counts == [1, 2, 1] and len(shuffles) == 7


@pytest.mark.parametrize(
    "name",
    [
        "export_csv_ingest",
        "role_region_percentiles",
        "risk_propagation",
        "fraud_type_model",
    ],
)
def test_results_match_when_lookups_exceed_broadcast_limit(
    spark, tiny, monkeypatch, name
):
    broadcast_result = QUERIES[name](spark, tiny).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(QUERIES[name](spark, tiny).toArrow(), broadcast_result)


def test_trimming_skewed_stores_stops_on_convergence(spark, hot_groups):
    df = spark.range(40).selectExpr(
        "1L AS store_id", "if(id = 0, 1D, 0D) AS refund_rate"
    )

    def count_trimming_jobs(max_passes):
        return count_jobs(
            spark, lambda: trimmed_baselines(df, ["refund_rate"], max_passes)
        )

    assert count_trimming_jobs(10) <= count_trimming_jobs(2) + 4


@pytest.mark.parametrize(
    "name", ["redelivery_impact", "over_refunded_sales", "unmatched_refunds"]
)
def test_semi_join_filters_lines_before_window_sort(spark, tiny, name):
    plan = get_executed_plan(QUERIES[name](spark, tiny))
    window_subplan = plan[plan.index("Window [") :]
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|LeftSemi|FileScan", window_subplan
    )
    assert plan_nodes[:3] == ["Exchange hashpartitioning", "LeftSemi", "FileScan"]
