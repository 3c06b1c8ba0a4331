"""Queries for risk scores and derived reports.

The reports use the baseline score, which uses a neutral cluster risk and needs no fitted model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import month_end, rescoring, risk_run
from tillwatch.operators import monitoring, scoring
from tillwatch.operators.scoring import baseline_scores
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTION_RATES, PATTERN_COUNTS
from tillwatch.sources import sinks
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.releases import Releases
from tillwatch.sources.workspace import new_scratch_path


def _select_risk_flags(run: risk_run.RiskRun) -> DataFrame:
    threshold = F.lit(run.threshold).cast("double").alias("threshold")
    score_cols = ("cluster_risk", "risk_score", "reason_code")
    return run.employee_risk.select(
        *EMPLOYEE_MONTH, "store_id", *score_cols, threshold, "risk_flag"
    )


def risk_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job, write its three outputs and return employee-months with risk flags."""
    inputs = Inputs.in_folder(spark, folder)
    return _select_risk_flags(
        risk_run.run_scoring(inputs, new_scratch_path(spark, "risk-run"))
    )


def transactions_to_risk_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build features from sale lines, score them and return employee-months with risk flags."""
    inputs = Inputs.in_folder(spark, folder)
    return _select_risk_flags(
        risk_run.run_from_sale_lines(inputs, new_scratch_path(spark, "risk-run"))
    )


def risk_run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job and return the input and output row counts recorded during the run."""
    run = risk_run.run_scoring(
        Inputs.in_folder(spark, folder), new_scratch_path(spark, "risk-run")
    )
    return risk_run.row_counts(run.release)


def month_end_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish scores before and after ingesting all deliveries, and report the alert changes."""
    output_path = new_scratch_path(spark, "month-end")
    month_end.release_month_end(Inputs.in_folder(spark, folder), output_path)
    metric_cols = (
        *EXCEPTION_RATES,
        "peer_percentile",
        *PATTERN_COUNTS,
        "cluster_risk",
        "risk_score",
    )
    alert_cols = ("reason_code", "threshold", "risk_flag", "alert_change")
    history = month_end.alert_history(Releases(spark, output_path).all())
    return history.select(
        "release_no", *EMPLOYEE_MONTH, "store_id", *metric_cols, *alert_cols
    )


def incremental_store_rescoring(
    spark: SparkSession, folder: str, first_batch: date = date(2024, 5, 1)
) -> DataFrame:
    """Update stored baseline scores in monthly batches, rescoring only the affected stores."""
    inputs = Inputs.in_folder(spark, folder)
    output_path = new_scratch_path(spark, "store-scores")
    return rescoring.rescore_stores(inputs, output_path, first_batch=first_batch)


def employee_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write employee scores, risk bands, reason codes and pattern counts to CSV and return them."""
    inputs = Inputs.in_folder(spark, folder)
    return risk_run.score_employees(inputs, new_scratch_path(spark, "employee-risk"))


def terminal_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the score and risk band of each terminal feed row to CSV and return them."""
    inputs = Inputs.in_folder(spark, folder)
    return risk_run.score_terminals(inputs, new_scratch_path(spark, "terminal-risk"))


def baseline_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return baseline employee scores with the points contributed by each component."""
    points_cols = (f"{name}_points" for name in scoring.COMPONENTS)
    return baseline_scores(Inputs.in_folder(spark, folder).archive).select(
        *EMPLOYEE_MONTH,
        "store_id",
        *points_cols,
        "risk_score",
        "risk_flag",
        "reason_code",
    )


def store_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five employees per store by review priority, including their names."""
    inputs = Inputs.in_folder(spark, folder)
    return monitoring.store_watchlist(
        baseline_scores(inputs.archive), inputs.employees, top=5
    )


def store_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise employee and terminal risk by store and month."""
    inputs = Inputs.in_folder(spark, folder)
    return monitoring.store_risk_summary(
        baseline_scores(inputs.archive), inputs.terminal_feed
    )


def terminal_staff_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score terminals from 0 to 100, factoring in the share of operators who have scored High."""
    inputs = Inputs.in_folder(spark, folder)
    high_risk_employees = monitoring.high_risk_employees(
        baseline_scores(inputs.archive)
    )
    return monitoring.terminal_staff_risk(inputs.sale_lines, high_risk_employees)


def high_risk_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current suspicious sale lines of employees who have scored High."""
    inputs = Inputs.in_folder(spark, folder)
    high_risk_employees = monitoring.high_risk_employees(
        baseline_scores(inputs.archive)
    )
    cases = monitoring.case_lines(inputs.sale_lines, high_risk_employees)
    return sinks.write_parquet(cases, new_scratch_path(spark, "case-files"))


def risk_band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month risk band transitions to show whether employee alerts persist."""
    return monitoring.band_transitions(
        baseline_scores(Inputs.in_folder(spark, folder).archive)
    )


def score_restatement(
    spark: SparkSession, folder: str, first_new_month: str = "2023-01"
) -> DataFrame:
    """Find past employee-months whose band changed only because new data shifted peer baselines."""
    return monitoring.score_restatement(
        Inputs.in_folder(spark, folder).archive, first_new_month
    )


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each month's score drift relative to the overall distribution."""
    return monitoring.score_drift(
        baseline_scores(Inputs.in_folder(spark, folder).archive)
    )
