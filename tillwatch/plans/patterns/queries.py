"""Queries for recurring suspicious patterns and the employees and terminals involved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import risk_run
from tillwatch.operators import activity, networks, patterns, refunds
from tillwatch.settings import PATTERN_COUNTS
from tillwatch.sources import sinks
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import materialize, new_scratch_path


def high_discount_cash_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each employee's all-time cash sales with a high discount relative to net price."""
    return patterns.high_discount_cash_counts(
        Inputs.in_folder(spark, folder).sale_lines
    )


def refund_no_receipt_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each employee's all-time refunds without a receipt."""
    return patterns.refund_no_receipt_counts(Inputs.in_folder(spark, folder).sale_lines)


def latest_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's latest known counts for both patterns and log a preview."""
    counts = materialize(
        patterns.latest_pattern_counts(Inputs.in_folder(spark, folder).archive)
    )
    risk_run.log_pattern_preview(counts)
    return counts


def store_pattern_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON report of patterns per home store, then read it back and flatten it."""
    inputs = Inputs.in_folder(spark, folder)
    report = risk_run.report_patterns(inputs, new_scratch_path(spark, "pattern-report"))
    return report.select(
        "store_id",
        *(F.col("top_patterns")[name].alias(name) for name in PATTERN_COUNTS),
        F.map_keys("top_patterns")[0].alias("top_pattern"),
        "total_patterns",
    )


def top_pattern_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five employees by occurrence count for each store and pattern."""
    return patterns.top_pattern_employees(
        Inputs.in_folder(spark, folder).sale_lines, top=5
    )


def repeat_pattern_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive months per employee and pattern."""
    return patterns.pattern_streaks(
        Inputs.in_folder(spark, folder).archive, least_months=3
    )


def refund_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find no-receipt refunds that are an employee's third or later within an hour."""
    return patterns.refund_bursts(Inputs.in_folder(spark, folder).sale_lines)


def unmatched_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return refunds with no matching earlier sale of the same item, with the mismatch reason."""
    inputs = Inputs.in_folder(spark, folder)
    return refunds.unmatched_refunds(inputs.sale_lines, inputs.sale_items)


def over_refunded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose refunds exceed the amount paid, for example through receipt reuse."""
    inputs = Inputs.in_folder(spark, folder)
    return refunds.over_refunded_sales(inputs.sale_lines, inputs.sale_items)


def discount_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the two high-discount rules disagree and which spellings of cash both miss."""
    return patterns.discount_rule_comparison(Inputs.in_folder(spark, folder).sale_lines)


def approx_pattern_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct employees per pattern by rolling up stored monthly sketches."""
    sketches = patterns.pattern_sketches(Inputs.in_folder(spark, folder).sale_lines)
    return patterns.roll_up_pattern_sketches(
        sinks.write_parquet(sketches, new_scratch_path(spark, "sketches"))
    )


def away_store_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare home-store and other-store exception rates for employees who work at other stores."""
    inputs = Inputs.in_folder(spark, folder)
    return activity.away_store_rates(inputs.sale_lines, inputs.employees)


def shared_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Find logins used concurrently on multiple terminals, whose scores may mix several people."""
    return activity.shared_logins(Inputs.in_folder(spark, folder).sale_lines)


def shared_terminal_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group employees linked by misuse of the same terminals to detect possible collusion."""
    return networks.shared_terminal_groups(Inputs.in_folder(spark, folder).sale_lines)


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate risk from confirmed offenders to terminals and employees via shared terminals."""
    inputs = Inputs.in_folder(spark, folder)
    return networks.propagate_risk(inputs.sale_lines, inputs.labels)
