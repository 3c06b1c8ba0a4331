"""Queries that derive feature tables and other metrics from sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import feature_build
from tillwatch.operators import features, losses, outliers, patterns
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import new_scratch_path


def employee_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly counts, rates and rolling sums per employee to CSV and read them back."""
    inputs = Inputs.in_folder(spark, folder)
    return feature_build.build_employee_features(
        inputs, new_scratch_path(spark, "employee-features")
    )


def terminal_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly exception rates per terminal in the input format for terminal scoring."""
    inputs = Inputs.in_folder(spark, folder)
    return feature_build.build_terminal_features(
        inputs, new_scratch_path(spark, "terminal-features")
    )


def transaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-line risk signals used by the monthly features, without deduplicating."""
    lines = Inputs.in_folder(spark, folder).sale_lines
    return lines.select(
        "transaction_id", "received_at", "employee_id", *features.line_signals()
    )


def employee_rolling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute refund, void and override rates over each employee's last three active months."""
    lines = Inputs.in_folder(spark, folder).sale_lines
    return features.rolling_rates(features.monthly_measures(lines))


def employee_trailing_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate employee activity over a trailing 30-calendar-day window for each day worked."""
    return features.aggregate_trailing_days(
        Inputs.in_folder(spark, folder).sale_lines, days=30
    )


def loss_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly refund, void and discount amounts to store, region and chain level."""
    inputs = Inputs.in_folder(spark, folder)
    return losses.loss_exposure(inputs.sale_lines, inputs.stores)


def item_loss_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by refunded amount to check whether high-priced items carry more risk."""
    inputs = Inputs.in_folder(spark, folder)
    return losses.item_losses(inputs.sale_lines, inputs.sale_items)


def _feature_store(spark: SparkSession, folder: str) -> FeatureStore:
    inputs = Inputs.in_folder(spark, folder)
    return feature_build.update_feature_store(
        inputs, new_scratch_path(spark, "feature-store")
    )


def stored_pattern_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recent and latest pattern counts for each month.

    Reading from the feature store avoids a shuffle.
    """
    return patterns.pattern_history(_feature_store(spark, folder).read())


def stored_quartile_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact IQR fences over archived and built months using feature store sketches."""
    feature_store = _feature_store(spark, folder)
    return outliers.quartile_fences(
        feature_store.read(), sketches=feature_store.sketches()
    )


def approx_refund_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate refund amount quantiles per store to help set approval limits."""
    return losses.refund_quantiles(Inputs.in_folder(spark, folder).sale_lines)


def refund_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of 20 refunds per store for manual audit."""
    return losses.sample_refunds(Inputs.in_folder(spark, folder).sale_lines, size=20)
