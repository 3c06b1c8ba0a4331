"""Peer comparison and outlier detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.outlier_run import run_outliers
from tillwatch.operators import features, outliers, peers
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    LATE_NIGHT_METRIC,
    PEER_METRICS,
    OutlierRules,
    Settings,
)
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import new_scratch_path


def peer_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peer statistics for six metrics, plus the late-night anomaly.

    The statistics are the store mean, store standard deviation, z-score and percentile.
    """
    peer_stats = peers.with_peer_comparisons(Inputs.in_folder(spark, folder).archive)
    stat_names = ("store_mean", "store_std", "zscore", "percentile")
    stat_cols = (f"{metric}_{stat}" for metric in PEER_METRICS for stat in stat_names)
    return peer_stats.select(*EMPLOYEE_MONTH, "store_id", *stat_cols, "time_anomaly")


def outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers in six metrics by store z-score, chain-wide IQR fences and store top 5%."""
    flagged = outliers.flag_outliers(Inputs.in_folder(spark, folder).archive)
    flags = (
        f"{m}_outlier_{rule}" for m in PEER_METRICS for rule in outliers.OUTLIER_RULES
    )
    return flagged.select(*EMPLOYEE_MONTH, "store_id", *flags)


def peer_outlier_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the outlier job with default and wide thresholds and return each run's flagged values."""
    inputs = Inputs.in_folder(spark, folder)

    def detect_outliers(name: str, rules: OutlierRules) -> DataFrame:
        df = run_outliers(
            inputs, new_scratch_path(spark, "outliers"), Settings(outliers=rules)
        )
        return outliers.flagged_values(df).select(
            F.lit(name).alias("settings_name"), "*"
        )

    wide = OutlierRules(z_limit=3.5, fence_multiplier=3.0)
    return detect_outliers("default", OutlierRules()).unionByName(
        detect_outliers("wide", wide)
    )


def metric_quartile_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact chain-wide quartiles, IQR fences and outlier counts for six metrics."""
    return outliers.quartile_fences(Inputs.in_folder(spark, folder).archive)


def approx_quartile_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate chain-wide quartiles and IQR fences for six metrics in a single scan."""
    return outliers.approximate_quartile_fences(Inputs.in_folder(spark, folder).archive)


def approx_chain_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate chain-wide percentiles per employee-month, for use with very small stores."""
    metrics = ("refund_rate", "avg_discount_pct", LATE_NIGHT_METRIC)
    return peers.approximate_chain_percentiles(
        Inputs.in_folder(spark, folder).archive, metrics
    )


def refund_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute employee-month refund rates from sale lines and return outliers per home store."""
    inputs = Inputs.in_folder(spark, folder)
    monthly = features.monthly_measures(inputs.sale_lines)
    rate = (F.col("refund_count") / F.col("transaction_count")).alias("refund_rate")
    rates = peers.with_home_store(monthly, inputs.employees).select(
        *EMPLOYEE_MONTH, "store_id", "transaction_count", rate
    )
    return outliers.store_outliers(rates.dropna(), "refund_rate", EMPLOYEE_MONTH)


def terminal_peer_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminal-months with an outlier rate relative to terminals in the same store."""
    return outliers.terminal_outliers(Inputs.in_folder(spark, folder).terminal_feed)


def point_in_time_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute store z-scores from data available as of each month, so they are never restated."""
    return peers.point_in_time_zscores(Inputs.in_folder(spark, folder).archive)


def colleague_only_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute store z-scores, excluding the employee's own rows from the baseline."""
    return peers.colleague_only_zscores(Inputs.in_folder(spark, folder).archive)


def role_region_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentile ranks of exception rates within each role, region and month."""
    inputs = Inputs.in_folder(spark, folder)
    return peers.role_region_percentiles(
        inputs.archive, inputs.employees, inputs.stores
    )


def volume_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Shrink exception rates toward the store rate, with stronger shrinkage at low volumes."""
    return peers.volume_adjusted_rates(Inputs.in_folder(spark, folder).archive)


def own_history_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find months in which an employee deviates sharply from their own historical baseline."""
    return outliers.own_history_shifts(Inputs.in_folder(spark, folder).archive)


def trimmed_peer_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute store means and standard deviations after removing each store's outliers."""
    return outliers.trimmed_baselines(Inputs.in_folder(spark, folder).archive)
