"""Streaming queries that start with no prior state and process all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming import alerts, clusters, records, totals
from tillwatch.streaming.job import StreamJob


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, folder: str
) -> DataFrame:
    return job_cls(
        Inputs.in_folder(spark, folder), new_scratch_path(spark, job_cls.__name__)
    ).catch_up()


def stream_monthly_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the 12 measures per employee-month as sale lines arrive."""
    return _run_stream_job(totals.MonthlyMeasures, spark, folder)


def stream_live_peer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score month-to-date rates against the home store's historical baseline."""
    return _run_stream_job(totals.LivePeerScores, spark, folder)


def stream_store_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily store totals, counting late arrivals (after 06:00 the next day) separately."""
    return _run_stream_job(totals.StoreDailyClose, spark, folder)


def stream_current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered and corrected sale lines, keeping the latest version of each."""
    return _run_stream_job(records.CurrentTransactions, spark, folder)


def stream_till_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize activity by employee and terminal, with risk signals, for roster checks."""
    return _run_stream_job(records.TillSessions, spark, folder)


def stream_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per suspicious sale line, assigned to the employee's home store."""
    return _run_stream_job(alerts.PatternAlerts, spark, folder)


def stream_repeat_refund_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Open a case when an employee reaches three no-receipt refunds within a month."""
    return _run_stream_job(alerts.RepeatRefundCases, spark, folder)


def stream_terminal_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-hour sliding windows with at least 3 refunds, voids or overrides on a terminal."""
    return _run_stream_job(alerts.TerminalSpikes, spark, folder)


def stream_void_resale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match voids to resales at the same price and terminal within ten minutes."""
    return _run_stream_job(alerts.VoidResalePairs, spark, folder)


def stream_cluster_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Track monthly updates to behaviour clusters and their risks as features arrive."""
    return _run_stream_job(clusters.ClusterUpdates, spark, folder)
