"""Queries for export ingestion and incremental table updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import ingest, merges, refresh
from tillwatch.operators import exports
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTION_RATES, LATE_NIGHT_METRIC
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.schemas import TILL_COLUMNS
from tillwatch.sources.workspace import new_scratch_path


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, header drift and duplicate status of each till export file."""
    return exports.audit_files(Inputs.in_folder(spark, folder).export_lines)


def export_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the till exports and return the union of stored typed rows and quarantined rows."""
    export_lines = Inputs.in_folder(spark, folder).export_lines
    load_result = ingest.load_exports(export_lines, new_scratch_path(spark, "exports"))
    accepted = load_result.accepted.withColumn("status", F.lit(exports.ACCEPTED))
    combined = accepted.unionByName(load_result.quarantine, allowMissingColumns=True)
    return combined.select(*exports.LINE_KEY, "status", *TILL_COLUMNS)


def transaction_ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the till exports into the ledger of current sale lines and return the result."""
    inputs = Inputs.in_folder(spark, folder)
    return merges.merge_exports_into_ledger(inputs, new_scratch_path(spark, "ledger"))


def feature_archive_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert monthly features built from sale lines into a copy of the archive."""
    merged = merges.extend_archive(
        Inputs.in_folder(spark, folder), new_scratch_path(spark, "archive")
    )
    metric_cols = (
        "transaction_count",
        *EXCEPTION_RATES,
        "cash_rate",
        LATE_NIGHT_METRIC,
    )
    return merged.select(
        *EMPLOYEE_MONTH, "store_id", *metric_cols, merges.ACTION_COLUMN
    )


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh stored monthly counts and rolling sums, batched by arrival month."""
    lines = Inputs.in_folder(spark, folder).sale_lines
    return refresh.refresh_features(
        lines, new_scratch_path(spark, "refreshed-features")
    )
