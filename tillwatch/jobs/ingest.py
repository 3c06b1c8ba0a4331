"""Ingest till export files into a typed table and a quarantine table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.exports import ACCEPTED, LINE_KEY, parse_exports
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize


@dataclass(frozen=True)
class LoadedExports:
    """All lines loaded so far: typed accepted lines, and rejected lines with raw text and status."""

    accepted: DataFrame
    quarantine: DataFrame


def load_exports(export_lines: DataFrame, folder: str) -> LoadedExports:
    """Parse export lines and append them to the accepted and quarantine tables in the folder.

    The load is idempotent: each table skips lines it already contains. Reloading files adds
    nothing, and a load interrupted between the two writes is completed by the next run.
    """
    spark = export_lines.sparkSession
    parsed = materialize(parse_exports(export_lines))
    is_accepted = F.col("status") == ACCEPTED
    accepted = parsed.filter(is_accepted).drop("status", "line_text")
    rejected = parsed.filter(~is_accepted).select(*LINE_KEY, "line_text", "status")
    return LoadedExports(
        _append_new(StoredTable(spark, f"{folder}/accepted"), accepted),
        _append_new(StoredTable(spark, f"{folder}/quarantine"), rejected),
    )


def _append_new(table: StoredTable, lines: DataFrame) -> DataFrame:
    if table.latest_version() is None:
        table.commit(lines)
    else:
        new_lines = materialize(lines.join(table.read(), LINE_KEY, "left_anti"))
        if not new_lines.isEmpty():
            table.commit(new_lines)
    return table.read()
