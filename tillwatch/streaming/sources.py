"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files
from tillwatch.sources.readers import conform_to_schema
from tillwatch.sources.schemas import TableSpec


def read_stream(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, converting NaN to null."""
    if files.is_file(spark, location):
        # The file source only accepts folders and globs, so use a glob matching just this file.
        folder, separator, name = location.rpartition("/")
        location = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_to_schema(reader.parquet(location), spec)
