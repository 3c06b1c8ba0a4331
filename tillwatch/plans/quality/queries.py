"""Data quality queries for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import diagnosis
from tillwatch.operators import deliveries, quality
from tillwatch.sources.inputs import Inputs


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, null keys, duplicate keys and IDs missing from master data per input table."""
    return diagnosis.validate(Inputs.in_folder(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values and approximate distinct counts for each sale line column."""
    return quality.column_profile(Inputs.in_folder(spark, folder).sale_lines)


def dropped_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report sale lines the feature build drops for an unknown employee or store, with reasons."""
    inputs = Inputs.in_folder(spark, folder)
    return quality.dropped_lines(inputs.sale_lines, inputs.employees, inputs.stores)


def redelivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find employee-months whose counts are inflated by duplicate and corrected records."""
    return deliveries.redelivery_impact(Inputs.in_folder(spark, folder).sale_lines)
