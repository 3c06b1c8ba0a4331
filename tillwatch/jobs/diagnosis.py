"""Profile and validate the inputs before a run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import quality
from tillwatch.settings import EMPLOYEE_MONTH
from tillwatch.sources import schemas
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.readers import READ_ERRORS, Source, summarize_error
from tillwatch.sources.workspace import create_small_dataframe

# Input tables of the feature build and the scoring run.
RUN_INPUTS = (
    schemas.STORES,
    schemas.EMPLOYEES,
    schemas.SALE_LINES,
    schemas.ARCHIVE,
    schemas.TERMINAL_FEED,
    schemas.LABELS,
)

# (table spec, primary key, foreign key to check against a master table)
_KEY_CHECKS = (
    (schemas.SALE_LINES, ["transaction_id"], "employee_id"),
    (schemas.ARCHIVE, EMPLOYEE_MONTH, "employee_id"),
    (schemas.LABELS, ["employee_id"], "employee_id"),
    (schemas.TERMINAL_FEED, ["pos_terminal_id", "year_month"], "store_id"),
    (schemas.EMPLOYEES, ["employee_id"], "store_id"),
)

_REPORT_SCHEMA = (
    "input_name string, readable boolean, row_count bigint, column_count int,"
    " column_names string, example_row string, error string"
)


def diagnose(spark: SparkSession, sources: Mapping[str, Source | str]) -> DataFrame:
    """Return one row per named input with its shape, columns and a sample row, or its read error.

    Each input is fully scanned in a separate job, so corruption anywhere in one is reported
    without failing the others.
    """
    reports = [
        (name, *_describe_input(spark, name, Source.of(source)))
        for name, source in sources.items()
    ]
    return create_small_dataframe(spark, reports, _REPORT_SCHEMA)


def _describe_input(spark: SparkSession, name: str, source: Source) -> tuple:
    try:
        if not source.exists(spark):
            return _unreadable_result(f"nothing at {source.location}")
        df = source.load(spark, name)
        row_count, example = quality.row_count_and_example(df).first()
    except READ_ERRORS as error:
        return _unreadable_result(summarize_error(error))
    return True, row_count, len(df.columns), ",".join(df.columns), example, None


def _unreadable_result(message: str) -> tuple:
    return False, None, None, None, None, message


def validate(inputs: Inputs) -> DataFrame:
    """Report each table's row count, null and duplicate keys, and orphaned foreign keys."""
    master_tables = {"employee_id": inputs.employees, "store_id": inputs.stores}
    checks = (
        quality.check_keys(
            spec.name,
            inputs.read(spec),
            primary_key,
            foreign_key,
            master_tables[foreign_key],
        )
        for spec, primary_key, foreign_key in _KEY_CHECKS
    )
    return reduce(DataFrame.unionByName, checks)
