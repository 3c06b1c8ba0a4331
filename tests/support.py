"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.readers import conform_to_schema
from tillwatch.sources.schemas import TableSpec

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_SALE = {
    "employee_id": 1,
    "store_id": 10,
    "pos_terminal_id": 100,
    "item_price": 10.0,
    "quantity": 1.0,
    "discount_amount": 0.0,
    "final_price": 10.0,
    "refund_amount": 0.0,
    "payment_type": "Card",
    "refund_flag": 0,
    "void_flag": 0,
    "override_flag": 0,
    "receipt_provided": 1,
    "till_note": None,
}
NO_RECEIPT_REFUND = {"refund_flag": 1, "receipt_provided": 0}


def sale(
    transaction_id: int,
    at: str | None = "2024-01-05 12:00",
    received: str | None = None,
    **overrides,
) -> dict:
    """Build a card sale with optional overrides. `received` defaults to the transaction time."""
    return {
        "transaction_id": transaction_id,
        "transaction_timestamp": datetime.fromisoformat(at) if at else None,
        "received_at": datetime.fromisoformat(received or at or "2024-01-05"),
        **DEFAULT_SALE,
        **overrides,
    }


def to_arrow_table(spec: TableSpec, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.types.items()})
    return pa.Table.from_pylist(list(records), schema)


def frame(
    spark: SparkSession, spec: TableSpec, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame conformed to the table schema, with nulls for omitted columns."""
    return conform_to_schema(
        spark.createDataFrame(to_arrow_table(spec, records), spec.ddl), spec
    )


def tuples_to_records(
    tables: Mapping[str, Iterable[Sequence]],
) -> dict[str, list[dict]]:
    """Convert each table's tuples to dicts, mapping values to its leading columns by position."""
    return {
        name: [dict(zip(schemas.get_table_spec(name).types, row)) for row in rows]
        for name, rows in tables.items()
    }


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in schemas.ALL_TABLES:
        table = to_arrow_table(spec, tables.get(spec.name, ()))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, spec: TableSpec) -> list[dict]:
    """Read a Parquet table as a list of dicts, replacing NaN with None."""
    records = pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()
    return [
        {name: None if v != v else v for name, v in record.items()}
        for record in records
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in schemas.ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, rounding numeric sort keys to ignore floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, int | float)
        ]
        numeric = [round(value, 7) for value in row if isinstance(value, int | float)]
        return [value is None for value in row], non_numeric, numeric

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result over `data_dir`."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@contextmanager
def spark_conf(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def max_codegen_method_size(df: DataFrame) -> int:
    """Return the largest method size in bytes among stages that would use whole-stage codegen."""
    spark = df.sparkSession
    with spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_execution = df.select("*")._jdf.queryExecution()
        explain_output = spark._jvm.PythonSQLUtils.explainString(
            query_execution, "codegen"
        )
    limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output))
    return max(size for size in sizes if size <= limit)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
