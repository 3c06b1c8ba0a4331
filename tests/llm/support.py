"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tillwatch.sources.workspace import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "group",
    "node",
    "position",
    "draw",
    "count",
    "salt",
    "a.b",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(random.Random(str(seed)), n_words))


def create_df_with_conflicting_columns(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    also: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame of up to three partitions with each conflicting column set to its name."""
    extra_columns = (F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *also))
    return (
        create_small_dataframe(spark, rows, schema)
        .select("*", *extra_columns)
        .coalesce(3)
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def assert_matches_reference_sql(
    result_df: DataFrame, sf_dir: str, table: str, sql: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        expected: pa.Table = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
