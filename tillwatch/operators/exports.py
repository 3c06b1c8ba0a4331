"""Parsing and auditing of till export files with schema drift, stored as one row per text line.

Each line is joined to its file's header and parsed independently. A file's lines are never
collected into one partition, so very large files are processed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_lookup, join_summary
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.functions.csv_fields import (
    parse_field,
    split_fields,
    unless_missing,
    unquoted,
)
from tillwatch.functions.reshape import with_columns_evaluated_once
from tillwatch.sources.schemas import FEATURE_INPUT_COLUMNS, TILL_COLUMNS
from tillwatch.sources.workspace import materialize

LINE_KEY = ["file_name", "line_no"]
ACCEPTED = "ok"

_REQUIRED_COLUMNS = ["transaction_id", *FEATURE_INPUT_COLUMNS]
_COLUMNS_BY_TYPE = {
    dtype: [name for name in TILL_COLUMNS if TILL_COLUMNS[name] == dtype]
    for dtype in TILL_COLUMNS.values()
}


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_data() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def parse_exports(export_lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if the status is ``ok``, typed columns.

    Rejected lines keep their ``line_text`` instead and report the first failed check: ``header`` if
    the file's header lacks a required column, ``shape`` for malformed quoting or a wrong field
    count, and ``value`` for a missing id or a field that cannot be parsed as its type.
    """
    layouts = _parse_header_layouts(export_lines)
    lines = join_lookup(
        export_lines.filter(_is_data()), layouts, "file_name", ["line_no"]
    )
    lines = with_columns_evaluated_once(
        lines, {"fields": split_fields(F.col("line_text"))}
    )
    for dtype, names in _COLUMNS_BY_TYPE.items():
        lines = _with_typed_columns(lines, dtype, names)
    is_valid = F.isnotnull("transaction_id") & F.least(
        *(f"{dtype}_readable" for dtype in _COLUMNS_BY_TYPE)
    )
    status = (
        F.when(F.isnull("width"), "header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "shape")
        .when(~is_valid, "value")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    return lines.withColumn("status", status).select(
        *LINE_KEY,
        "status",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in TILL_COLUMNS),
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
    )


def _with_typed_columns(
    lines: DataFrame, dtype: str, names: Sequence[str]
) -> DataFrame:
    """Add parsed columns of one data type, plus a flag that all are either valid or missing."""
    raw_columns = {name: f"{name}_text" for name in names}
    lines = lines.withColumns(
        {raw: F.get("fields", f"{n}_position") for n, raw in raw_columns.items()}
    )
    for clean in (unquoted, unless_missing):
        lines = lines.withColumns(
            {raw: clean(F.col(raw)) for raw in raw_columns.values()}
        )
    lines = with_columns_evaluated_once(
        lines, {n: parse_field(F.col(raw), dtype) for n, raw in raw_columns.items()}
    )
    is_valid = reduce(
        and_, (F.isnotnull(n) | F.isnull(raw) for n, raw in raw_columns.items())
    )
    return lines.withColumn(f"{dtype}_readable", is_valid)


def _parse_header_layouts(export_lines: DataFrame) -> DataFrame:
    """Return each header's ``width`` (null if invalid) and column positions (-1 if absent)."""
    headers = with_columns_evaluated_once(
        export_lines.filter(_is_header()),
        {"names": F.transform(split_fields(F.col("line_text")), unquoted)},
    )
    has_required_columns = (
        F.array_size(F.array_except(F.lit(_REQUIRED_COLUMNS), "names")) == 0
    )
    positions = {
        name: F.array_position("names", name).cast("int") - 1 for name in TILL_COLUMNS
    }
    return headers.select(
        "file_name",
        F.when(has_required_columns, F.array_size("names")).alias("width"),
        *(position.alias(f"{name}_position") for name, position in positions.items()),
    )


def get_latest_bookings(accepted: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by transaction id, keeping the last by file name and line number."""
    latest_first = [F.desc(name) for name in LINE_KEY]
    return top_n_per_group(accepted, ["transaction_id"], latest_first).select(
        *TILL_COLUMNS
    )


def audit_files(export_lines: DataFrame) -> DataFrame:
    """Report each file's schema drift, data line count and the file it duplicates, if any.

    Files are compared by a 192-bit fingerprint built by XORing per-line hashes, so a file's lines
    never need to be collected into one partition.
    """
    # Join the header separately so the scan over all lines stays a plain hash aggregate.
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line_text")) for salt in range(3)
    )
    files = materialize(
        export_lines.groupBy("file_name").agg(
            F.count_if(_is_data()).alias("data_lines"),
            F.array(*hashes).alias("fingerprint"),
        )
    )
    originals = files.groupBy("fingerprint").agg(F.min("file_name").alias("original"))
    headers = export_lines.filter(_is_header() & (F.col("line_text") != ""))

    actual_columns = F.coalesce(
        F.split("line_text", ","), F.array().cast("array<string>")
    )
    expected_columns = F.lit(list(TILL_COLUMNS))

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return join_summary(
        files.join(headers, "file_name", "left"), originals, "fingerprint"
    ).select(
        "file_name",
        F.array_size(actual_columns).alias("column_count"),
        format_difference(expected_columns, actual_columns).alias("missing_columns"),
        format_difference(actual_columns, expected_columns).alias("extra_columns"),
        "data_lines",
        F.nullif("original", "file_name").alias("duplicate_of"),
    )
