"""The library's CSV dialect and a reader that rejects malformed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.csv_splits import SplitScan, raise_malformed_record

# Used for reads and writes: a header row, quotes escaped by doubling, and multiline quoted fields.
DIALECT = {"header": "true", "escape": '"', "multiLine": "true"}

_CORRUPT_RECORD_COLUMN = "_misshapen_record"
_PADDING = "padding"


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def read_csv(
    spark: SparkSession,
    location: str,
    table: str,
    options: Mapping[str, str],
    one_line_records: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files as string columns named by the header, splitting large files across tasks.

    A record with too many fields raises an error naming the table and file, regardless of which
    columns are selected. Unterminated quoted fields and mismatched headers do the same. Records
    with too few fields are padded with nulls.

    ``one_line_records`` skips the scan for quoted line breaks. Such a line break would then split a
    record in two, so records with too few fields are also rejected. Files that need parser options
    other than a separator, or whose header is not the first line, are read with one task per file.
    """
    if SplitScan.understands(options) and not one_line_records:
        scan = SplitScan(spark, location, table, options, split_bytes)
        if scan.is_regular:
            return scan.rows()
    return _read_with_parser(spark, location, table, options, one_line_records)


def _read_with_parser(
    spark: SparkSession,
    location: str,
    table: str,
    options: Mapping[str, str],
    one_line_records: bool,
) -> DataFrame:
    options = {**DIALECT, "enforceSchema": "false", **options}
    if one_line_records:
        options["multiLine"] = "false"
    raw_df = spark.read.options(**options).csv(location)
    if not raw_df.columns:
        return raw_df
    schema = StructType(list(raw_df.schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    reader = spark.read.schema(schema).options(**options)
    df = reader.csv(
        location, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

    fields = [F.col(quoted(name)) for name in raw_df.columns]
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    separator = options.get("sep", options.get("delimiter", ","))
    padded = F.concat(corrupt_record, F.lit((separator + _PADDING) * len(fields)))
    reparsed = F.from_csv(
        padded, ", ".join(f"f{i} string" for i in range(len(fields))), options
    )
    has_missing_fields = fields[-1].isNull() & (
        reparsed[f"f{len(fields) - 1}"] == _PADDING
    )
    is_valid = (
        corrupt_record.isNull()
        if one_line_records
        else corrupt_record.isNull() | has_missing_fields
    )

    # Reference every column to prevent pruning: Spark only checks the field count on a full parse.
    error_expr = raise_malformed_record(
        table,
        len(fields),
        F.col("_metadata.file_path"),
        F.coalesce(corrupt_record, *fields),
    )
    return df.filter(F.when(is_valid, True).otherwise(error_expr)).drop(
        _CORRUPT_RECORD_COLUMN
    )
