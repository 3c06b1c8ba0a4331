"""Write individual outputs as directories of part files.

Each writer replaces the previous output and returns a DataFrame that reads the new files, so
downstream steps avoid recomputation and see the same data as any other reader. New files are staged
in a hidden directory first, so a failed job leaves the previous output in place. To publish several
outputs atomically, see :mod:`tillwatch.sources.releases`.

Writers never delete previous output. The target directory must be new, empty or marked as this
library's output. Existing files are moved to its ``_superseded`` subdirectory, which readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources import files
from tillwatch.sources.csv_files import DIALECT
from tillwatch.sources.errors import OccupiedOutputError

MARKER = "_tillwatch_output"
SUPERSEDED = "_superseded"

# Spark reads both quoted and unquoted empty fields as null unless nullValue is overridden.
# Setting it to a Unicode noncharacter means only unquoted empty fields are read as null.
_NULL_SENTINEL = "\ufffe"

_WRITE_OPTIONS = {
    "csv": {
        **DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {**DIALECT, "nullValue": _NULL_SENTINEL, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write CSV with a header in each part file, nulls as empty fields and strings unmodified."""
    return _replace(rows, folder, "csv")


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines, including null fields."""
    return _replace(rows, folder, "json")


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write Parquet, for tables consumed by downstream jobs."""
    return _replace(rows, folder, "parquet")


def save(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write rows as CSV, JSON or Parquet to a directory that does not exist yet."""
    rows.write.save(folder, file_format, **_WRITE_OPTIONS[file_format])


def load(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read back exactly the rows written by :func:`save`."""
    return spark.read.load(folder, file_format, schema, **_READ_OPTIONS[file_format])


def _replace(rows: DataFrame, folder: str, file_format: str) -> DataFrame:
    spark = rows.sparkSession
    earlier = files.list_names(spark, folder)
    is_new = not files.exists(spark, folder)
    if earlier and MARKER not in earlier:
        raise OccupiedOutputError(
            f"{folder} holds files that are not the output of an earlier run"
        )
    if not is_new:
        files.create_empty_file(spark, f"{folder}/{MARKER}")
    with files.scratch_folder(
        spark, files.parent(spark, folder) if is_new else folder
    ) as staged:
        save(rows, staged, file_format)
        if is_new:
            files.create_empty_file(spark, f"{staged}/{MARKER}")
            files.rename(spark, staged, folder)
        else:
            _promote_staged_output(
                spark, folder, earlier - {MARKER, SUPERSEDED}, staged
            )
    return load(spark, folder, file_format, rows.schema)


def _promote_staged_output(
    spark: SparkSession, folder: str, earlier: set[str], staged: str
) -> None:
    """Archive the previous output and move the staged files into place.

    The old ``_SUCCESS`` marker moves first and the new one last, so partial output never looks
    complete.
    """
    archive_folder = f"{folder}/{SUPERSEDED}/{files.unique_name()}"
    for name in sorted(earlier):
        files.rename(spark, f"{folder}/{name}", f"{archive_folder}/{name}")
    for name in sorted(files.list_names(spark, staged), reverse=True):
        files.rename(spark, f"{staged}/{name}", f"{folder}/{name}")
