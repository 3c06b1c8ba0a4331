"""Read input tables from files or the catalog and cast their columns to the declared types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources import files
from tillwatch.sources.csv_files import quoted, read_csv
from tillwatch.sources.errors import InputError
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.schemas import ID_COLUMNS, TableSpec

FILE_FORMATS = ("parquet", "csv", "orc", "json")
CATALOG_PREFIX = "table:"
FEATURE_STORE = "feature_store"

# Common null representations in CSV files exported by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Exceptions that an invalid input can raise, either when it is opened or during a scan.
READ_ERRORS = (InputError, Py4JJavaError, PySparkException)


def summarize_error(error: Exception) -> str:
    """Return the first line of the message of an exception in :data:`READ_ERRORS`."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


@dataclass(frozen=True)
class Source:
    """The location and read options of an input table.

    ``location`` is a file, a directory, a glob pattern, a feature store or ``table:<name>``.
    If ``format`` is unset, it is inferred from file names. ``options`` are passed to Spark's
    reader. Timestamps are parsed as ISO 8601 unless ``timestamp_format`` is set, and CSV IDs are
    parsed as integers unless ``text_ids`` is set.

    CSV files are read in splits of ``split_bytes``, sized by default to use all cores. Multiline
    fields are supported; if there are none, set ``one_line_records`` to avoid an extra scan.
    """

    location: str
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    timestamp_format: str | None = None
    text_ids: bool = False
    one_line_records: bool = False
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    split_bytes: int | None = None

    @classmethod
    def of(cls, source: Source | str) -> Source:
        """Return a ``Source`` unchanged, or wrap a location in one with default options."""
        return source if isinstance(source, Source) else cls(str(source))

    @property
    def catalog_name(self) -> str | None:
        """The catalog table name, or None for a file source."""
        in_catalog = self.location.startswith(CATALOG_PREFIX)
        return self.location.removeprefix(CATALOG_PREFIX) if in_catalog else None

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the catalog table or path exists."""
        if self.catalog_name:
            return spark.catalog.tableExists(self.catalog_name)
        return files.exists(spark, self.location)

    def file_format(self, spark: SparkSession) -> str | None:
        """Return the explicit format, or infer it from the location and then its data files."""
        if self.catalog_name:
            return None
        known_format = self.format or _infer_format(self.location)
        if known_format:
            return known_format
        if FeatureStore.lies_at(spark, self.location):
            return FEATURE_STORE
        inferred_formats = map(
            _infer_format, files.list_data_files(spark, self.location)
        )
        return next(filter(None, inferred_formats), "parquet")

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table without casting. CSV columns are strings named by the header."""
        if self.catalog_name:
            return spark.table(self.catalog_name)
        file_format = self.file_format(spark)
        if file_format == "csv":
            split_options = self.one_line_records, self.split_bytes
            return read_csv(spark, self.location, table, self.options, *split_options)
        if file_format == FEATURE_STORE:
            return FeatureStore(spark, self.location).read()
        return (
            spark.read.format(file_format).options(**self.options).load(self.location)
        )


def _infer_format(path: str) -> str | None:
    suffixes = path.rstrip("/").rsplit("/", 1)[-1].lower().split(".")[1:]
    return next(
        (suffix for suffix in reversed(suffixes) if suffix in FILE_FORMATS), None
    )


def read_table(spark: SparkSession, source: Source | str, spec: TableSpec) -> DataFrame:
    """Read a table and apply :func:`conform_to_schema`. Raise ``InputError`` if it is missing."""
    source = Source.of(source)
    if not source.exists(spark):
        raise InputError(f"{spec.name} is missing: nothing at {source.location}")
    df = source.load(spark, spec.name)
    if source.file_format(spark) != "csv":
        return conform_to_schema(df, spec, source.timestamp_format)
    columns = {name: F.col(quoted(name)) for name in df.columns}
    null_tokens = source.missing_tokens
    df = df.select(
        *(F.when(~col.isin(*null_tokens), col).alias(n) for n, col in columns.items())
    )
    return conform_to_schema(df, spec, source.timestamp_format, source.text_ids)


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    timestamp_format: str | None = None,
    text_ids: bool = True,
) -> DataFrame:
    """Cast known columns to their declared types and replace NaN with null.

    Other columns pass through. An unparseable string fails the job with an error that names the
    table, column and value.
    """
    require_columns(df, spec.name, spec.required)
    casts = {}
    for name, source_type in df.dtypes:
        target_type = spec.types.get(name)
        if target_type is None or (
            source_type == "string" and text_ids and name in ID_COLUMNS
        ):
            continue
        if source_type in ("double", "float"):
            casts[name] = F.expr(f"CAST(nanvl({name}, NULL) AS {target_type})")
        elif source_type == "string" and target_type != "string":
            casts[name] = _parse_text_column(
                spec.name, name, target_type, timestamp_format
            )
        elif source_type != target_type:
            casts[name] = F.col(name).cast(target_type)
    return df.withColumns(casts) if casts else df


def _parse_text_column(
    table: str, name: str, data_type: str, timestamp_format: str | None
) -> Column:
    text = F.trim(name)
    if data_type in ("int", "bigint"):
        # Some tools export integers as 1.0 in columns with nulls, and flags as True and False.
        flag_digit = F.when(F.lower(text) == "true", "1").when(
            F.lower(text) == "false", "0"
        )
        digits = F.when(text.contains("."), F.regexp_replace(text, r"\.0*\z", ""))
        value = digits.when(text >= "A", flag_digit).otherwise(text).try_cast(data_type)
    elif data_type == "timestamp_ntz" and timestamp_format:
        value = F.to_timestamp_ntz(text, F.lit(timestamp_format))
    else:
        value = text.try_cast(data_type)
    error_message = F.concat(
        F.lit(f"{table}.{name} is not a valid {data_type}: "), text
    )
    value = F.when(
        ~text.isin("", "NaT"), F.coalesce(value, F.raise_error(error_message))
    )
    return F.nanvl(value, F.lit(None)) if data_type == "double" else value


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if any of the columns is missing."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def require_rows(df: DataFrame, table: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if it is empty."""
    if df.isEmpty():
        raise InputError(f"{table} is empty")
    return df
