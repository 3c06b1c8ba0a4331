"""Named input tables for a job."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources import files, schemas
from tillwatch.sources.errors import InputError, OccupiedOutputError
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.readers import FEATURE_STORE, Source, read_table, require_rows
from tillwatch.sources.schemas import TableSpec
from tillwatch.sources.workspace import materialize

log = logging.getLogger(__name__)


class Inputs:
    """Input sources keyed by table name. Tables load lazily, so a job needs only those it uses."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source | str]):
        self.spark = spark
        self.sources = {name: Source.of(source) for name, source in sources.items()}
        self._opened: list[Source] = []

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Inputs:
        """Create inputs for tables stored as ``<folder>/<table name>.<format>``."""
        names = (spec.name for spec in schemas.ALL_TABLES)
        return cls(spark, {name: f"{folder}/{name}.{file_format}" for name in names})

    def source(self, spec: TableSpec) -> Source:
        """Return the configured source for a table."""
        if spec.name not in self.sources:
            raise InputError(f"{spec.name} is missing: no location was given")
        return self.sources[spec.name]

    def has(self, spec: TableSpec) -> bool:
        """Return whether an optional table is configured and exists."""
        return spec.name in self.sources and self.source(spec).exists(self.spark)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared column types."""
        self._opened.append(self.source(spec))
        return read_table(self.spark, self.source(spec), spec)

    def checked(self, spec: TableSpec) -> DataFrame:
        """Read a table that must be non-empty. Materialize CSV/JSON to parse once and fail fast."""
        df = self.read(spec)
        is_text_format = self.source(spec).file_format(self.spark) in ("csv", "json")
        return require_rows(materialize(df) if is_text_format else df, spec.name)

    def apart(self, output_path: str) -> str:
        """Return the output path after checking that it does not overlap any input read so far."""
        for source in self._opened:
            if not source.catalog_name and files.paths_overlap(
                self.spark, source.location, output_path
            ):
                raise OccupiedOutputError(
                    f"{output_path} overlaps with the input {source.location}"
                )
        return output_path

    def fingerprint(self, specs: Sequence[TableSpec], settings: object) -> str:
        """Hash the settings and table metadata without reading data. Missing tables are skipped.

        The hash covers the read options and each file's path, size and modification time.
        """
        sources = [self.source(spec) for spec in specs if self.has(spec)]
        paths = []
        for source in sources:
            table_name = source.catalog_name
            source_paths = (
                self.spark.table(table_name).inputFiles()
                if table_name
                else [source.location]
            )
            if not source_paths:
                # Changes cannot be detected without a file listing, so return a unique fingerprint.
                return uuid.uuid4().hex
            paths += source_paths
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        metadata_hash = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return hashlib.sha256(
            repr((settings, sources, metadata_hash)).encode()
        ).hexdigest()[:32]

    @cached_property
    def sale_lines(self) -> DataFrame:
        """Sale lines as ingested, with one row for each time a line was delivered."""
        lines_df = self.read(schemas.SALE_LINES)
        if "transaction_timestamp" not in lines_df.columns:
            log.warning(
                "The sale lines have no transaction_timestamp, only %s",
                lines_df.columns,
            )
        return lines_df

    @cached_property
    def sale_items(self) -> DataFrame:
        """One row per sale line, with its item and, for refunds, the original sale reference."""
        return self.read(schemas.SALE_ITEMS)

    @cached_property
    def export_lines(self) -> DataFrame:
        """One row per text line of the POS export files."""
        return self.read(schemas.EXPORT_LINES)

    @cached_property
    def employees(self) -> DataFrame:
        """One row per employee, with the home store."""
        return self.read(schemas.EMPLOYEES)

    @cached_property
    def stores(self) -> DataFrame:
        """One row per open store."""
        return self.read(schemas.STORES)

    @cached_property
    def archive(self) -> DataFrame:
        """Stored features used for scoring, with one row per employee and month."""
        return self.read(schemas.ARCHIVE)

    @cached_property
    def feature_store(self) -> FeatureStore | None:
        """The feature store backing the archive, or None if the archive uses another format."""
        source = self.source(schemas.ARCHIVE)
        is_feature_store = source.file_format(self.spark) == FEATURE_STORE
        return FeatureStore(self.spark, source.location) if is_feature_store else None

    @cached_property
    def terminal_feed(self) -> DataFrame:
        """Monthly rates per terminal."""
        return self.read(schemas.TERMINAL_FEED)

    @cached_property
    def labels(self) -> DataFrame:
        """Ground-truth labels from investigation outcomes."""
        return self.read(schemas.LABELS)

    @cached_property
    def fraud_periods(self) -> DataFrame:
        """The months covered by investigations."""
        return self.read(schemas.FRAUD_PERIODS)

    @cached_property
    def profiles(self) -> DataFrame:
        """Named sets of weights, risk band thresholds and targets."""
        return self.read(schemas.PROFILES)
