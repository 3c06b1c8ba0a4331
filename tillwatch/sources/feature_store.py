"""Feature store for monthly employee features, with a layout tuned for downstream jobs.

The table is partitioned by month, so months can be added or overwritten independently. It is
bucketed by employee, so per-employee aggregations, windows and joins avoid a shuffle. A quantile
sketch of every peer metric is stored for each month.

Each write goes to a new batch folder and is committed by writing its layout file. A month is read
from the latest batch that contains it. The store is append-only and assumes a single writer.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.distributed.quantiles import mergeable_sketch
from tillwatch.settings import EMPLOYEE_MONTH, PEER_METRICS
from tillwatch.sources import files
from tillwatch.sources.csv_files import quoted
from tillwatch.sources.errors import InputError, OccupiedOutputError

MARKER = "_tillwatch_feature_store"

MIN_BUCKETS = 4
_EMPLOYEES_PER_BUCKET = 250_000

_EMPLOYEE, _MONTH = EMPLOYEE_MONTH
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class _Layout:
    """Table snapshot as of one batch. ``months`` holds partition paths relative to the store."""

    batch: str
    buckets: int
    schema: dict
    months: dict[str, str]


class FeatureStore:
    """File-based feature table with one row per employee and month.

    The first write fixes the schema and the number of ``buckets``. Each month has one file per
    bucket, and bucketed jobs run one task per bucket; see :func:`estimate_bucket_count`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = MIN_BUCKETS
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._buckets = buckets

    @staticmethod
    def lies_at(spark: SparkSession, location: str) -> bool:
        """Return whether the location is the root folder of a feature store."""
        return files.is_file(spark, f"{location}/{MARKER}")

    def is_started(self) -> bool:
        """Return whether at least one batch has been committed."""
        return self._layout() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._table(self._required_layout())

    def sketches(self) -> DataFrame:
        """Return one row per month, with a quantile sketch column named after each peer metric."""
        layout = self._required_layout()
        months_by_batch: dict[str, list[str]] = {layout.batch: []}
        for month, partition_path in layout.months.items():
            months_by_batch.setdefault(partition_path.partition("/")[0], []).append(
                month
            )
        metrics = _available_metrics(StructType.fromJson(layout.schema).names)
        ddl = ", ".join([f"{_MONTH} string", *(f"{name} binary" for name in metrics)])
        reader = self.spark.read.schema(ddl)
        sketch_dfs = (
            reader.parquet(f"{self.folder}/{batch_id}/sketches").filter(
                F.col(_MONTH).isin(months)
            )
            for batch_id, months in months_by_batch.items()
        )
        return reduce(DataFrame.union, sketch_dfs)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows, keyed by employee and month.

        Only the affected month partitions are read and rewritten. ``df`` is evaluated repeatedly.
        """
        if self.is_started():
            existing_df = self.read()
            join_keys = list(EMPLOYEE_MONTH)
            months = [month for (month,) in df.select(_MONTH).distinct().collect()]
            unchanged_df = existing_df.filter(F.col(_MONTH).isin(months)).join(
                df, join_keys, "left_anti"
            )
            df = df.to(existing_df.schema).unionByName(unchanged_df)
        self.replace_months(df)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``. Every row must have a month."""
        if not self.lies_at(self.spark, self.folder):
            if files.list_names(self.spark, self.folder):
                raise OccupiedOutputError(
                    f"{self.folder} holds files that are no feature store"
                )
            files.create_empty_file(self.spark, f"{self.folder}/{MARKER}")
        empty_layout = _Layout(
            "0", self._buckets, df.schema.toNullable().jsonValue(), {}
        )
        prev_layout = self._layout() or empty_layout
        batch_id = (
            f"{int(prev_layout.batch.partition('-')[0]) + 1:06}-{files.unique_name()}"
        )
        self._write_buckets(
            df.to(StructType.fromJson(prev_layout.schema)),
            batch_id,
            prev_layout.buckets,
        )

        names = files.list_names(self.spark, f"{self.folder}/{batch_id}/rows")
        new_partitions = {
            unquote(name.removeprefix(f"{_MONTH}=")): f"{batch_id}/rows/{name}"
            for name in names
            if name.startswith(f"{_MONTH}=")
        }
        layout = _Layout(
            batch_id,
            prev_layout.buckets,
            prev_layout.schema,
            prev_layout.months | new_partitions,
        )
        written_df = self._table(layout).filter(
            F.col(_MONTH).isin(list(new_partitions))
        )
        sketches = (
            mergeable_sketch(name).alias(name)
            for name in _available_metrics(written_df.columns)
        )
        summary_df = written_df.groupBy(_MONTH).agg(
            F.count("*").alias("row_count"), *sketches
        )
        summary_df.write.parquet(f"{self.folder}/{batch_id}/sketches")
        files.create_text_file(
            self.spark,
            f"{self.folder}/{batch_id}/{_LAYOUT_FILE}",
            json.dumps(vars(layout)),
        )

    def _write_buckets(self, df: DataFrame, batch_id: str, buckets: int) -> None:
        """Write one file per month and bucket. Spark requires a catalog table for bucketing."""
        missing_month_error = F.raise_error(
            F.lit(f"a row for the feature store has no {_MONTH}")
        )
        month = F.when(F.col(_MONTH) != "", F.col(_MONTH)).otherwise(
            missing_month_error
        )
        table_name = f"{self._table_name(batch_id)}_rows"
        writer = df.withColumn(_MONTH, month).repartition(buckets, _EMPLOYEE).write
        writer = (
            writer.partitionBy(_MONTH).bucketBy(buckets, _EMPLOYEE).sortBy(_EMPLOYEE)
        )
        writer.saveAsTable(table_name, "parquet", path=f"{self.folder}/{batch_id}/rows")
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {table_name}")

    def _table(self, layout: _Layout) -> DataFrame:
        """Register and read the layout as an external table so that Spark can use its bucketing."""
        table_name = self._table_name(layout.batch)
        schema = StructType.fromJson(layout.schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({_MONTH}) CLUSTERED BY ({_EMPLOYEE}) INTO {layout.buckets} BUCKETS"
            f" LOCATION {_to_sql_literal(f'{self.folder}/{layout.batch}/rows')}"
        )
        partitions = [
            f"PARTITION ({_MONTH} = {_to_sql_literal(month)}) LOCATION {_to_sql_literal(f'{self.folder}/{path}')}"
            for month, path in layout.months.items()
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        return self.spark.table(table_name).select(*map(quoted, schema.names))

    def _table_name(self, batch_id: str) -> str:
        digest = hashlib.sha256(f"{self.folder}/{batch_id}".encode()).hexdigest()
        return f"feature_store_{digest[:16]}"

    def _layout(self) -> _Layout | None:
        layout_paths = files.matching(self.spark, f"{self.folder}/*/{_LAYOUT_FILE}")
        return (
            _Layout(**json.loads(files.read_text(self.spark, layout_paths[-1])))
            if layout_paths
            else None
        )

    def _required_layout(self) -> _Layout:
        if layout := self._layout():
            return layout
        raise InputError(f"the feature store at {self.folder} has no complete batch")


def estimate_bucket_count(num_employees: int) -> int:
    """Estimate the number of buckets needed to keep each file at a few tens of MB."""
    return max(MIN_BUCKETS, num_employees // _EMPLOYEES_PER_BUCKET)


def _available_metrics(columns: list[str]) -> list[str]:
    return [name for name in PEER_METRICS if name in columns]


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
