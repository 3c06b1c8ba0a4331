"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the intermediate tables written by the active run_materialized_steps call, if any.
_CHAIN_TABLES: ContextVar[list[str]] = ContextVar("chain_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _temporary_folder()


@functools.cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder, compression="zstd")
    _CHAIN_TABLES.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_materialized_steps(
    df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named steps in order, materializing each result with :func:`written`.

    Once a step's result is written, all earlier intermediate tables from this call are deleted.
    """
    table_paths: list[str] = []
    token = _CHAIN_TABLES.set(table_paths)
    try:
        for step_name, step in steps:
            df = written(step(df), step_name)
            while len(table_paths) > 1:
                files.discard(df.sparkSession, table_paths.pop(0))
    finally:
        _CHAIN_TABLES.reset(token)
    return df


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, using Arrow to avoid a Python worker."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
