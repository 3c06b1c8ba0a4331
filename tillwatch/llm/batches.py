"""Helpers for Python tasks that process Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillwatch.session import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and reduce the Arrow batch size.

    Spark's 64 MB default suits narrow rows. Text columns fill it, and each task then holds several
    such buffers off-heap, in both the JVM and Python. The setting stays on the session because
    Spark only reads it at execution time. An explicitly configured size is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`prepare_workers` for actions run within the block, then restore the config."""
    was_configured = spark.conf.get(BATCH_BYTES_SETTING, None) is not None
    prepare_workers(spark)
    try:
        yield
    finally:
        if not was_configured:
            spark.conf.unset(BATCH_BYTES_SETTING)


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about ``slice_bytes``.

    Nulls become empty strings. A text is never split across slices.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield texts.slice(start, count).fill_null("")
    # Workers are reused across tasks, and Arrow would otherwise retain the slices' memory.
    pa.default_memory_pool().release_unused()
