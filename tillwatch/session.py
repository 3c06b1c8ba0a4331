"""SparkSession setup and recommended configuration for the jobs."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Force AQE skew join handling, even if it adds a shuffle before the next aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregation state can exceed the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A scoring run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_BYTES = 8000

_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with :data:`RECOMMENDED_CONF`, overridden by ``conf``.

    Results do not depend on any of these settings, so an existing session works as well.
    """
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of generated methods so the JVM can JIT-compile them.

    Whole-stage codegen puts an entire projection into one method, which runs interpreted if it is
    too large. With this limit, such a stage is split into several methods instead. An explicitly
    configured limit is left unchanged, and the session configuration is restored on exit.
    """
    has_explicit_limit = spark.conf.get(METHOD_BYTES_SETTING, None) is not None
    if not has_explicit_limit:
        spark.conf.set(METHOD_BYTES_SETTING, JIT_METHOD_BYTES)
    try:
        yield
    finally:
        if not has_explicit_limit:
            spark.conf.unset(METHOD_BYTES_SETTING)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without installing it.

    This is a no-op if the package was submitted as a zip, since the workers already have it.
    """
    package_dir = Path(__file__).parent
    zip_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-modules.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if zip_path.exists() or not package_dir.is_dir():
            return
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(str(zip_path))
