"""Base class and shared helpers for streaming jobs.

Sale lines can arrive weeks late and must still be counted, so no job drops late data. Recent
aggregates are kept in Spark's state store. State that grows with the input is kept in stored
tables, from which each batch reads only the rows it needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.settings import Settings
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.schemas import SALE_LINES, TableSpec
from tillwatch.sources.stored_table import StoredTable, Transform
from tillwatch.streaming.sources import read_stream


@dataclass
class StreamJob(ABC):
    """Base class for resumable streaming jobs that store tables and checkpoints in one folder.

    A job reads new Parquet files from the location of its ``streamed`` input. Commits are
    versioned by batch ID, so writes are idempotent when Spark replays a batch after a restart.
    """

    inputs: Inputs
    folder: str
    settings: Settings = Settings()
    files_per_batch: int | None = None

    streamed: ClassVar[TableSpec] = SALE_LINES

    def __post_init__(self) -> None:
        self._tables: list[StoredTable] = []
        self.prepare()

    @abstractmethod
    def prepare(self) -> None:
        """Open the job's tables and load any static inputs."""

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with an optional trigger, such as ``processingTime="1 minute"``."""
        for table in self._tables:
            table.forget()
        location = self.inputs.source(self.streamed).location
        stream = read_stream(
            self.inputs.spark, location, self.streamed, self.files_per_batch
        )
        queries = []
        for name, writer in self.writers(stream).items():
            writer = writer.option(
                "checkpointLocation", f"{self.folder}/progress/{name}"
            )
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
        return queries

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def compact(self) -> list[str]:
        """Between runs: fold all of each table's commits. Returns the folders no longer read."""
        return [folder for table in self._tables for folder in table.compact()]

    def _table(
        self,
        name: str,
        keys: Sequence[str] = (),
        merge: Transform | None = None,
        ordered_by: str | None = None,
    ) -> StoredTable:
        folder = f"{self.folder}/{name}"
        self._tables.append(
            StoredTable(self.inputs.spark, folder, keys, merge, ordered_by)
        )
        return self._tables[-1]


def make_batch_writer(
    table: StoredTable, transform: Transform = lambda df: df
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that transforms each batch and commits it to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Already committed, but Spark only saves its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(transform(batch_df), batch_id)

    return write_batch


def lookup_history(history: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Return history rows matching ``keys_df``, which must include the ``ordered_by`` period column.

    The scan skips all other periods, and a Bloom filter on the keys drops most non-matching rows
    before the shuffle, so shuffle size scales with the batch rather than the history.
    """
    if history.latest_version() == 0:
        return history.read_commit(0)
    periods = [
        period for (period,) in keys_df.select(history.ordered_by).distinct().collect()
    ]

    def filter_by_keys(df: DataFrame) -> DataFrame:
        candidates = KeyBloomFilter(keys_df).passing(
            df.filter(F.col(history.ordered_by).isin(periods))
        )
        return candidates.join(keys_df.distinct(), keys_df.columns, "left_semi")

    return history.read_part(filter_by_keys)
