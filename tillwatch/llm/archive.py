"""A content-addressed archive of WARC records.

Each distinct payload is stored once under its SHA-256 digest. The exact record headers are stored
separately, each with the digest of its payload, and a join reconstructs the original records.

Payloads are bucketed by digest, so they are shuffled only once, on ingestion. Both reconstruction
and later appends shuffle only the other side of the join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources import files
from tillwatch.sources.workspace import materialize

_HEADER_SCHEMA = "header binary, digest binary"

# A digest is salted once its record count exceeds both this threshold and the mean bucket size.
_MIN_SALTED_RECORDS = 200


class Archive:
    """An archive in a folder on any Spark-supported file system. Supports one writer at a time.

    For a new archive, ``buckets`` defaults to the session's shuffle partition count; aim for a few
    hundred MB per bucket. An existing archive keeps its original bucket count.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        existing_paths = files.matching(spark, f"{folder}/payloads-*")
        if existing_paths:
            buckets = int(existing_paths[0].rpartition("-")[2])
        self.buckets = buckets or _get_shuffle_partitions(spark)
        self._payload_folder = f"{folder}/payloads-{self.buckets}"
        self._header_folder = f"{folder}/headers"

    def add(self, records_df: DataFrame, batch: str | None = None) -> None:
        """Append records with ``header`` and ``payload`` columns, deduplicating the payloads.

        A second, independent hash detects digest collisions. Payloads are written first, so an
        interrupted job leaves no orphaned headers. Nulls in either column are stored as empty
        values, duplicate records are preserved, other columns are ignored, and empty input is a
        no-op.

        A ``batch`` whose name is already stored is skipped, which makes retries idempotent.
        """
        header, payload = (
            F.coalesce(c, F.lit(b"")).alias(c) for c in ("header", "payload")
        )
        filled_df = records_df.select(header, payload)
        self.add_apart(filled_df.withColumn("digest", _digest()), filled_df, batch)

    def add_apart(
        self, headers_df: DataFrame, payloads_df: DataFrame, batch: str | None = None
    ) -> None:
        """Like :meth:`add`, with separate DataFrames for ``header``/``digest`` and ``payload``.

        This lets callers build headers with joins without shuffling any payloads.
        """
        batch_path = f"{self._header_folder}/batch-{quote(batch or files.unique_name(), safe='')}"
        if files.exists(self.spark, batch_path):
            return
        self._add_payloads(payloads_df)
        with files.scratch_folder(self.spark, self._header_folder) as staging_path:
            headers_df.select("header", "digest").write.parquet(
                staging_path, compression="zstd"
            )
            files.rename(self.spark, staging_path, batch_path)

    def _add_payloads(self, payloads_df: DataFrame) -> None:
        hashed_df = payloads_df.select(
            "payload", _digest().alias("digest"), F.xxhash64("payload").alias("witness")
        )
        deduplicated_df = hashed_df.groupBy("digest").agg(
            F.first("payload").alias("payload"),
            F.min("witness").alias("witness"),
            F.max("witness").alias("other_witness"),
        )
        stored_df = self.payloads().select(
            "digest", F.col("witness").alias("stored_witness")
        )
        checksum_columns = ("witness", "other_witness", "stored_witness")
        is_new = F.when(
            F.least(*checksum_columns) == F.greatest(*checksum_columns),
            F.col("stored_witness").isNull(),
        ).otherwise(_raise_digest_error("different payloads have the digest"))
        if self.buckets != _get_shuffle_partitions(self.spark):
            deduplicated_df = deduplicated_df.repartition(self.buckets, "digest")
        new_df = deduplicated_df.join(stored_df, "digest", "left").filter(is_new)
        with self._payload_table() as table:
            new_df.select("digest", "witness", "payload").write.insertInto(table)

    def headers(self) -> DataFrame:
        """Return the ``header`` of every record, with the ``digest`` of its payload."""
        reader = self.spark.read.schema(_HEADER_SCHEMA)
        return reader.parquet(self._header_folder, recursiveFileLookup=True)

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``digest`` and checksum (``witness``)."""
        with self._payload_table() as table:
            return self.spark.table(table)

    def records(self) -> DataFrame:
        """Every record that was added, byte for byte. A lost or altered payload fails the job."""
        headers_df = self.headers()
        payloads_df = self.payloads().drop("witness")
        skew_threshold = max(
            _MIN_SALTED_RECORDS, headers_df.count() // self.buckets + 1
        )
        # There are always fewer skewed digests than buckets, so they are safe to broadcast.
        skewed_keys_df = F.broadcast(
            materialize(
                headers_df.groupBy("digest")
                .agg(F.ceil(F.count("*") / skew_threshold).alias("salts"))
                .filter("salts > 1")
            )
        )
        joined_df = headers_df.join(skewed_keys_df, "digest", "anti").join(
            payloads_df, "digest", "left"
        )
        if not skewed_keys_df.isEmpty():
            salt = F.pmod(F.xxhash64("header"), F.col("salts"))
            all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
            salted_headers_df = headers_df.join(skewed_keys_df, "digest").withColumn(
                "salt", salt
            )
            salted_payloads_df = payloads_df.join(skewed_keys_df, "digest").withColumn(
                "salt", all_salts
            )
            salted_join_df = salted_headers_df.join(
                salted_payloads_df, ["digest", "salt"], "left"
            )
            joined_df = joined_df.unionByName(salted_join_df.select(joined_df.columns))
        verified_payload = F.when(
            _digest() == F.col("digest"), F.col("payload")
        ).otherwise(_raise_digest_error("the archive has lost or altered the payload"))
        return joined_df.select("header", verified_payload.alias("payload"))

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payload files as a table, since bucketing requires the catalog.

        The table is external, so dropping it does not delete the files.
        """
        table_name = f"archive_payloads_{uuid.uuid4().hex}"
        location = files.qualify_path(self.spark, self._payload_folder)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, witness long, payload binary) USING parquet"
            f" OPTIONS (compression 'zstd') CLUSTERED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _raise_digest_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} "), F.lower(F.hex("digest"))))
