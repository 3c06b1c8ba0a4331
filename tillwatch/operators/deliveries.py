"""Deduplication and upserts for redelivered and corrected sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.functions.signals import is_exception
from tillwatch.operators.features import aggregate_employee_months
from tillwatch.settings import EMPLOYEE_MONTH
from tillwatch.sources.workspace import materialize


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently received record for each sale line."""
    return top_n_per_group(lines, ["transaction_id"], [F.desc("received_at")])


def drop_superseded(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate a small set of candidates and drop those with a newer record in ``lines``.

    Looks up arrival times only for the candidate ids, which avoids sorting the full table.
    """
    candidates = materialize(get_latest_lines(candidates))
    prefiltered = KeyBloomFilter.sized_for(candidates.select("transaction_id")).passing(
        lines
    )
    latest = prefiltered.groupBy("transaction_id").agg(
        F.max("received_at").alias("last_received_at")
    )
    return (
        candidates.join(latest, "transaction_id")
        .filter(F.col("received_at") >= F.col("last_received_at"))
        .drop("received_at", "last_received_at")
    )


def _find_duplicate_ids(lines: DataFrame) -> DataFrame:
    id_counts = lines.groupBy("transaction_id").count()
    return materialize(id_counts.filter("count > 1").select("transaction_id"))


def _build_duplicate_filter(lines: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter of the few duplicated transaction ids, reading only the id column."""
    return KeyBloomFilter.sized_for(_find_duplicate_ids(lines))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate like :func:`get_latest_lines`, optimised for a full table with few duplicates.

    Only the ids and the possible duplicates are shuffled. The table is scanned three times.
    """
    duplicate_filter = _build_duplicate_filter(lines)
    return duplicate_filter.failing(lines).unionByName(
        get_latest_lines(duplicate_filter.passing(lines))
    )


def upsert_bookings(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Upsert ``bookings`` into the latest sale lines, returning the columns of ``bookings``.

    A Bloom filter avoids shuffling lines that are neither booked nor duplicated.
    """
    bookings = materialize(bookings)
    conflict_filter = KeyBloomFilter.sized_for(
        _find_duplicate_ids(lines).union(bookings.select("transaction_id"))
    )
    unbooked = get_latest_lines(conflict_filter.passing(lines)).join(
        bookings, "transaction_id", "left_anti"
    )
    unchanged = conflict_filter.failing(lines).unionByName(unbooked)
    return bookings.unionByName(unchanged, allowMissingColumns=True).select(
        bookings.columns
    )


def redelivery_impact(lines: DataFrame) -> DataFrame:
    """Return raw and deduplicated counts for the employee-months where they differ."""
    aggregates = {
        "lines": F.count("*"),
        "refunds": F.count_if(is_exception("refund")),
        "voids": F.count_if(is_exception("void")),
    }

    def aggregate_counts(prefix: str, rows: DataFrame) -> DataFrame:
        counts = (agg.alias(f"{prefix}_{name}") for name, agg in aggregates.items())
        return aggregate_employee_months(rows, *counts)

    newest_first = Window.partitionBy("transaction_id").orderBy(F.desc("received_at"))
    ranked = (
        _build_duplicate_filter(lines)
        .passing(lines)
        .withColumn("age", F.row_number().over(newest_first))
    )
    count_columns = []
    for name in aggregates:
        raw = F.col(f"raw_{name}")
        count_columns += [
            raw,
            (raw - F.col(f"replaced_{name}")).alias(f"current_{name}"),
        ]
    return (
        aggregate_counts("raw", lines)
        .join(
            aggregate_counts("replaced", ranked.filter("age > 1")), list(EMPLOYEE_MONTH)
        )
        .select(*EMPLOYEE_MONTH, *count_columns)
    )
