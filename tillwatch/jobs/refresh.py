"""Incrementally refresh monthly counts and their rolling sums, one delivery batch at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.functions.calendar import month_label, month_start
from tillwatch.functions.numeric import strict_sum
from tillwatch.operators import features
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS, FeatureRules
from tillwatch.sources.readers import InputError
from tillwatch.sources.schemas import SALE_LINES
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize, create_small_dataframe

REFRESHED_MEASURES = (
    "transaction_count",
    "refund_count",
    "void_count",
    "override_count",
    "total_final_price",
)

# Every column the stored sums depend on, so an in-place correction changes the batch digest.
_DIGEST_COLUMNS = (
    "employee_id",
    "received_at",
    "transaction_timestamp",
    "final_price",
    *(f"{name}_flag" for name in EXCEPTIONS),
)

_PROGRESS_SCHEMA = "batch date, line_count bigint, digest bigint"


def refresh_features(
    lines: DataFrame, folder: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Incrementally update the stored table from the sale lines and return it.

    Lines are batched by calendar month of ``received_at`` and applied oldest first. Each completed
    batch's row count and digest are checkpointed, and the batch is reprocessed when they change, so
    lines may become visible in any order. Each stored row tracks per-batch contributions to its
    sums, and a batch overwrites its own, which prevents double counting even after an interruption.

    Processed months may be omitted from ``lines``, but a month must not lose lines. A month whose
    lines were modified in place is also rejected; corrections must arrive as new deliveries.
    """
    spark = lines.sparkSession
    table = StoredTable(spark, folder, EMPLOYEE_MONTH)
    progress = StoredTable(spark, f"{folder}/progress", ["batch"])
    lines = lines.filter(F.isnotnull("employee_id")).withColumn(
        "batch", month_start("received_at")
    )
    batches = _find_changed_batches(lines, progress)
    start_date = batches[0].batch if batches else date.max
    sums = materialize(
        features.aggregate_by_month(
            lines.filter(
                F.col("received_at") >= F.lit(start_date).cast("timestamp_ntz")
            ),
            ["employee_id", "batch"],
            *features.measure_aggregates(rules, REFRESHED_MEASURES),
        )
    )
    for batch in batches:
        table.commit(_recompute_affected_rows(table, sums, batch.batch, rules))
        progress.commit(create_small_dataframe(spark, [batch], _PROGRESS_SCHEMA))
    is_uninitialized = table.latest_version() is None
    return (
        _recompute_affected_rows(table, sums, start_date, rules)
        if is_uninitialized
        else table.read()
    ).drop("shares")


def _find_changed_batches(lines: DataFrame, progress: StoredTable) -> list[Row]:
    """Return the row count and digest of each batch that is new or differs from its checkpoint."""
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    row_hash = F.xxhash64(
        *(column for name in _DIGEST_COLUMNS for column in (name, F.isnull(name)))
    )
    row_hash = row_hash.cast("decimal(38, 0)")
    digest = (F.sum(row_hash) % 2**62).cast("long").alias("digest")
    batch_stats = (
        lines.groupBy("batch").agg(F.count("*").alias("line_count"), digest).collect()
    )
    checkpoints = (
        progress.read_part(lambda df: df).collect() if progress.has_version(0) else []
    )
    applied = {row.batch: row for row in checkpoints}
    changed = [row for row in batch_stats if row != applied.get(row.batch)]
    for row in changed:
        if row.batch is None:
            raise InputError(f"{SALE_LINES.name} has lines without received_at")
        if row.batch in applied and row.line_count <= applied[row.batch].line_count:
            reason = (
                "lost" if row.line_count < applied[row.batch].line_count else "altered"
            )
            raise InputError(
                f"{SALE_LINES.name} has {reason} lines received in {row.batch:%Y-%m}"
            )
    return sorted(changed)


def _recompute_affected_rows(
    table: StoredTable, sums: DataFrame, batch: date, rules: FeatureRules
) -> DataFrame:
    """Recompute the batch's employee-months and those whose rolling windows include them."""
    is_current_batch = F.col("batch") == batch
    contributions = sums.filter(is_current_batch)
    if table.latest_version() is not None:
        existing_df = table.read_part(
            KeyBloomFilter(contributions.select("employee_id")).passing
        )
        other_contributions = existing_df.select(
            *EMPLOYEE_MONTH, F.inline("shares")
        ).filter(~is_current_batch)
        contributions = contributions.unionByName(other_contributions)
    monthly_df = (
        contributions.repartition("employee_id")
        .groupBy(*EMPLOYEE_MONTH)
        .agg(
            *(strict_sum(name).alias(name) for name in REFRESHED_MEASURES),
            month_label(F.max("batch")).alias("last_batch"),
            F.collect_list(F.struct("batch", *REFRESHED_MEASURES)).alias("shares"),
            F.max(is_current_batch).alias("changed"),
        )
    )
    rolling_columns = [features.ROLLING_PREFIX + name for name in REFRESHED_MEASURES]
    return (
        features.with_rolling_sums(monthly_df, rules.rolling_months, REFRESHED_MEASURES)
        .withColumn(
            "changed",
            F.max("changed").over(features.recent_months_window(rules.rolling_months)),
        )
        .filter("changed")
        .select(
            *EMPLOYEE_MONTH,
            *REFRESHED_MEASURES,
            *rolling_columns,
            "last_batch",
            "shares",
        )
    )
