"""Incrementally update peer metrics and baseline scores by rescoring only the stores that changed.

An employee-month is compared only within its home store, and the baseline score has no fitted model,
so a batch of sale lines can only affect the home stores of the employees in it. Those stores are
rescored from stored monthly sums, without rereading historical sale lines, and fully replaced.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_summary, materialize_with_broadcast_hint
from tillwatch.functions.calendar import month_label, month_start
from tillwatch.functions.numeric import strict_sum
from tillwatch.operators import features, scoring
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS, LATE_NIGHT_METRIC, Settings
from tillwatch.sources.errors import InputError
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.schemas import SALE_LINES
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize

# Batch name for the initial load. It appears as null in the output.
FIRST_RUN = ""

METRIC_COLUMNS = (
    "transaction_count",
    *(f"{name}_rate_zscore" for name in EXCEPTIONS),
    "refund_rate_percentile",
    "time_anomaly",
    "risk_score",
    "risk_flag",
    "reason_code",
)

# Maps each rate used by the score to the count column that is its numerator.
_RATES = {
    **{f"{n}_rate": f"{n}_count" for n in EXCEPTIONS},
    LATE_NIGHT_METRIC: "late_night_count",
}
_MEASURES = ("transaction_count", *_RATES.values())
_CONTRIBUTION_KEY = ["batch", *EMPLOYEE_MONTH]


class StoreScores:
    """Scores persisted in a folder, with the state needed to rescore individual stores.

    Each step commits the same version number to three tables, in order: ``shares`` (per-batch
    contributions to the monthly sums), ``homes`` (home stores of the affected employees) and
    ``scores`` (scores of the affected stores). Each derives from the previous one, so an interrupted
    step resumes from its last commit. Readers see a step only once its scores are complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.settings = settings
        self.shares = StoredTable(
            spark, f"{folder}/shares", _CONTRIBUTION_KEY, ordered_by="batch"
        )
        self.homes = StoredTable(spark, f"{folder}/homes", ["employee_id"])
        self.scores = StoredTable(
            spark, f"{folder}/scores", ["store_id"], _filter_latest_step
        )

    def read(self) -> DataFrame:
        """Return each employee-month with its :data:`METRIC_COLUMNS` and latest rescoring batch."""
        scores_df = self.scores.read_part(lambda df: df).filter(
            F.isnotnull("year_month")
        )
        return scores_df.select(
            *EMPLOYEE_MONTH, "store_id", *METRIC_COLUMNS, "rescored_batch"
        )

    def apply(
        self, batch: str, lines: DataFrame, employees: DataFrame, stores: DataFrame
    ) -> None:
        """Ingest one named batch of sale lines and rescore the affected stores.

        ``lines`` must contain the entire batch. Reapplying a batch is a no-op unless lines were
        added or corrected; a batch that has lost lines is rejected. Stores that gained or lost
        employees in the master tables since the last step also count as affected.
        """
        sums = self._monthly_sums(lines.withColumn("batch", F.lit(batch)))
        self._apply_sums(
            batch, materialize(sums), _get_active_home_stores(employees, stores)
        )

    def catch_up(
        self,
        lines: DataFrame,
        employees: DataFrame,
        stores: DataFrame,
        first_batch: date | None,
    ) -> None:
        """Apply the lines in batches by calendar month of arrival, scanning them only once.

        Lines received before the month of ``first_batch`` form a single initial load.
        """
        arrival_month = month_start("received_at")
        start_month = (first_batch or date.min).replace(day=1)
        null_date_error = F.raise_error(
            F.lit(f"{SALE_LINES.name} has lines without received_at")
        )
        batch_month = F.when(arrival_month.isNull(), null_date_error).when(
            arrival_month >= F.lit(str(start_month)), arrival_month
        )
        label = F.when(F.isnull("batch"), FIRST_RUN).otherwise(month_label("batch"))
        sums = self._monthly_sums(lines.withColumn("batch", batch_month)).withColumn(
            "batch", label
        )
        sums, home_stores = materialize(sums), materialize(
            _get_active_home_stores(employees, stores)
        )
        batches = sorted(
            batch for (batch,) in sums.select("batch").distinct().collect()
        )
        for batch in batches or [FIRST_RUN]:
            self._apply_sums(batch, sums.filter(F.col("batch") == batch), home_stores)

    def _monthly_sums(self, lines: DataFrame) -> DataFrame:
        aggregates = features.measure_aggregates(self.settings.features, _MEASURES)
        employee_lines = lines.filter(F.isnotnull("employee_id"))
        return features.aggregate_by_month(
            employee_lines, ["batch", "employee_id"], *aggregates
        )

    def _apply_sums(self, batch: str, sums: DataFrame, home_stores: DataFrame) -> None:
        if self.shares.has_version(0):
            self._finish_step(home_stores)
            stored_sums = self.shares.read_part(
                lambda rows: rows.filter(F.col("batch") == batch)
            )
            sums = _find_changed_contributions(batch, stored_sums, sums)
            if sums is None:
                return
        self.shares.commit(sums)
        self._finish_step(home_stores)

    def _finish_step(self, home_stores: DataFrame) -> None:
        step = self.shares.latest_version()
        if not self.homes.has_version(step):
            self.homes.commit(self._concerned_staff(step, home_stores), step)
        if not self.scores.has_version(step):
            self.scores.commit(self._rescored(step), step)

    def _concerned_staff(self, step: int, home_stores: DataFrame) -> DataFrame:
        """Return employees with sales in this step or a changed home store, with old and new stores."""
        stored_homes = (
            self.homes.read_part(lambda rows: rows) if step else home_stores.limit(0)
        )
        former_stores = stored_homes.select(
            "employee_id", F.col("store_id").alias("former_store_id")
        )
        contributions = self.shares.read_commit(step)
        active_employees = contributions.select(
            "employee_id", F.lit(True).alias("is_active")
        ).distinct()
        batch = contributions.agg(F.max("batch")).scalar()
        return (
            home_stores.join(former_stores, "employee_id", "full")
            .join(active_employees, "employee_id", "left")
            .filter("is_active OR store_id IS DISTINCT FROM former_store_id")
            .select("employee_id", "store_id", "former_store_id", batch.alias("batch"))
        )

    def _rescored(self, step: int) -> DataFrame:
        """Recompute all score rows for the affected stores.

        Each store also gets a marker row with a null month, so that a store with no remaining
        employees is replaced too.
        """
        affected_stores = materialize_with_broadcast_hint(
            self.homes.read_commit(step)
            .select(
                F.explode(F.array("store_id", "former_store_id")).alias("store_id"),
                "batch",
            )
            .dropna(subset="store_id")
            .distinct()
        )
        home_stores = self.homes.read_part(lambda rows: rows).select(
            "employee_id", "store_id"
        )
        employees = materialize_with_broadcast_hint(
            home_stores.join(affected_stores, "store_id")
        )
        monthly_df = materialize(
            self.shares.read_part(
                lambda rows: rows.join(employees, "employee_id", "left_semi")
            )
            .groupBy(*EMPLOYEE_MONTH)
            .agg(*(strict_sum(name).alias(name) for name in _MEASURES))
            .filter("transaction_count > 0")
            .withColumns(
                {
                    rate: F.col(count) / F.col("transaction_count")
                    for rate, count in _RATES.items()
                }
            )
            .join(employees, "employee_id")
        )
        weights = self.settings.weights
        bands = self.settings.bands
        scored = scoring.baseline_scores(
            monthly_df, weights, bands, percentiles=["refund_rate"]
        )
        return scored.unionByName(affected_stores, allowMissingColumns=True).select(
            *EMPLOYEE_MONTH,
            "store_id",
            *METRIC_COLUMNS,
            F.nullif("batch", F.lit(FIRST_RUN)).alias("rescored_batch"),
            F.lit(step).alias("step"),
        )


def rescore_stores(
    inputs: Inputs,
    output: str,
    settings: Settings = Settings(),
    first_batch: date | None = None,
) -> DataFrame:
    """Update the scores in the output folder from the sale lines and return them."""
    tables = inputs.sale_lines, inputs.employees, inputs.stores
    scores = StoreScores(inputs.spark, inputs.apart(output), settings)
    scores.catch_up(*tables, first_batch)
    return scores.read()


def _get_active_home_stores(employees: DataFrame, stores: DataFrame) -> DataFrame:
    return employees.join(stores, "store_id", "left_semi").select(
        "employee_id", "store_id"
    )


def _filter_latest_step(rows: DataFrame) -> DataFrame:
    """Return each store's rows from the latest step that rescored it."""
    latest_steps = (
        rows.filter(F.isnull("year_month"))
        .groupBy("store_id")
        .agg(F.max("step").alias("step"))
    )
    return join_summary(rows, latest_steps, ["store_id", "step"], "left_semi").select(
        rows.columns
    )


def _find_changed_contributions(
    batch: str, stored_sums: DataFrame, sums: DataFrame
) -> DataFrame | None:
    """Return the batch's sums that differ from the stored ones, or None if nothing changed.

    A correction can reassign a month's only line to another employee, in which case the original
    contribution is set to zero.
    """
    old_df, new_df = (
        rows.select(*_CONTRIBUTION_KEY, F.struct(*_MEASURES).alias(name))
        for name, rows in (("old", stored_sums), ("new", sums))
    )
    zeros = F.struct(*(F.lit(0).cast("long").alias(name) for name in _MEASURES))
    changed_df = materialize(
        old_df.join(new_df, _CONTRIBUTION_KEY, "full")
        .withColumns({name: F.coalesce(name, zeros) for name in ("old", "new")})
        .filter("old IS DISTINCT FROM new")
    )
    count_delta = changed_df.agg(
        F.expr("sum(new.transaction_count - old.transaction_count)")
    ).first()[0]
    if count_delta is None:
        return None
    if count_delta < 0:
        raise InputError(f"{SALE_LINES.name} has lost lines of the batch {batch!r}")
    return changed_df.select(*_CONTRIBUTION_KEY, "new.*")
