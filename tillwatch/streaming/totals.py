"""Running totals: streaming aggregations whose changed rows are upserted into a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.distributed.joins import join_summary
from tillwatch.functions.calendar import month_label, month_start
from tillwatch.functions.numeric import strict_sum, sum_or_zero
from tillwatch.functions.signals import exception_counts, is_exception
from tillwatch.operators import features, peers
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize
from tillwatch.streaming.job import StreamJob, make_batch_writer, lookup_history


@dataclass
class ExpiringTotals(StreamJob):
    """Base class for aggregation jobs that evict old state to keep the state store bounded.

    Rows are aggregated by key and a processing-time window of length ``state_span``, and each
    update is upserted as that window's partial aggregate. Spark evicts the state one span after
    the window ends, leaving the partial aggregate only in the table. Any later line, however late,
    goes into a new partial aggregate. The partial aggregates are summed on read.

    The watermark uses processing time rather than event time, so no rows are dropped unless the
    cluster clock moves back by more than a span. Do not change ``state_span`` when resuming a job.
    """

    state_span: str = field(default="7 days", kw_only=True)

    def _shares(
        self, stream: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column]
    ) -> DataFrame:
        timestamped_df = stream.withColumn("processed_at", F.current_timestamp())
        return (
            timestamped_df.withWatermark("processed_at", self.state_span)
            .groupBy(*keys, F.window("processed_at", self.state_span).alias("span"))
            .agg(*aggs)
            .withColumn("span", F.unix_micros("span.start"))
        )

    def _monthly_shares(self, stream: DataFrame, aggs: Sequence[Column]) -> DataFrame:
        keys = ["employee_id", month_start("transaction_timestamp").alias("year_month")]
        partials = self._shares(stream.filter(F.isnotnull("employee_id")), keys, aggs)
        return partials.withColumn("year_month", month_label("year_month"))

    def _share_table(
        self, name: str, keys: Sequence[str], ordered_by: str | None = None
    ) -> StoredTable:
        return self._table(name, [*keys, "span"], ordered_by=ordered_by)

    @staticmethod
    def _added_up(table: StoredTable) -> DataFrame:
        partials = table.read()
        aggs = (
            strict_sum(name).alias(name)
            for name in partials.columns
            if name not in table.keys
        )
        return partials.groupBy(*table.keys[:-1]).agg(*aggs)


class MonthlyMeasures(ExpiringTotals):
    """Incrementally maintains employee-month measures using the batch pipeline's definitions."""

    def prepare(self) -> None:
        self.measures = self._share_table("measures", EMPLOYEE_MONTH)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        partials = self._monthly_shares(
            stream, features.measure_aggregates(self.settings.features)
        )
        writer = partials.writeStream.outputMode("update")
        return {"measures": writer.foreachBatch(make_batch_writer(self.measures))}

    def result(self) -> DataFrame:
        return self._added_up(self.measures)


class LivePeerScores(ExpiringTotals):
    """Scores each employee's running monthly rates against their home store's historical baselines.

    Baselines are computed once, when the job is created, and are not updated by the stream. Each
    batch sums the stored partial aggregates and recomputes scores for affected employee-months only.
    """

    def prepare(self) -> None:
        home_stores = self.inputs.employees.select("employee_id", "store_id").dropna()
        store_baselines = peers.store_baselines(self.inputs.archive)
        self.baselines = materialize(
            join_summary(home_stores, store_baselines, "store_id")
        )
        self.counts = self._share_table(
            "counts", EMPLOYEE_MONTH, ordered_by="year_month"
        )
        self.scores = self._table("scores", EMPLOYEE_MONTH)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        aggs = [F.count("*").alias("transaction_count"), *exception_counts()]
        partials = self._monthly_shares(
            stream.filter(F.isnotnull("transaction_timestamp")), aggs
        )
        return {
            "scores": partials.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        make_batch_writer(self.counts)(batch_df, batch_id)
        updated_keys = self.counts.read_commit(batch_id).select(*EMPLOYEE_MONTH)
        if batch_id and updated_keys.isEmpty():
            return
        line_count = F.sum("transaction_count")
        rates = (
            (F.sum(f"{name}_count") / line_count).alias(f"{name}_rate")
            for name in EXCEPTIONS
        )
        grouped_counts = lookup_history(self.counts, updated_keys).groupBy(
            *EMPLOYEE_MONTH
        )
        scores = self._scored(
            grouped_counts.agg(line_count.alias("transaction_count"), *rates)
        )
        self.scores.commit(scores, batch_id)

    def _scored(self, rates: DataFrame) -> DataFrame:
        max_abs_z = F.greatest(
            F.lit(0.0), *(F.abs(f"{name}_rate_zscore") for name in EXCEPTIONS)
        )
        return (
            self.baselines.join(rates, "employee_id")
            .select(
                *EMPLOYEE_MONTH,
                "store_id",
                "transaction_count",
                *peers.baseline_zscores(),
            )
            .withColumn("is_outlier", max_abs_z > self.settings.outliers.z_limit)
        )

    def result(self) -> DataFrame:
        return self.scores.read()


@dataclass
class StoreDailyClose(ExpiringTotals):
    """Maintains daily store totals, counting lines received after the daily close separately.

    Lateness is based on each line's ``received_at``, so it does not depend on batch boundaries.
    Late lines and lines with a null store ID or timestamp are also copied to the ``set_aside`` table.
    """

    closing_hour: int = 6

    def prepare(self) -> None:
        self.totals = self._share_table("totals", ["store_id", "business_date"])
        self.set_aside = self._table("set_aside")

    def _is_late(self) -> Column:
        day_start = F.to_date("transaction_timestamp").cast("timestamp_ntz")
        close_offset = F.make_dt_interval(F.lit(1), F.lit(self.closing_hour))
        return F.col("received_at") >= day_start + close_offset

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stream.withColumn("late", self._is_late())
        is_late = F.col("late")
        price = F.col("final_price")
        totals = self._shares(
            lines.dropna(subset=["store_id", "transaction_timestamp"]),
            ["store_id", F.to_date("transaction_timestamp").alias("business_date")],
            [
                F.count_if(~is_late).alias("on_time_lines"),
                F.count_if(is_late).alias("late_lines"),
                F.count_if(~is_late & is_exception("refund")).alias("refund_count"),
                F.count_if(~is_late & is_exception("void")).alias("void_count"),
                sum_or_zero(F.when(~is_late, price)).alias("on_time_amount"),
                sum_or_zero(F.when(is_late, price)).alias("late_amount"),
            ],
        )
        reason = (
            F.when(F.isnull("store_id"), "no_store")
            .when(F.isnull("transaction_timestamp"), "no_time")
            .when(is_late, "late")
        )
        flagged_lines = (
            lines.withColumn("reason", reason)
            .filter(F.isnotnull("reason"))
            .drop("late")
        )
        return {
            "totals": totals.writeStream.outputMode("update").foreachBatch(
                make_batch_writer(self.totals)
            ),
            "set_aside": flagged_lines.writeStream.foreachBatch(
                make_batch_writer(self.set_aside)
            ),
        }

    def result(self) -> DataFrame:
        return self._added_up(self.totals)
