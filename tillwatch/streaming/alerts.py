"""Streaming alerts on incoming sale lines.

Alerts that depend on multiple lines store a minimal history of them. Each micro-batch adds to that
history, then recomputes only the affected keys and days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.distributed.joins import KeyBloomFilter
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.functions import calendar, signals
from tillwatch.functions.numeric import floor_div
from tillwatch.operators.patterns import pattern_matches
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS
from tillwatch.streaming.job import StreamJob, lookup_history


def _with_day(df: DataFrame, slot_minutes: int) -> DataFrame:
    """Add a ``day`` column with the index of the day on which the row's ``slot`` starts."""
    return df.withColumn("day", floor_div(F.col("slot") * slot_minutes, 24 * 60))


def _explode_adjacent_slots(before: int, after: int) -> Column:
    """Explode into one row per slot from ``slot - before`` to ``slot + after``, inclusive."""
    slot = F.col("slot")
    return F.explode(
        F.array(*(slot + offset for offset in range(-before, after + 1)))
    ).alias("slot")


class PatternAlerts(StreamJob):
    """Appends one alert per suspicious line, employee and pattern, enriched with the home store.

    New matches are deduplicated against the stored alerts, so no streaming state accumulates.
    """

    def prepare(self) -> None:
        self.addresses = self.inputs.employees.select(
            "employee_id", F.col("store_id").alias("home_store_id"), "employee_name"
        )
        self.alerts = self._table("alerts", ordered_by="transaction_id")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        matches = pattern_matches(
            stream.filter(F.isnotnull("employee_id")), self.settings.features
        )
        alert_keys = matches.select("transaction_id", "employee_id", "pattern")
        return {"alerts": alert_keys.writeStream.foreachBatch(self._update)}

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        matches = batch.distinct().persist()
        try:
            self.alerts.commit(self._addressed(self._not_yet_raised(matches)), batch_id)
        finally:
            matches.unpersist()

    def _not_yet_raised(self, matches: DataFrame) -> DataFrame:
        """Drop matches that already have a stored alert.

        Only alerts in the batch's ID range are read, and only likely duplicates are shuffled.
        """
        if self.alerts.latest_version() is None:
            return matches
        id_col = F.col("transaction_id")
        min_id, max_id, count = matches.agg(
            F.min(id_col), F.max(id_col), F.count("*")
        ).first()
        in_range = self.alerts.read_part(
            lambda df: df.filter(id_col.between(min_id, max_id))
        )
        return matches.join(
            KeyBloomFilter(matches, count).passing(in_range), matches.columns, "anti"
        )

    def _addressed(self, alerts: DataFrame) -> DataFrame:
        # Joining from the employee master plans the join in the job's own session, where AQE is
        # enabled and can split partitions skewed by a hot employee key.
        return self.addresses.join(alerts, "employee_id", "right").select(
            *alerts.columns, "home_store_id", "employee_name"
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@dataclass
class RepeatRefundCases(StreamJob):
    """Upserts a case for each employee-month with at least ``least_refunds`` no-receipt refunds.

    The triggering refund is selected by event time, so late data can move the trigger earlier.
    """

    least_refunds: int = 3

    def prepare(self) -> None:
        keys = [*EMPLOYEE_MONTH, "transaction_id"]
        self.refunds = self._table(
            "refunds", keys, self._earliest, ordered_by="year_month"
        )
        self.cases = self._table("cases", EMPLOYEE_MONTH)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        refunds = (
            stream.filter(signals.is_refund_no_receipt())
            .withColumnRenamed("transaction_timestamp", "rung_at")
            .select("employee_id", "transaction_id", "rung_at")
            .dropna()
            .withColumn("year_month", calendar.month_label("rung_at"))
        )
        return {"cases": refunds.writeStream.foreachBatch(self._update)}

    def _earliest(self, refunds: DataFrame) -> DataFrame:
        return refunds.groupBy(*self.refunds.keys).agg(
            F.min("rung_at").alias("rung_at")
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        keys = list(EMPLOYEE_MONTH)
        self.refunds.commit(self._earliest(batch), batch_id)
        affected_keys = self.refunds.read_commit(batch_id).select(*keys)
        refunds = lookup_history(self.refunds, affected_keys)
        triggers = (
            top_n_per_group(
                refunds, keys, ["rung_at", "transaction_id"], self.least_refunds, "nth"
            )
            .filter(F.col("nth") == self.least_refunds)
            .select(
                *keys,
                F.col("transaction_id").alias("trigger_transaction_id"),
                F.col("rung_at").alias("triggered_at"),
            )
        )
        counts = refunds.groupBy(*keys).agg(F.count("*").alias("refund_count"))
        self.cases.commit(counts.join(triggers, keys), batch_id)

    def result(self) -> DataFrame:
        return self.cases.read()


@dataclass
class TerminalSpikes(StreamJob):
    """Detects spikes in refunds, voids and overrides per terminal over sliding windows.

    Lines are pre-aggregated per slide interval; each window sums ``steps`` consecutive intervals.
    """

    least_exceptions: int = 3
    step_minutes: int = 15
    steps: int = 4

    def prepare(self) -> None:
        self.counts = self._table("counts", ordered_by="day")
        self.spikes = self._table("spikes", ["pos_terminal_id", "window_start"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stream.dropna(
            subset=["pos_terminal_id", "transaction_timestamp"]
        ).select(
            "pos_terminal_id",
            calendar.time_slot(F.col("transaction_timestamp"), self.step_minutes).alias(
                "slot"
            ),
            F.greatest(*map(signals.is_exception, EXCEPTIONS)).alias("is_exception"),
        )
        return {"spikes": lines.writeStream.foreachBatch(self._update)}

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("pos_terminal_id", "slot").agg(
            F.count("*").alias("line_count"),
            F.count_if("is_exception").alias("exception_count"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        self.counts.commit(_with_day(counts, self.step_minutes), batch_id)
        overlap = self.steps - 1
        new_counts = self.counts.read_commit(batch_id)
        lookup_keys = new_counts.select(
            "pos_terminal_id", _explode_adjacent_slots(overlap, overlap)
        )
        spikes = (
            lookup_history(self.counts, _with_day(lookup_keys, self.step_minutes))
            .withColumn("slot", _explode_adjacent_slots(overlap, 0))
            .groupBy("pos_terminal_id", "slot")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("exception_count").alias("exception_count"),
                (F.max("batch_id") == batch_id).alias("changed"),
            )
            .filter(
                F.col("changed") & (F.col("exception_count") >= self.least_exceptions)
            )
            .select(
                "pos_terminal_id",
                calendar.slot_start(F.col("slot"), self.step_minutes).alias(
                    "window_start"
                ),
                "line_count",
                "exception_count",
            )
        )
        self.spikes.commit(spikes, batch_id)

    def result(self) -> DataFrame:
        return self.spikes.read()


@dataclass
class VoidResalePairs(StreamJob):
    """Pairs each void with same-price sales on the same terminal up to ``within_minutes`` later.

    The range join runs as an equi-join on terminal, price and time slot, so a void is compared only
    with sales in the same or the next slot. Either side may arrive first.
    """

    within_minutes: int = 10

    def prepare(self) -> None:
        keys = ["void_transaction_id", "sale_transaction_id", "pos_terminal_id"]
        self.events = self._table("events", ordered_by="day")
        self.pairs = self._table("pairs", keys)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_void = signals.is_exception("void")
        events = (
            stream.filter(is_void | signals.is_sale())
            .dropna(subset=["pos_terminal_id", "item_price", "transaction_timestamp"])
            .select(
                "transaction_id",
                "pos_terminal_id",
                "item_price",
                calendar.to_wall_clock_micros(F.col("transaction_timestamp")).alias(
                    "micros"
                ),
                is_void.alias("is_void"),
            )
        )
        return {"pairs": events.writeStream.foreachBatch(self._update)}

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        window_micros = self.within_minutes * calendar.MICROS_PER_MINUTE
        binned_events = batch.withColumn(
            "slot", floor_div(F.col("micros"), window_micros)
        )
        binned_events = binned_events.withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        self.events.commit(_with_day(binned_events, self.within_minutes), batch_id)
        join_keys = ["pos_terminal_id", "item_price", "slot"]
        new_events = self.events.read_commit(batch_id)
        # Voids can also match sales in the next slot, and sales can match voids in the previous one.
        adjacent_slot = F.col("slot") + F.when(F.col("is_void"), 1).otherwise(-1)
        lookup_keys = new_events.select(
            *join_keys[:2],
            F.explode(F.array("slot", adjacent_slot)).alias("slot"),
            (~F.col("is_void")).alias("is_void"),
        )
        history = lookup_history(
            self.events, _with_day(lookup_keys, self.within_minutes)
        )
        events = new_events.unionByName(history.filter(F.col("batch_id") < batch_id))

        def prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
            aliased = (
                F.col(c).alias(f"{prefix}_{c}")
                for c in ("transaction_id", "micros", "batch_id")
            )
            return df.select(*join_keys, *aliased)

        voids = prefix_columns("void", events.filter("is_void")).distinct()
        voids = voids.withColumn("slot", _explode_adjacent_slots(0, 1))
        sales = prefix_columns("sale", events.filter("NOT is_void"))
        pairs = sales.join(voids, join_keys).filter(
            (F.col("sale_micros") - F.col("void_micros")).between(0, window_micros)
            & (F.col("sale_transaction_id") != F.col("void_transaction_id"))
            & (F.greatest("sale_batch_id", "void_batch_id") == batch_id)
        )
        self.pairs.commit(pairs.select(*self.pairs.keys).distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()
