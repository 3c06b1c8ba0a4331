"""Streaming jobs that merge each batch into tables comparable in size to the input stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions import signals
from tillwatch.functions.calendar import minutes, time_slot
from tillwatch.settings import EXCEPTIONS
from tillwatch.streaming.job import StreamJob, make_batch_writer

_OPERATOR_KEYS = ["employee_id", "pos_terminal_id"]
_OPERATOR_DAY_KEYS = [*_OPERATOR_KEYS, "day"]
_SESSION_COUNTS = [
    "line_count",
    *(f"{name}_count" for name in EXCEPTIONS),
    "late_night_count",
]


class CurrentTransactions(StreamJob):
    """Maintains the latest version of each sale line and the time it was first received.

    Rows are upserted by ``transaction_id`` and ranked by ``received_at`` rather than by batch, so
    an out-of-order record never overwrites a newer one.
    """

    def prepare(self) -> None:
        self.lines = self._table("lines", ["transaction_id"], _deduplicate_deliveries)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries = stream.withColumn("first_received_at", F.col("received_at"))
        write_batch = make_batch_writer(self.lines, _deduplicate_deliveries)
        return {"lines": deliveries.writeStream.foreachBatch(write_batch)}

    def result(self) -> DataFrame:
        return self.lines.read()


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    payload = F.struct(*deliveries.drop("transaction_id", "first_received_at").columns)
    return (
        deliveries.groupBy("transaction_id")
        .agg(
            F.max_by(payload, "received_at").alias("line"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("transaction_id", "line.*", "first_received_at")
    )


@dataclass
class TillSessions(StreamJob):
    """Sessionizes sale lines by employee and terminal, splitting on gaps over ``gap_minutes``.

    Each batch writes its own sessions, which are merged with existing sessions within the gap, so
    a late line can bridge two sessions. Lines are pre-aggregated into ``gap_minutes`` time buckets,
    which cannot contain a session boundary. With the default gap, this reduces a busy shared login
    to two rows per hour regardless of volume. Sessions are stored and merged per day, and only
    those near midnight are merged across days.
    """

    gap_minutes: int = 30

    def prepare(self) -> None:
        self.sessions = self._table("sessions", _OPERATOR_DAY_KEYS, self._joined)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        required = [*_OPERATOR_KEYS, "transaction_timestamp"]
        lines = stream.dropna(subset=required).select(
            *required, *(f"{n}_flag" for n in EXCEPTIONS)
        )
        return {
            "sessions": lines.writeStream.foreachBatch(
                make_batch_writer(self.sessions, self._cut)
            )
        }

    def _cut(self, lines: DataFrame) -> DataFrame:
        event_time = F.col("transaction_timestamp")
        dated_df = lines.withColumn("day", F.to_date(event_time))
        buckets = dated_df.groupBy(
            *_OPERATOR_DAY_KEYS, time_slot(event_time, self.gap_minutes)
        ).agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("*").alias("line_count"),
            *signals.exception_counts(),
            F.count_if(signals.is_late_night(self.settings.features)).alias(
                "late_night_count"
            ),
        )
        return self._joined(buckets)

    def _joined(
        self, intervals: DataFrame, keys: Sequence[str] = _OPERATOR_DAY_KEYS
    ) -> DataFrame:
        """Merge session intervals that overlap or are at most ``gap_minutes`` apart."""
        window = Window.partitionBy(*keys).orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") > prev_max_end + minutes(
            self.gap_minutes
        )
        return (
            intervals.withColumn("after_pause", is_new_session)
            .withColumn("session", F.count_if("after_pause").over(window))
            .groupBy(*keys, "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *(F.sum(name).alias(name) for name in _SESSION_COUNTS),
            )
            .drop("session")
        )

    def result(self) -> DataFrame:
        daily_sessions = self.sessions.read().drop("day")
        gap = minutes(self.gap_minutes)
        padded_start = F.col("session_start") - gap
        padded_end = F.col("session_end") + gap
        is_near_midnight = F.to_date(padded_start) < F.to_date(padded_end)
        overnight_sessions = self._joined(
            daily_sessions.filter(is_near_midnight), _OPERATOR_KEYS
        )
        return daily_sessions.filter(~is_near_midnight).unionByName(overnight_sessions)
