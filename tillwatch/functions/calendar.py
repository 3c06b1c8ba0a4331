"""Wall-clock date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import floor_div

# Month label for rows with a null timestamp. As a string it sorts after every valid month.
UNKNOWN_MONTH = "NaT"

MICROS_PER_MINUTE = 60_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MONTH_LABEL_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, or return :data:`UNKNOWN_MONTH` if it is null."""
    year = F.lpad(F.year(timestamp), 4, "0")
    month = F.lpad(F.month(timestamp), 2, "0")
    return F.coalesce(F.concat(year, F.lit("-"), month), F.lit(UNKNOWN_MONTH))


def is_calendar_month(label: Column | str) -> Column:
    """Check whether a label is a valid ``yyyy-MM`` month."""
    return F.rlike(label, F.lit(_MONTH_LABEL_PATTERN))


def month_number(label: Column | str) -> Column:
    """Convert a ``yyyy-MM`` label to a sequential month index, or null if it is invalid."""
    year = F.substring(label, 1, 4).try_cast("int")
    month = F.substring(label, 6, 2).try_cast("int")
    return F.when(is_calendar_month(label), year * 12 + month)


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {int(count)} MINUTES")


def to_wall_clock_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_wall_clock_micros(micros: Column) -> Column:
    """Convert microseconds to a timestamp; the inverse of :func:`to_wall_clock_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def time_slot(timestamp: Column, slot_minutes: int) -> Column:
    """Return the index of the fixed-length wall-clock slot that contains the timestamp."""
    return floor_div(to_wall_clock_micros(timestamp), slot_minutes * MICROS_PER_MINUTE)


def slot_start(slot: Column, slot_minutes: int) -> Column:
    """Return the start timestamp of a :func:`time_slot`."""
    return from_wall_clock_micros(slot * (slot_minutes * MICROS_PER_MINUTE))
