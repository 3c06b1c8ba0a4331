"""Detect misuse from the location and timing of transaction lines, which monthly rates hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import signals
from tillwatch.functions.calendar import minutes, month_label, time_slot
from tillwatch.functions.numeric import sum_or_zero
from tillwatch.settings import EXCEPTIONS


def away_store_rates(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute home and away exception rates for employees with lines outside their home store.

    Peer scores attribute all activity to the home store, which dilutes signals from relief shifts.
    """
    store_counts = (
        lines.dropna(subset=["employee_id", "store_id"])
        .groupBy("employee_id", "store_id")
        .agg(F.count("*").alias("lines"), *signals.exception_counts())
    )
    home_stores = employees.select(
        "employee_id", F.col("store_id").alias("home_store_id")
    )
    is_home_store = F.col("store_id") == F.col("home_store_id")
    agg_exprs = []
    for location, condition in (("home", is_home_store), ("away", ~is_home_store)):
        total = sum_or_zero(F.when(condition, F.col("lines")))
        agg_exprs.append(total.alias(f"{location}_lines"))
        for name in EXCEPTIONS:
            count = F.sum(F.when(condition, F.col(f"{name}_count")))
            agg_exprs.append(
                F.try_divide(count, total).alias(f"{location}_{name}_rate")
            )
    joined_df = store_counts.join(home_stores, "employee_id")
    return (
        joined_df.groupBy(*home_stores.columns)
        .agg(*agg_exprs)
        .filter(F.col("away_lines") > 0)
    )


def shared_logins(lines: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Find employee-months in which a login switched terminals within ``within_minutes``.

    Scores for such a login may reflect several people and should not be attributed to one person.

    Lines are bucketed into time slots of that length. A slot is shared if it has multiple
    terminals, or if its first line is within that interval of the previous slot's last line and on
    a different terminal. Only each slot's first and last lines are compared, so even the busiest
    login has just one row per slot.
    """
    timestamp = "transaction_timestamp"
    terminal = "pos_terminal_id"
    store = "store_id"
    slots = (
        lines.dropna(subset=["employee_id", terminal, timestamp])
        .groupBy(
            "employee_id", time_slot(F.col(timestamp), within_minutes).alias("slot")
        )
        .agg(
            F.min(F.struct(timestamp, terminal, store)).alias("first"),
            F.max(F.struct(timestamp, terminal, store)).alias("last"),
            (F.min(terminal) != F.max(terminal)).alias("several_terminals"),
            (F.min(store) != F.max(store)).alias("several_stores"),
        )
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("employee_id").orderBy("slot")),
        )
    )
    first_line = F.col("first")
    prev_line = F.col("before")
    is_within_interval = first_line[timestamp] <= prev_line[timestamp] + minutes(
        within_minutes
    )
    is_boundary_switch = is_within_interval & (
        first_line[terminal] != prev_line[terminal]
    )
    is_shared = F.col("several_terminals") | is_boundary_switch
    is_cross_store = is_shared & F.col("several_stores") | is_boundary_switch & (
        first_line[store] != prev_line[store]
    )
    return (
        slots.groupBy(
            "employee_id", month_label(first_line[timestamp]).alias("year_month")
        )
        .agg(
            F.count("*").alias("active_slots"),
            F.count_if(is_shared).alias("shared_slots"),
            F.count_if(is_cross_store).alias("cross_store_slots"),
            F.min(F.when(is_shared, first_line[timestamp])).alias("first_shared_at"),
        )
        .filter(F.col("shared_slots") > 0)
    )
