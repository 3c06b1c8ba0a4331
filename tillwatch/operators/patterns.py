"""Recurring suspicious patterns, aggregated by employee, by store and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_summary
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.functions import signals
from tillwatch.functions.calendar import (
    MICROS_PER_MINUTE,
    month_number,
    to_wall_clock_micros,
)
from tillwatch.functions.numeric import all_not_null, floor_div, or_zero
from tillwatch.functions.reshape import labelled_struct_array
from tillwatch.functions.text import equals_normalized
from tillwatch.operators.deliveries import drop_superseded
from tillwatch.operators.features import aggregate_by_month, with_rolling_sums
from tillwatch.settings import PATTERN_COUNTS, PATTERNS, FeatureRules
from tillwatch.sources.workspace import materialize

# Log2 of the HyperLogLog sketch size; gives about 0.8% standard error on distinct counts.
_SKETCH_BITS = 14


def pattern_matches(
    lines: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return one row per line and matched ``pattern``. Supports batch and streaming input."""
    suspicious = lines.filter(signals.is_suspicious(rules))
    exploded = suspicious.withColumn("pattern", F.explode(signals.pattern_names(rules)))
    return exploded.filter(F.isnotnull("pattern"))


def _count_matches_by_employee(
    lines: DataFrame, required_cols: Sequence[str], condition: Column
) -> DataFrame:
    if not set(required_cols) <= set(lines.columns):
        condition = F.lit(False)
    matches = lines.filter(condition & F.isnotnull("employee_id"))
    return matches.groupBy("employee_id").agg(F.count("*").alias("match_count"))


def high_discount_cash_counts(
    lines: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Count each employee's all-time cash sales with a high discount relative to the net price.

    Returns no rows if a required column is missing.
    """
    required_cols = ["discount_amount", "final_price", "payment_type"]
    return _count_matches_by_employee(
        lines, required_cols, signals.is_net_high_discount_cash(rules)
    )


def refund_no_receipt_counts(lines: DataFrame) -> DataFrame:
    """Count no-receipt refunds per employee. Returns no rows if a required column is missing."""
    return _count_matches_by_employee(
        lines, ["refund_flag", "receipt_provided"], signals.is_refund_no_receipt()
    )


def latest_pattern_counts(features: DataFrame) -> DataFrame:
    """Return each employee's latest non-null count per pattern (0 if none) and its month."""
    months = {
        p: F.when(F.isnotnull(f"{p}_count"), F.col("year_month")) for p in PATTERNS
    }
    return features.groupBy("employee_id").agg(
        *(
            or_zero(F.max_by(f"{p}_count", month)).alias(f"{p}_count")
            for p, month in months.items()
        ),
        *(F.max(month).alias(f"{p}_month") for p, month in months.items()),
    )


def pattern_history(
    features: DataFrame, window_months: int = FeatureRules.rolling_months
) -> DataFrame:
    """Return monthly pattern counts with rolling sums and each employee's ``latest_`` counts.

    Shows whether a count in the risk table is recurring or a one-off. Every step is keyed by
    employee, so no shuffle is needed when reading from the feature store.
    """
    latest = latest_pattern_counts(features).select(
        "employee_id", *(F.col(name).alias(f"latest_{name}") for name in PATTERN_COUNTS)
    )
    monthly_counts = features.select("employee_id", "year_month", *PATTERN_COUNTS)
    return with_rolling_sums(monthly_counts, window_months, PATTERN_COUNTS).join(
        latest.hint("merge"), "employee_id"
    )


def store_pattern_report(
    counts: DataFrame, employees: DataFrame, top: int = 5
) -> DataFrame:
    """Return ``top_patterns`` per home store: a map of name to total, in descending order.

    Employees without a known home store are grouped under a null store.
    """
    totals = (
        counts.join(employees.select("employee_id", "store_id"), "employee_id", "left")
        .groupBy("store_id")
        .agg(*(F.sum(name).alias(name) for name in PATTERN_COUNTS))
    )
    entries = (
        F.struct(
            (-F.col(name)).alias("order"),
            F.lit(name).alias("name"),
            F.col(name).alias("n"),
        )
        for name in PATTERN_COUNTS
    )
    ranked = F.slice(F.sort_array(F.array(*entries)), 1, top)
    return totals.select(
        "store_id",
        F.map_from_arrays(ranked["name"], ranked["n"]).alias("top_patterns"),
        sum(map(F.col, PATTERN_COUNTS)).alias("total_patterns"),
    )


def top_pattern_employees(
    lines: DataFrame, top: int = 5, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return the top employees by matches per store and pattern, with their share of the total."""
    keys = ["store_id", "pattern"]
    counts = materialize(
        pattern_matches(lines.dropna(subset=["store_id", "employee_id"]), rules)
        .groupBy(*keys, "employee_id")
        .agg(F.count("*").alias("match_count"))
    )
    order_by = [F.desc("match_count"), "employee_id"]
    top_employees = top_n_per_group(counts, keys, order_by, top, "employee_rank")
    totals = counts.groupBy(*keys).agg(F.sum("match_count").alias("store_total"))
    return top_employees.join(totals, keys).select(
        *keys,
        "employee_rank",
        "employee_id",
        "match_count",
        (F.col("match_count") / F.col("store_total")).alias("store_share"),
    )


def pattern_streaks(features: DataFrame, least_months: int = 3) -> DataFrame:
    """Find runs of consecutive calendar months in which an employee matches the same pattern."""
    counts = labelled_struct_array(
        "pattern", {p: {"matches": F.col(f"{p}_count")} for p in PATTERNS}
    )
    month_window = Window.partitionBy("employee_id", "pattern").orderBy("month")
    return (
        features.select("*", month_number("year_month").alias("month"))
        .select("employee_id", "year_month", "month", F.inline(counts))
        .filter(F.isnotnull("month") & (F.col("matches") > 0))
        .withColumn("streak", F.col("month") - F.row_number().over(month_window))
        .groupBy("employee_id", "pattern", "streak")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("matches").alias("match_count"),
        )
        .filter(F.col("month_count") >= least_months)
        .drop("streak")
    )


def refund_bursts(
    lines: DataFrame, min_refunds: int = 3, window_minutes: int = 60
) -> DataFrame:
    """Return no-receipt refunds where the employee's rolling count is at least ``min_refunds``.

    Superseded lines are ignored.
    """
    keys = ["employee_id", "transaction_timestamp"]
    condition = signals.is_refund_no_receipt() & all_not_null(keys)
    candidates = lines.filter(condition).select(
        "transaction_id", "received_at", *keys, "refund_amount"
    )
    refunds = materialize(drop_superseded(candidates, lines))
    timestamp_totals = refunds.groupBy(*keys).agg(
        F.count("*").alias("refunds"), F.sum("refund_amount").alias("amount")
    )
    rolling_totals = _rolling_refund_totals(
        timestamp_totals, window_minutes * MICROS_PER_MINUTE
    )
    bursts = rolling_totals.filter(F.col("refunds_in_hour") >= min_refunds)
    return join_summary(refunds, bursts, keys, "inner").select(
        "transaction_id", *bursts.columns
    )


def _rolling_refund_totals(
    timestamp_totals: DataFrame, window_micros: int
) -> DataFrame:
    """Compute trailing-window totals per timestamp, with partitions of at most two window lengths.

    Time is bucketed into slots of one window length, so a trailing window covers the start of the
    current slot and the end of the previous one. Both are running totals, computed in linear time
    regardless of refund density.
    """
    timestamp = F.col("transaction_timestamp")
    shifted = timestamp_totals.select(
        "*", F.explode(F.lit([0, window_micros])).alias("shift")
    ).withColumns(
        {
            "own": F.col("shift") == 0,
            "position": to_wall_clock_micros(timestamp) + F.col("shift"),
        }
    )
    slot_window = Window.partitionBy("employee_id", "slot")
    asc_window = slot_window.orderBy("position")
    desc_window = slot_window.orderBy(F.desc("position"))

    def aggregate_slots(agg_func, value: Column) -> tuple[Column, Column]:
        current = F.when(F.col("own"), value)
        previous = F.when(~F.col("own"), value)
        return agg_func(current).over(asc_window), agg_func(previous).over(desc_window)

    return (
        shifted.withColumn("slot", floor_div(F.col("position"), window_micros))
        .select(
            "own",
            "employee_id",
            timestamp,
            sum(map(or_zero, aggregate_slots(F.sum, F.col("refunds")))).alias(
                "refunds_in_hour"
            ),
            F.least(*aggregate_slots(F.min, timestamp)).alias("first_refund_at"),
            sum(map(or_zero, aggregate_slots(F.sum, F.col("amount")))).alias(
                "amount_in_hour"
            ),
        )
        .filter("own")
        .drop("own")
    )


def discount_rule_comparison(
    lines: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Count gross-price and net-price discount rule matches per store and cash label variant."""
    matches_gross = signals.gross_discount_share() > rules.high_discount_share
    matches_net = signals.net_discount_share() > rules.high_discount_share
    payment_type = F.col("payment_type")
    counted_by = (
        F.when(payment_type == rules.cash_label, "features")
        .when(payment_type == rules.net_rule_cash_label, "detector")
        .otherwise("neither")
    )
    return (
        lines.filter(equals_normalized(payment_type, rules.cash_label))
        .groupBy("store_id", "payment_type")
        .agg(
            counted_by.alias("counted_by"),
            F.count("*").alias("line_count"),
            F.count_if(matches_gross).alias("gross_count"),
            F.count_if(matches_net).alias("net_count"),
            F.count_if(matches_gross & matches_net).alias("both_count"),
        )
    )


def pattern_sketches(
    lines: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return match counts and mergeable HLL sketches of employees per pattern, store and month."""
    valid_lines = lines.dropna(
        subset=["employee_id", "store_id", "transaction_timestamp"]
    )
    return aggregate_by_month(
        pattern_matches(valid_lines, rules),
        ["pattern", "store_id"],
        F.count("*").alias("match_count"),
        F.hll_sketch_agg("employee_id", _SKETCH_BITS).alias("employee_sketch"),
    )


def roll_up_pattern_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`pattern_sketches` by store, month and chain, estimating distinct employees."""
    levels = {
        "store_month": ["store_id", "year_month"],
        "store": ["store_id"],
        "month": ["year_month"],
        "chain": [],
    }
    keys = ["pattern", "store_id", "year_month"]
    totals = sketches.groupingSets(
        [["pattern", *cols] for cols in levels.values()], *keys
    ).agg(
        F.lit(list(levels))[F.grouping_id().cast("int")].alias("rollup_level"),
        F.sum("match_count").alias("match_count"),
        F.hll_sketch_estimate(F.hll_union_agg("employee_sketch")).alias(
            "employee_estimate"
        ),
    )
    return totals.select(
        "pattern", "rollup_level", *keys[1:], "match_count", "employee_estimate"
    )
