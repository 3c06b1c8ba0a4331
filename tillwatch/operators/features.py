"""Aggregation of sale lines into monthly and daily features for employees and terminals.

Sale lines are by far the largest input. Every operator here reduces them with a partial aggregate
immediately after the scan, so windows and joins process only one row per key and month or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions import signals
from tillwatch.functions.calendar import month_label, month_start
from tillwatch.functions.numeric import clip_lower, flag, or_zero, strict_sum
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS, FeatureRules
from tillwatch.sources import schemas
from tillwatch.sources.csv_files import quoted
from tillwatch.sources.readers import require_columns
from tillwatch.sources.workspace import materialize

# Additive measures per employee-month, in stored column order.
MEASURES = (
    "refund_count",
    "void_count",
    "override_count",
    "transaction_count",
    "cash_count",
    "refund_no_receipt_count",
    "high_discount_cash_count",
    "sum_discount_pct",
    "total_final_price",
    "total_discount",
    "late_night_count",
    "high_risk_refund_count",
)

ROLLING_PREFIX = "rolling90_"


def line_signals(rules: FeatureRules = FeatureRules()) -> list[Column]:
    """Return aliased columns for a sale line's month, discount ratio and 0/1 risk signals."""
    conditions = {
        "is_late_night": signals.is_late_night(rules),
        "is_high_risk_item": signals.is_high_value(rules),
        "is_cash": signals.is_cash(rules),
        **signals.pattern_conditions(rules),
        "high_risk_refund": signals.is_high_value_refund(rules),
    }
    return [
        month_label("transaction_timestamp").alias("year_month"),
        signals.gross_discount_share().alias("discount_pct"),
        *(flag(condition).alias(name) for name, condition in conditions.items()),
    ]


def aggregate_by_month(
    lines: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate batch or streaming sale lines by ``keys`` and ``year_month``."""
    month = month_start("transaction_timestamp").alias("year_month")
    grouped = lines.groupBy(*keys, month).agg(*aggregates)
    return grouped.withColumn("year_month", month_label("year_month"))


def measure_aggregates(
    rules: FeatureRules = FeatureRules(), measures: Sequence[str] = MEASURES
) -> list[Column]:
    """Return aggregate expressions that compute the given measures from sale lines.

    Sums of flags or amounts are null if any input is null. Signal counts exclude lines whose
    condition evaluates to null.
    """
    definitions = {
        **{f"{name}_count": strict_sum(f"{name}_flag") for name in EXCEPTIONS},
        **{
            f"{n}_count": F.count_if(condition)
            for n, condition in signals.pattern_conditions(rules).items()
        },
        "transaction_count": F.count("*"),
        "cash_count": F.count_if(signals.is_cash(rules)),
        "late_night_count": F.count_if(signals.is_late_night(rules)),
        "high_risk_refund_count": F.count_if(signals.is_high_value_refund(rules)),
        "sum_discount_pct": strict_sum(signals.gross_discount_share()),
        "total_final_price": strict_sum("final_price"),
        "total_discount": strict_sum("discount_amount"),
    }
    return [definitions[name].alias(name) for name in measures]


def aggregate_employee_months(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate sale lines by employee and month, excluding null employee ids."""
    return aggregate_by_month(
        lines.filter(F.isnotnull("employee_id")), ["employee_id"], *aggregates
    )


def monthly_measures(
    lines: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Compute all measures per non-null employee and month. Spark prunes unused measures."""
    return aggregate_employee_months(lines, *measure_aggregates(rules))


def with_rates(monthly: DataFrame) -> DataFrame:
    """Add rates and averages by dividing measures by the monthly line or refund count."""
    line_count = F.col("transaction_count")
    refund_count = clip_lower(F.col("refund_count"), 1)
    return monthly.withColumns(
        {
            **{
                f"{name}_rate": F.col(f"{name}_count") / line_count
                for name in EXCEPTIONS
            },
            "avg_discount_pct": F.col("sum_discount_pct") / line_count,
            "cash_rate": F.col("cash_count") / line_count,
            "no_receipt_refund_rate": or_zero(
                F.col("refund_no_receipt_count") / refund_count
            ),
            "high_discount_cash_rate": F.col("high_discount_cash_count") / line_count,
            "avg_transaction_value": F.col("total_final_price") / line_count,
            "late_night_txn_pct": F.col("late_night_count") / line_count,
            "transaction_frequency": line_count,
            "high_risk_sku_refund_ratio": F.col("high_risk_refund_count")
            / refund_count,
        }
    )


def recent_months_window(months: int) -> WindowSpec:
    """Return a window of an employee's last ``months`` active months up to this one, ignoring gaps."""
    return (
        Window.partitionBy("employee_id")
        .orderBy("year_month")
        .rowsBetween(1 - months, 0)
    )


def with_rolling_sums(
    monthly: DataFrame,
    months: int = FeatureRules.rolling_months,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add a rolling sum of each measure over the recent months, ignoring nulls."""
    window = recent_months_window(months)
    return monthly.withColumns(
        {ROLLING_PREFIX + m: F.sum(m).over(window) for m in measures}
    )


def with_master_attributes(
    rows: DataFrame, employees: DataFrame, stores: DataFrame
) -> DataFrame:
    """Join all employee and home store columns, dropping rows that lack either match.

    Overlapping column names get the suffix ``_x`` on the left and ``_y`` on the right. The two
    master tables are joined first, so the wide monthly rows are never shuffled by store.
    """
    overlap = (set(rows.columns) & set(employees.columns)) - {"employee_id"}
    rows = _add_column_suffix(rows, overlap, "_x")
    employees = _add_column_suffix(employees, overlap, "_y")
    overlap = ({*rows.columns, *employees.columns} & set(stores.columns)) - {"store_id"}
    stores = _add_column_suffix(stores, overlap, "_y")
    column_order = [
        *employees.columns,
        *(name for name in stores.columns if name != "store_id"),
    ]
    master_data = employees.join(stores, "store_id").select(*map(quoted, column_order))
    return _add_column_suffix(rows.join(master_data, "employee_id"), overlap, "_x")


def _add_column_suffix(rows: DataFrame, names: set[str], suffix: str) -> DataFrame:
    return rows.withColumnsRenamed({name: name + suffix for name in sorted(names)})


def employee_features(
    lines: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Build the full feature table: measures, rates, rolling sums and master attributes."""
    require_columns(lines, schemas.SALE_LINES.name, schemas.FEATURE_INPUT_COLUMNS)
    return (
        monthly_measures(lines, rules)
        .transform(with_rates)
        .transform(with_rolling_sums, rules.rolling_months)
        .transform(with_master_attributes, employees, stores)
    )


def upsert_employee_months(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``archive`` by employee and month.

    Updates are aligned to the archive schema, with nulls for missing columns, and materialised once.
    """
    aligned = materialize(updates.to(archive.schema))
    return aligned.unionByName(archive.join(aligned, list(EMPLOYEE_MONTH), "left_anti"))


def rolling_rates(
    monthly: DataFrame, months: int = FeatureRules.rolling_months
) -> DataFrame:
    """Compute rolling exception rates, using only months with a non-null count."""
    window = recent_months_window(months)

    def compute_rate(count_column: str) -> Column:
        valid_line_count = F.when(F.isnotnull(count_column), F.col("transaction_count"))
        return F.sum(count_column).over(window) / F.sum(valid_line_count).over(window)

    return monthly.select(
        "employee_id",
        "year_month",
        F.count("*").over(window).cast("int").alias("window_months"),
        F.first("year_month").over(window).alias("window_first_month"),
        F.sum("transaction_count").over(window).alias("window_lines"),
        *(
            compute_rate(f"{name}_count").alias(f"rolling_{name}_rate")
            for name in EXCEPTIONS
        ),
    )


def aggregate_trailing_days(lines: DataFrame, days: int = 30) -> DataFrame:
    """Compute features over the trailing ``days`` calendar days for each employee and day worked."""
    daily = (
        lines.dropna(subset=["employee_id", "transaction_timestamp"])
        .groupBy(
            "employee_id", F.to_date("transaction_timestamp").alias("business_date")
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(signals.is_refund_no_receipt()).alias("no_receipt"),
            *signals.exception_counts(),
        )
    )
    by_day = Window.partitionBy("employee_id").orderBy(F.unix_date("business_date"))
    window = by_day.rangeBetween(1 - days, 0)
    line_count = F.sum("lines").over(window)
    return daily.select(
        "employee_id",
        "business_date",
        line_count.alias("transaction_count"),
        *(
            (F.sum(f"{n}_count").over(window) / line_count).alias(f"{n}_rate")
            for n in EXCEPTIONS
        ),
        F.sum("no_receipt").over(window).alias("refund_no_receipt_count"),
        F.count("*").over(window).cast("int").alias("active_days"),
    )


def terminal_features(lines: DataFrame) -> DataFrame:
    """Compute the most frequent store, employee count and exception rates per terminal and month."""
    group_keys = ["pos_terminal_id", "year_month"]
    base_counts = aggregate_by_month(
        lines.filter(F.isnotnull("pos_terminal_id")),
        ["pos_terminal_id", "store_id", "employee_id"],
        F.count("*").alias("lines"),
        *(strict_sum(f"{name}_flag").alias(name) for name in EXCEPTIONS),
    )
    # Compute store and employee subtotals in one scan. Each grouping set counts every line once.
    subtotals = base_counts.groupingSets(
        [[*group_keys, "store_id"], [*group_keys, "employee_id"]],
        *group_keys,
        "store_id",
        "employee_id",
    ).agg(
        (F.grouping("store_id") == 0).alias("by_store"),
        *(strict_sum(name).alias(name) for name in ("lines", *EXCEPTIONS)),
    )

    def sum_over_stores(name: str) -> Column:
        return strict_sum(F.when(F.col("by_store"), F.col(name)).otherwise(0))

    store_sort_key = F.when(
        F.isnotnull("store_id"), F.struct(-F.col("lines"), "store_id")
    )
    return subtotals.groupBy(*group_keys).agg(
        F.min(store_sort_key)["store_id"].alias("store_id"),
        sum_over_stores("lines").alias("transaction_count"),
        F.count("employee_id").alias("employee_count"),
        *(
            (sum_over_stores(name) / sum_over_stores("lines")).alias(f"{name}_rate")
            for name in EXCEPTIONS
        ),
    )
