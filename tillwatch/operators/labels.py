"""Clean manually maintained investigation labels and join them without duplicating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwatch.functions.calendar import month_number

FOLDS = 5


def has_usable_labels(labels: DataFrame | None) -> bool:
    """Return whether labels are provided and have the columns required for evaluation."""
    return labels is not None and {"employee_id", "ground_truth"} <= set(labels.columns)


def filter_confirmed(labels: DataFrame) -> DataFrame:
    """Filter labels to confirmed cases with a non-null ``employee_id``."""
    return labels.filter((F.col("ground_truth") == 1) & F.isnotnull("employee_id"))


def get_confirmed_fraud_types(labels: DataFrame) -> DataFrame:
    """Return distinct, non-null (``employee_id``, ``fraud_type``) pairs for confirmed cases."""
    if "fraud_type" not in labels.columns:
        labels = labels.withColumn("fraud_type", F.lit(None).cast("string"))
    return (
        filter_confirmed(labels).select("employee_id", "fraud_type").dropna().distinct()
    )


def offenders(labels: DataFrame) -> DataFrame:
    """Return one row per employee with a confirmed case, with ``label`` set to 1."""
    return (
        filter_confirmed(labels)
        .select("employee_id", F.lit(1).alias("label"))
        .distinct()
    )


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` to employees or employee-months: 1 for offenders, else 0.

    Cleared, open and unlabelled employees all get 0. Duplicate labels do not fan out the join.
    """
    return df.join(offenders(labels), "employee_id", "left").fillna({"label": 0})


def normalize_fraud_periods(periods: DataFrame) -> DataFrame:
    """Return each employee's distinct fraud periods as ``first`` and ``last`` month numbers.

    A null ``last`` means open-ended. Periods with no start, or that end before it, are dropped.
    """
    first, last = (
        F.year(name) * 12 + F.month(name) for name in ("first_month", "last_month")
    )
    intervals = periods.select("employee_id", first.alias("first"), last.alias("last"))
    return intervals.filter("first <= coalesce(last, first)").distinct()


def with_period_label(
    monthly_df: DataFrame, labels: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add ``label`` to employee-months: 1 within an offender's fraud period, else 0.

    Only the longest period per start month is kept, which bounds the size of each offender's
    period array. The employee-months are then joined to one row per offender.
    """
    latest_end = F.when(F.count("last") == F.count("*"), F.max("last")).alias("last")
    offender_periods = (
        normalize_fraud_periods(periods)
        .join(offenders(labels), "employee_id", "left_semi")
        .groupBy("employee_id", "first")
        .agg(latest_end)
        .groupBy("employee_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    )
    month = month_number("year_month")
    in_range = F.exists(
        "_spans", lambda p: month.between(p["first"], F.coalesce(p["last"], month))
    )
    joined = monthly_df.join(offender_periods, "employee_id", "left")
    return joined.withColumn("label", F.when(in_range, 1).otherwise(0)).drop("_spans")


def assign_fold(df: DataFrame, folds: int = FOLDS) -> Column:
    """Assign cross-validation folds by ``employee_id``, so each employee is in only one fold."""
    is_integral = isinstance(df.schema["employee_id"].dataType, IntegralType)
    fold_key = F.col("employee_id") if is_integral else F.xxhash64("employee_id")
    return F.pmod(fold_key, F.lit(folds)).cast("int")
