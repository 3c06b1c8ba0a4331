"""Detection delay between the start of a confirmed fraud and its first alert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.calendar import month_number
from tillwatch.functions.reshape import labelled_struct_array
from tillwatch.operators.labels import (
    get_confirmed_fraud_types,
    normalize_fraud_periods,
)
from tillwatch.operators.scoring import HIGH


def detection_delay(
    flagged: DataFrame, labels: DataFrame, periods: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return total, observed and detected offenders and delay statistics per fraud type and rule.

    ``rules`` maps rule names to risk band columns of the ``flagged`` employee-months. Only months
    within an offender's fraud periods count. Delay is in months from the earliest period's start.
    """
    fraud_periods = normalize_fraud_periods(periods)
    month = F.col("month")
    first_alerts = (
        F.min(F.when(F.col(band) == HIGH, month)).alias(band) for band in rules.values()
    )
    observed = (
        flagged.withColumn("month", month_number("year_month"))
        .join(fraud_periods, "employee_id")
        .filter("month BETWEEN first AND coalesce(last, month)")
        .groupBy("employee_id")
        .agg(F.count("*").alias("covered_months"), *first_alerts)
        .join(
            fraud_periods.groupBy("employee_id").agg(F.min("first").alias("began")),
            "employee_id",
        )
    )
    delays = {
        rule: {"delay": F.col(band) - F.col("began")} for rule, band in rules.items()
    }
    return (
        get_confirmed_fraud_types(labels)
        .join(observed, "employee_id", "left")
        .select(
            "fraud_type",
            "covered_months",
            F.inline(labelled_struct_array("flag_rule", delays)),
        )
        .groupBy("fraud_type", "flag_rule")
        .agg(
            F.count("*").alias("offenders"),
            F.count("covered_months").alias("observed"),
            F.count("delay").alias("detected"),
            F.avg("delay").alias("mean_delay"),
            F.median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
