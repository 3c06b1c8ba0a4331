"""Data quality metrics for job inputs and outputs, collected without additional scans."""

from __future__ import annotations

from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.settings import EXCEPTION_RATES

QUALITY_METRICS = ("row_count", "unknown_ids", "unknown_rates", "impossible_rates")

_IDS = ("employee_id", "pos_terminal_id", "store_id")

MetricsByTable = dict[str, dict[str, int]]


class QualityObserver:
    """Collects :data:`QUALITY_METRICS` per table without triggering extra Spark jobs.

    The metrics count total rows, rows with a null ID, rows with a null exception rate, and rows
    with an exception rate outside [0, 1]. Spark double-counts tasks that are rerun after losing
    shuffle output, so the metrics are for reporting only and no result depends on them.
    """

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """Attach an observation. The first action collects the metrics, so it must scan all rows."""
        self._observations[name] = Observation()
        return df.observe(
            self._observations[name], *_quality_metric_columns(df.columns)
        )

    def readings(self) -> MetricsByTable:
        """Return the metrics by table. Call after an action has run on every observed DataFrame.

        A table is omitted if Spark pruned its scan from the plan, as happens when one side of a
        join is empty.
        """
        metrics_by_table = {
            name: _get_observed_metrics(observation)
            for name, observation in self._observations.items()
        }
        return {
            name: metrics
            for name, metrics in sorted(metrics_by_table.items())
            if metrics
        }


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError:
        # A pruned scan produces a row without a schema, which PySpark cannot convert.
        return {}


def _quality_metric_columns(columns: list[str]) -> list[Column]:
    id_cols, rate_cols = (
        [F.col(name) for name in names if name in columns]
        for names in (_IDS, EXCEPTION_RATES)
    )
    quality_checks = (
        map(F.isnull, id_cols),
        map(F.isnull, rate_cols),
        (~rate.between(0, 1) for rate in rate_cols),
    )
    counts = [
        F.count("*"),
        *(
            F.count_if(reduce(or_, predicates, F.lit(False)))
            for predicates in quality_checks
        ),
    ]
    return [
        count.alias(name) for name, count in zip(QUALITY_METRICS, counts, strict=True)
    ]
