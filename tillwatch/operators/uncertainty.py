"""Uncertainty estimates: bootstrap confidence intervals and cluster stability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.kmeans import MODEL_COLUMN
from tillwatch.functions.numeric import or_zero
from tillwatch.functions.reshape import aggregate_into_rows
from tillwatch.operators import clustering
from tillwatch.operators.evaluation import CONFUSION, detection_rates
from tillwatch.operators.peers import with_peer_comparisons
from tillwatch.operators.scoring import (
    HIGH,
    MODERATE,
    MONITOR,
    SCORE_DECIMALS,
    with_risk_score,
)
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTION_RATES, Settings


def detection_intervals(
    labelled: DataFrame,
    threshold: float,
    confidence: float = 0.95,
    num_replicates: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Estimate precision, recall and false-positive rate with employee-level bootstrap intervals.

    Uses the Poisson bootstrap: each employee gets a Poisson(1) weight. Employees with identical
    confusion counts are interchangeable, so a group of n shares one Poisson(n) draw. Resampling
    cost therefore depends on the number of months rather than the number of employees.
    """
    flagged = F.col("risk_score") >= threshold
    positive = F.col("label") == 1
    conditions = (
        flagged & positive,
        flagged & ~positive,
        ~flagged & positive,
        ~flagged & ~positive,
    )
    confusion_cols = list(CONFUSION)
    confusion_groups = (
        labelled.groupBy("employee_id")
        .agg(
            *(
                F.count_if(cond).alias(name)
                for name, cond in zip(confusion_cols, conditions, strict=True)
            )
        )
        .groupBy(*confusion_cols)
        .count()
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this partition's counts for each replicate. Replicate 0 is the observed data."""
        totals = np.zeros((len(confusion_cols), num_replicates + 1), dtype=np.int64)
        for batch in batches:
            for *counts, employee_count in zip(
                *batch.to_pydict().values(), strict=True
            ):
                draws = np.random.default_rng([seed, *counts]).poisson(
                    employee_count, num_replicates
                )
                totals += np.outer(counts, np.append(employee_count, draws))
        yield pa.record_batch(
            [np.arange(num_replicates + 1), *totals], ["replicate", *confusion_cols]
        )

    resampled = (
        confusion_groups.mapInArrow(
            resample, ", ".join(f"{n} bigint" for n in ["replicate", *confusion_cols])
        )
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in confusion_cols))
    )
    is_observed = F.col("replicate") == 0
    tail_prob = (1 - confidence) / 2
    aggregates = {
        name: {
            "estimate": or_zero(F.max(F.when(is_observed, rate))),
            "lower_bound": or_zero(F.percentile(F.when(~is_observed, rate), tail_prob)),
            "upper_bound": or_zero(
                F.percentile(F.when(~is_observed, rate), 1 - tail_prob)
            ),
        }
        for name, rate in detection_rates().items()
    }
    return aggregate_into_rows(resampled, "measure", aggregates)


def cluster_stability(
    features: DataFrame, fits: int = 10, settings: Settings = Settings()
) -> DataFrame:
    """Score each employee-month under several cluster fits that differ only in their random seed.

    Returns the min and max cluster risk and risk score, the number of fits per band, and
    ``band_changes``, which is true when the assigned band depends on the seed.
    """
    options = settings.clusters
    variants = [
        replace(options, starts=1, seed=options.seed + offset) for offset in range(fits)
    ]
    models = clustering.fit_variants(features, variants)
    peer_stats = with_peer_comparisons(
        features, zscores=EXCEPTION_RATES, percentiles=()
    )
    if models:
        per_fit = peer_stats.withColumn(
            MODEL_COLUMN, F.explode(F.lit(list(range(fits))))
        )
        clustered = clustering.assign_models(per_fit, models)
    else:
        clustered = clustering.with_clusters(peer_stats, None)
    band_count_cols = {
        f"{band.lower()}_fits": band for band in (MONITOR, MODERATE, HIGH)
    }
    return (
        with_risk_score(clustered, settings.weights, settings.bands, SCORE_DECIMALS)
        .groupBy(*EMPLOYEE_MONTH, "store_id")
        .agg(
            *(
                agg_func(name).alias(f"{agg_func.__name__}_{name}")
                for name in ("cluster_risk", "risk_score")
                for agg_func in (F.min, F.max)
            ),
            *(
                F.count_if(F.col("risk_flag") == band).alias(n)
                for n, band in band_count_cols.items()
            ),
        )
        .withColumn("band_changes", ~F.greatest(*band_count_cols).isin(0, fits))
    )
