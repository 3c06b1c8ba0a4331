"""Z-scores and percentiles relative to several definitions of a peer group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed import moments
from tillwatch.distributed.groups import with_group_statistics
from tillwatch.distributed.joins import join_lookup, join_summary
from tillwatch.distributed.quantiles import few_partials, sketch_cuts
from tillwatch.functions.calendar import is_calendar_month
from tillwatch.functions.numeric import (
    all_not_null,
    double_array,
    or_zero,
    bucket_index,
    zscore,
)
from tillwatch.functions.text import normalize_text
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTION_RATES,
    LATE_NIGHT_METRIC,
    PEER_METRICS,
)
from tillwatch.sources.workspace import materialize

# Number of hash buckets per store for the two-stage aggregation of colleague statistics.
_COLLEAGUE_BUCKETS = 16_384


def with_home_store(features: DataFrame, employees: DataFrame) -> DataFrame:
    """Join ``store_id`` from the employee master, unless the features already have the column."""
    if "store_id" in features.columns:
        return features
    return features.join(
        employees.select("employee_id", "store_id"), "employee_id", "left"
    )


def with_peer_statistics(
    rows: DataFrame,
    zscores: Sequence[str] = (),
    percentiles: Mapping[str, str] | None = None,
    peer_keys: Sequence[str] = ("store_id",),
    identity: Sequence[str] = EMPLOYEE_MONTH,
) -> DataFrame:
    """Compare each row with all rows that share its ``peer_keys``, itself included.

    Each metric in ``zscores`` gets ``_store_mean``, ``_store_std`` (sample standard deviation) and
    ``_zscore`` columns; the first two are 0 if undefined. ``percentiles`` maps output columns to
    the metrics they rank, using the average rank for ties. Null values are excluded from the
    statistics, and rows with a null key have no peer group.
    """
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp}
    aggregates = {
        f"_{stat}_{m}": func(m) for m in zscores for stat, func in agg_funcs.items()
    }
    has_peers = all_not_null(peer_keys)
    output_cols = {}
    for m in zscores:
        mean = moments.clamped_mean(f"_avg_{m}", f"_min_{m}", f"_max_{m}")
        output_cols[f"{m}_store_mean"] = F.when(has_peers, or_zero(mean))
        output_cols[f"{m}_store_std"] = F.when(has_peers, or_zero(f"_std_{m}"))
        output_cols[f"{m}_zscore"] = zscore(F.col(m), mean, f"_std_{m}")
    with_stats = with_group_statistics(
        rows, peer_keys, identity, aggregates, percentiles or {}
    )
    return with_stats.withColumns(output_cols).drop(*aggregates)


def with_peer_comparisons(
    features: DataFrame,
    zscores: Sequence[str] = PEER_METRICS,
    percentiles: Sequence[str] = PEER_METRICS,
    peer_keys: Sequence[str] = ("store_id",),
) -> DataFrame:
    """Add ``time_anomaly`` and peer statistics for the metrics present in ``features``.

    ``time_anomaly`` is the peer percentile of the late-night metric, or 0 if its column is missing.
    """
    percentile_cols = {
        f"{name}_percentile": name for name in percentiles if name in features.columns
    }
    if LATE_NIGHT_METRIC in features.columns:
        percentile_cols["time_anomaly"] = LATE_NIGHT_METRIC
    else:
        features = features.withColumn("time_anomaly", F.lit(0.0))
    zscore_metrics = [name for name in zscores if name in features.columns]
    return with_peer_statistics(features, zscore_metrics, percentile_cols, peer_keys)


def role_region_percentiles(
    features: DataFrame,
    employees: DataFrame,
    stores: DataFrame,
    metrics: Sequence[str] = EXCEPTION_RATES,
) -> DataFrame:
    """Compute each employee-month's percentiles within its role, region and month."""
    roles = employees.select(
        "employee_id", normalize_text("job_role").alias("peer_role")
    )
    regions = stores.select(
        "store_id", normalize_text("store_region").alias("peer_region")
    )
    dimension_cols = [*EMPLOYEE_MONTH, "peer_role", "peer_region"]
    enriched = join_lookup(features, regions, "store_id", EMPLOYEE_MONTH)
    enriched = enriched.join(roles, "employee_id", "left")
    percentiles = {f"{name}_percentile": name for name in metrics}
    peer_keys = ["peer_role", "peer_region", "year_month"]
    enriched = materialize(enriched.select(*dimension_cols, *metrics))
    aggregates = {"peer_count": F.count("*")}
    ranked = with_group_statistics(
        enriched, peer_keys, EMPLOYEE_MONTH, aggregates, percentiles
    )
    return ranked.select(*dimension_cols, "peer_count", *percentiles)


def approximate_chain_percentiles(
    features: DataFrame, metrics: Sequence[str], resolution: int = 500
) -> DataFrame:
    """Estimate each value's percentile over the whole table, to within about ``1 / resolution``.

    Rows are ranked against evenly spaced quantiles from a sketch, which avoids shuffling them.
    """
    sketches = (
        few_partials(features)
        .agg(
            *(
                F.struct(F.count(m), sketch_cuts(m, resolution)).alias(m)
                for m in metrics
            )
        )
        .first()
    )

    def estimate_percentile(metric: str) -> Column:
        value_count, cuts = sketches[metric]
        distinct_cuts, tie_counts = np.unique(cuts, return_counts=True)
        # Each bucket ranks half a tie count above the previous one; average ranks start at 0.5.
        cumulative_shares = (
            np.cumsum(np.append(0, np.repeat(tie_counts / 2, 2))) / resolution
        )
        bucket_percentiles = np.minimum(
            cumulative_shares + 0.5 / max(value_count, 1), 1.0
        )
        percentile = double_array(bucket_percentiles)[
            bucket_index(F.col(metric), distinct_cuts)
        ]
        return percentile.alias(f"{metric}_percentile")

    return features.select(*EMPLOYEE_MONTH, *map(estimate_percentile, metrics))


def volume_adjusted_rates(
    features: DataFrame,
    metrics: Sequence[str] = EXCEPTION_RATES,
    prior_lines: float = 50.0,
) -> DataFrame:
    """Shrink rates towards the store's pooled rate so low-volume months do not appear as outliers.

    ``_adjusted`` is the rate smoothed with ``prior_lines`` pseudo-observations at the pooled rate.
    ``_excess`` is the observed exception count minus the count expected at the pooled rate.
    """
    line_count = F.col("transaction_count")
    pooled_aggs, output_cols = [], []
    for metric in metrics:
        rate = F.col(metric)
        pooled_rate = F.col(f"{metric}_pooled")
        total_weight = F.sum(F.when(rate.isNotNull(), line_count))
        pooled_aggs.append(
            F.try_divide(F.sum(rate * line_count), total_weight).alias(
                f"{metric}_pooled"
            )
        )
        excess = (rate - pooled_rate) * line_count
        adjusted = pooled_rate + F.try_divide(excess, line_count + prior_lines)
        output_cols += [
            adjusted.alias(f"{metric}_adjusted"),
            excess.alias(f"{metric}_excess"),
        ]
    store_rates = features.groupBy("store_id").agg(*pooled_aggs)
    return join_summary(features, store_rates, "store_id").select(
        *EMPLOYEE_MONTH, "store_id", line_count, *output_cols
    )


def _peer_zscores(metrics: Sequence[str], least_peers: int) -> list[Column]:
    """Build z-score expressions from the moments in the ``<metric>_peers`` columns."""
    scores = []
    for metric in metrics:
        peer_stats = F.col(f"{metric}_peers")
        score = zscore(
            F.col(metric), peer_stats["mean"], moments.sample_stddev(peer_stats)
        )
        scores.append(
            F.when(peer_stats["n"] >= least_peers, score).alias(f"{metric}_zscore")
        )
    return scores


def point_in_time_zscores(
    features: DataFrame, metrics: Sequence[str] = EXCEPTION_RATES
) -> DataFrame:
    """Compute z-scores against store history through each row's month, avoiding look-ahead bias."""
    valid_features = features.filter(is_calendar_month("year_month"))
    monthly_stats = valid_features.groupBy("store_id", "year_month").agg(
        *(moments.aggregate_moments(metric).alias(metric) for metric in metrics)
    )
    window = Window.partitionBy("store_id").orderBy("year_month")
    history = moments.with_cumulative_moments(
        monthly_stats, {f"{m}_peers": m for m in metrics}, window
    ).drop(*metrics)
    return join_summary(valid_features, history, ["store_id", "year_month"]).select(
        *EMPLOYEE_MONTH, "store_id", *_peer_zscores(metrics, least_peers=1)
    )


def colleague_only_zscores(
    features: DataFrame, metrics: Sequence[str] = EXCEPTION_RATES
) -> DataFrame:
    """Compute leave-one-out z-scores per store, so employees cannot inflate their own baseline.

    Subtracting an employee from the store totals would leave floating-point error. Instead, merge
    the moments of the other employees in the same hash bucket with those of all other buckets.
    """
    bucket = F.pmod(F.xxhash64("employee_id"), _COLLEAGUE_BUCKETS).alias("bucket")
    bucketed = features.filter(F.isnotnull("store_id")).select("*", bucket)
    moment_aggs = [
        moments.aggregate_moments(metric).alias(metric) for metric in metrics
    ]
    employee_stats = bucketed.groupBy("store_id", "bucket", "employee_id").agg(
        F.lit(1).alias("staff"), *moment_aggs
    )
    bucket_stats = bucketed.groupBy("store_id", "bucket").agg(
        F.count_distinct("employee_id").alias("staff"), *moment_aggs
    )
    same_bucket = _leave_one_out_summaries(
        employee_stats, ["store_id", "bucket"], "employee_id", metrics, "near"
    )
    other_buckets = _leave_one_out_summaries(
        bucket_stats, ["store_id"], "bucket", metrics, "far"
    )
    colleague_stats = same_bucket.join(other_buckets, ["store_id", "bucket"]).select(
        "store_id",
        "employee_id",
        (F.col("staff_near") + F.col("staff_far")).alias("colleague_count"),
        *(
            moments.merge_moments(F.col(f"{m}_near"), F.col(f"{m}_far")).alias(
                f"{m}_peers"
            )
            for m in metrics
        ),
    )
    return features.join(colleague_stats, ["store_id", "employee_id"], "left").select(
        *EMPLOYEE_MONTH,
        "store_id",
        or_zero("colleague_count").alias("colleague_count"),
        *_peer_zscores(metrics, least_peers=2),
    )


def _leave_one_out_summaries(
    partials: DataFrame,
    keys: Sequence[str],
    member_col: str,
    metrics: Sequence[str],
    suffix: str,
) -> DataFrame:
    """For each row, return the staff count and merged moments of the other rows in its group."""
    window = Window.partitionBy(*keys)
    for side, order in (("before", F.asc(member_col)), ("after", F.desc(member_col))):
        output_cols = {f"{metric}_{side}": metric for metric in metrics}
        partials = moments.with_cumulative_moments(
            partials, output_cols, window.orderBy(order), include_own=False
        )
    return partials.select(
        *keys,
        member_col,
        (F.sum("staff").over(window) - F.col("staff")).alias(f"staff_{suffix}"),
        *(
            moments.merge_moments(F.col(f"{m}_before"), F.col(f"{m}_after")).alias(
                f"{m}_{suffix}"
            )
            for m in metrics
        ),
    )


def store_baselines(
    features: DataFrame, metrics: Sequence[str] = EXCEPTION_RATES
) -> DataFrame:
    """Aggregate each metric's moments per store, as a baseline for scoring new rows."""
    return features.groupBy("store_id").agg(
        *(
            moments.aggregate_moments(metric).alias(f"{metric}_peers")
            for metric in metrics
        )
    )


def baseline_zscores(metrics: Sequence[str] = EXCEPTION_RATES) -> list[Column]:
    """Build z-score expressions for rows already joined to :func:`store_baselines`."""
    return _peer_zscores(metrics, least_peers=1)
