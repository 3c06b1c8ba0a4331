"""Outlier detection using z-score, interquartile range (IQR) and percentile rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.groups import HotGroups, RegularGroups, split_hot_groups
from tillwatch.distributed.joins import broadcast_if_small
from tillwatch.distributed.quantiles import (
    SKETCH_ACCURACY,
    exact_quantiles,
    few_partials,
)
from tillwatch.functions.calendar import is_calendar_month
from tillwatch.functions.numeric import flag, or_zero, zscore
from tillwatch.functions.reshape import aggregate_into_rows, labelled_struct_array
from tillwatch.operators.peers import with_peer_comparisons, with_peer_statistics
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTION_RATES,
    PEER_METRICS,
    OutlierRules,
)
from tillwatch.sources.workspace import materialize

OUTLIER_RULES = ("z", "iqr", "pct")

_QUARTILE_PROBABILITIES = (0.25, 0.75)


def _tukey_fences(q1: Column, q3: Column, rules: OutlierRules) -> dict[str, Column]:
    margin = (q3 - q1) * rules.fence_multiplier
    return {"q1": q1, "q3": q3, "lower_fence": q1 - margin, "upper_fence": q3 + margin}


def exact_fences(
    features: DataFrame,
    metrics: Sequence[str],
    rules: OutlierRules = OutlierRules(),
    sketches: DataFrame | None = None,
) -> dict[str, dict[str, Column]]:
    """Return each metric's exact global quartiles and Tukey fences as constant columns.

    Passing precomputed ``sketches`` from a feature store saves up to two scans.
    """
    quantiles = exact_quantiles(
        features, metrics, _QUARTILE_PROBABILITIES, sketches=sketches
    )
    return {
        metric: _tukey_fences(
            *(F.lit(value).cast("double") for value in quartiles), rules
        )
        for metric, quartiles in quantiles.items()
    }


def with_outlier_flags(
    df: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Add 0/1 outlier flags for every metric that has a ``_zscore`` column.

    ``_outlier_z`` marks an absolute z-score above the limit, ``_outlier_iqr`` a value outside the
    chain-wide fences and ``_outlier_pct`` a peer percentile above the threshold. A rule is skipped
    if its input column is missing.
    """
    metrics = [c.removesuffix("_zscore") for c in df.columns if c.endswith("_zscore")]
    fences = exact_fences(df, [m for m in metrics if m in df.columns], rules)
    return df.withColumns(_outlier_flags(df.columns, metrics, fences, rules))


def flag_outliers(
    features: DataFrame,
    metrics: Sequence[str] = PEER_METRICS,
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Compare the available metrics against store peers and apply all three outlier rules."""
    metrics = [metric for metric in metrics if metric in features.columns]
    fences = exact_fences(features, metrics, rules)
    peer_stats = with_peer_statistics(
        features, metrics, {f"{m}_percentile": m for m in metrics}
    )
    return peer_stats.withColumns(
        _outlier_flags(peer_stats.columns, metrics, fences, rules)
    )


def peer_outlier_table(
    features: DataFrame,
    rules: OutlierRules = OutlierRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the columns added by :func:`flag_outliers`, plus ``time_anomaly``."""
    metrics = [metric for metric in PEER_METRICS if metric in features.columns]
    fences = exact_fences(features, metrics, rules, sketches)
    peer_stats = with_peer_comparisons(features)
    return peer_stats.withColumns(
        _outlier_flags(peer_stats.columns, metrics, fences, rules)
    )


def flagged_values(flagged: DataFrame) -> DataFrame:
    """Unpivot to one row per flagged employee-month and metric, with its peer statistics."""
    flag_cols = [f"outlier_{rule}" for rule in OUTLIER_RULES]
    fields = {
        metric: {
            "store_id": F.col("store_id"),
            "metric_value": F.col(metric),
            **{
                name: F.col(f"{metric}_{name}")
                for name in ("zscore", "percentile", *flag_cols)
            },
        }
        for metric in PEER_METRICS
        if metric in flagged.columns
    }
    unpivoted = flagged.select(
        *EMPLOYEE_MONTH, F.inline(labelled_struct_array("metric", fields))
    )
    return unpivoted.filter(F.greatest(*flag_cols) == 1)


def _outlier_flags(
    columns: Sequence[str],
    metrics: Sequence[str],
    fences: Mapping[str, Mapping[str, Column]],
    rules: OutlierRules,
) -> dict[str, Column]:
    checks = {}
    for metric in metrics:
        checks[f"{metric}_outlier_z"] = F.abs(f"{metric}_zscore") > rules.z_limit
        if fence := fences.get(metric):
            in_range = F.col(metric).between(fence["lower_fence"], fence["upper_fence"])
            checks[f"{metric}_outlier_iqr"] = ~in_range
        if f"{metric}_percentile" in columns:
            checks[f"{metric}_outlier_pct"] = (
                F.col(f"{metric}_percentile") > rules.top_percentile
            )
    return {name: flag(condition) for name, condition in checks.items()}


def quartile_fences(
    features: DataFrame,
    metrics: Sequence[str] = PEER_METRICS,
    rules: OutlierRules = OutlierRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return one row per metric with exact quartiles, fences and outlier counts on each side."""
    aggregations = {
        metric: {
            "value_count": F.count(metric),
            **fence,
            "below_count": F.count_if(F.col(metric) < fence["lower_fence"]),
            "above_count": F.count_if(F.col(metric) > fence["upper_fence"]),
        }
        for metric, fence in exact_fences(features, metrics, rules, sketches).items()
    }
    return aggregate_into_rows(features, "metric", aggregations)


def approximate_quartile_fences(
    features: DataFrame,
    metrics: Sequence[str] = PEER_METRICS,
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Estimate quartiles and fences in a single scan, with quartile rank error at most 0.0005."""
    aggregations = {
        metric: {
            "value_count": F.count(metric),
            "quartiles": F.percentile_approx(
                metric, list(_QUARTILE_PROBABILITIES), SKETCH_ACCURACY
            ),
        }
        for metric in metrics
    }
    fences = _tukey_fences(F.col("quartiles")[0], F.col("quartiles")[1], rules)
    quartile_stats = aggregate_into_rows(few_partials(features), "metric", aggregations)
    return quartile_stats.withColumns(fences).drop("quartiles")


def store_outliers(
    df: DataFrame,
    metric: str,
    id_cols: Sequence[str],
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Return each store's z-score outliers, with ``store_mean``, ``store_std`` and ``zscore``."""
    renames = {
        f"{metric}_{name}": name for name in ("store_mean", "store_std", "zscore")
    }
    peer_stats = with_peer_statistics(materialize(df), [metric], identity=id_cols)
    outliers = peer_stats.withColumnsRenamed(renames).filter(
        F.abs("zscore") > rules.z_limit
    )
    return outliers.select(*df.columns, *renames.values())


def terminal_outliers(
    feed: DataFrame,
    metrics: Sequence[str] = EXCEPTION_RATES,
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Return terminal-months that are z-score outliers within their store, one row per metric.

    Negative rates are sentinel values and are excluded. Restated months are deduplicated by
    averaging their distinct values.
    """
    keys = ["pos_terminal_id", "store_id", "year_month"]
    values = materialize(
        feed.dropna(subset=keys)
        .unpivot(keys, list(metrics), "metric", "value")
        .filter(F.col("value") >= 0)
        .groupBy(*keys, "metric")
        .agg(F.expr("avg(DISTINCT value)").alias("value"))
    )
    peer_stats = with_peer_statistics(
        values, ["value"], None, ["store_id", "metric"], keys
    )
    return peer_stats.filter(F.abs("value_zscore") > rules.z_limit).select(
        *keys,
        "metric",
        F.col("value").alias("metric_value"),
        *(
            F.col(f"value_{name}").alias(name)
            for name in ("store_mean", "store_std", "zscore")
        ),
    )


def _exceeds_zscore_limit(score: Column, rules: OutlierRules) -> Column:
    """Return whether the absolute z-score exceeds the limit by more than floating-point noise."""
    return (F.abs(score) > rules.z_limit) & (F.round(F.abs(score), 6) > rules.z_limit)


def own_history_shifts(
    features: DataFrame,
    metrics: Sequence[str] = EXCEPTION_RATES,
    min_history: int = 6,
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Return monthly metrics that are z-score outliers against the employee's prior months.

    Each window partition has one row per month, which bounds its size for any employee.
    """
    by_employee = Window.partitionBy("employee_id").orderBy("year_month")
    history_window = by_employee.rowsBetween(Window.unboundedPreceding, -1)
    history_stats = {
        metric: {
            "metric_value": F.col(metric),
            "history_count": F.count(metric).over(history_window),
            "history_mean": F.avg(metric).over(history_window),
            "history_std": F.stddev_samp(metric).over(history_window),
        }
        for metric in metrics
    }
    return (
        features.filter(is_calendar_month("year_month"))
        .select(
            *EMPLOYEE_MONTH,
            labelled_struct_array("metric", history_stats).alias("rows"),
        )
        .select(*EMPLOYEE_MONTH, F.inline("rows"))
        .withColumn(
            "zscore",
            zscore(F.col("metric_value"), F.col("history_mean"), "history_std"),
        )
        .filter(
            (F.col("history_count") >= min_history)
            & _exceeds_zscore_limit(F.col("zscore"), rules)
        )
    )


def trimmed_baselines(
    features: DataFrame,
    metrics: Sequence[str] = EXCEPTION_RATES,
    max_passes: int = 10,
    rules: OutlierRules = OutlierRules(),
) -> DataFrame:
    """Compute each store's mean and standard deviation after iterative sigma clipping."""
    store_metrics = features.filter(F.isnotnull("store_id")).select(
        "store_id", *metrics
    )
    regular_groups, hot_groups = split_hot_groups(store_metrics, ["store_id"], metrics)
    trimmed = _trim_with_windows(regular_groups, metrics, max_passes, rules)
    if hot_groups:
        trimmed = trimmed.unionByName(
            _trim_with_scans(hot_groups, metrics, max_passes, rules)
        )
    return trimmed.fillna({"kept_std": 0.0})


def _trim_with_windows(
    stores: RegularGroups, metrics: Sequence[str], max_passes: int, rules: OutlierRules
) -> DataFrame:
    """Trim outliers with window functions, sharing one shuffle across all passes.

    Passes after convergence are no-ops, so the result is the same as with early stopping.
    """
    df = stores.rows.withColumns(
        {f"_out_{m}": F.lit(None).cast("int") for m in metrics}
    )
    statistics, checks = {}, {}
    for m in metrics:
        inlier = F.when(F.isnull(f"_out_{m}"), F.col(m))
        statistics |= {f"_mean_{m}": F.avg(inlier), f"_std_{m}": F.stddev_samp(inlier)}
        checks[f"_out_{m}"] = _exceeds_zscore_limit(
            zscore(inlier, F.col(f"_mean_{m}"), f"_std_{m}"), rules
        )
    for pass_num in range(1, max_passes + 1):
        updates = {
            name: F.coalesce(name, F.when(cond, pass_num))
            for name, cond in checks.items()
        }
        df = (
            stores.with_statistics(df, statistics, {})
            .withColumns(updates)
            .drop(*statistics)
        )

    value = F.col("value")
    removal_pass = F.col("removed_in")
    fields = {m: {"value": F.col(m), "removed_in": F.col(f"_out_{m}")} for m in metrics}
    inlier_value = F.when(removal_pass.isNull(), value)
    return (
        df.select("store_id", F.inline(labelled_struct_array("metric", fields)))
        .filter(value.isNotNull())
        .groupBy("store_id", "metric")
        .agg(
            or_zero(F.max(removal_pass)).alias("rounds"),
            F.count(inlier_value).alias("kept_count"),
            F.count(removal_pass).alias("removed_count"),
            F.avg(inlier_value).alias("kept_mean"),
            F.stddev_samp(inlier_value).alias("kept_std"),
        )
    )


def _trim_with_scans(
    stores: HotGroups, metrics: Sequence[str], max_passes: int, rules: OutlierRules
) -> DataFrame:
    """Trim outliers in hot groups with one scan per pass, stopping early on convergence.

    Inliers always form a contiguous range, so the state between passes is one row per store and
    metric. The raw values are never shuffled.
    """
    keys = ["store_id", "metric"]
    value = F.col("value")
    values = (
        materialize(stores.rows)
        .unpivot("store_id", list(metrics), "metric", "value")
        .dropna()
    )

    def summarize(df: DataFrame, inlier: Column, rounds: Column) -> DataFrame:
        return materialize(
            df.groupBy(*keys).agg(
                rounds.alias("rounds"),
                F.count(inlier).alias("kept_count"),
                F.count_if(inlier.isNull()).alias("removed_count"),
                F.avg(inlier).alias("kept_mean"),
                F.stddev_samp(inlier).alias("kept_std"),
                F.min(inlier).alias("lowest"),
                F.max(inlier).alias("highest"),
            )
        )

    is_outlier = _exceeds_zscore_limit(
        zscore(value, F.col("kept_mean"), "kept_std"), rules
    )
    inlier = F.when(
        value.between(F.col("lowest"), F.col("highest")) & ~is_outlier, value
    )
    rounds = F.max("rounds") + flag(F.count(inlier) < F.max("kept_count"))
    state = summarize(values, value, F.lit(0))
    for pass_num in range(1, max_passes + 1):
        bounds = broadcast_if_small(state, stores.group_count * len(metrics))
        state = summarize(values.join(bounds, keys), inlier, rounds)
        if state.filter(F.col("rounds") == pass_num).isEmpty():
            break
    return state.drop("lowest", "highest")
