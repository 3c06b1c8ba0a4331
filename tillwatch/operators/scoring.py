"""Risk scores, bands and reason codes for employees and terminals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.centroids import NEUTRAL_RISK
from tillwatch.functions.numeric import clip_upper, or_zero
from tillwatch.operators.peers import with_peer_comparisons
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTION_RATES,
    EXCEPTIONS,
    PATTERN_COUNTS,
    Bands,
    TerminalWeights,
    Weights,
)

# Components of the employee score, in tie-break order for the reason code.
COMPONENTS = (*EXCEPTIONS, "cluster", "time")

# The z-score at which a component is capped, and the exclusive upper bound of the bands.
Z_CAP = 3.0
MAX_SCORE = 100.0

# Compare scores with thresholds at this precision so floating-point error cannot break ties.
SCORE_DECIMALS = 6
_POINTS_TOLERANCE = 1e-9

HIGH = "High"
MODERATE = "Moderate"
MONITOR = "Monitor"
UNSCORED = "Unscored"


def _total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def score_band(
    score: Column, moderate_threshold: Column | float, high_threshold: Column | float
) -> Column:
    """Map a score to its band without checking the score range. Returns null for a null score."""
    elevated_band = F.when(score >= high_threshold, HIGH).when(
        score >= moderate_threshold, MODERATE
    )
    return elevated_band.when(score.isNotNull(), MONITOR)


def is_in_score_range(score: Column) -> Column:
    """Check whether a score is within the range covered by the bands."""
    return (score >= 0) & (score < MAX_SCORE)


def with_components(peer_stats: DataFrame) -> DataFrame:
    """Add the five ``<name>_component`` columns in [0, 1], using 0 if a source column is missing.

    Exception rates use the absolute z-score, so unusually low rates also add risk.
    """
    definitions = {
        **{
            n: (f"{n}_rate_zscore", lambda z: clip_upper(F.abs(z), Z_CAP) / Z_CAP)
            for n in EXCEPTIONS
        },
        "cluster": ("cluster_risk", or_zero),
        "time": ("time_anomaly", F.col),
    }
    return peer_stats.withColumns(
        {
            f"{name}_component": (
                scale(source_col) if source_col in peer_stats.columns else F.lit(0.0)
            )
            for name, (source_col, scale) in definitions.items()
        }
    )


def composite_score(weights: Mapping[str, Column | float]) -> Column:
    """Return the weighted sum of the components scaled by ``MAX_SCORE``, or null if any is null.

    Scaling after summing keeps the highest score under the default weights just below
    ``MAX_SCORE``, so it still falls within a band.
    """
    return (
        _total(F.col(f"{name}_component") * weights[name] for name in COMPONENTS)
        * MAX_SCORE
    )


def _with_points_and_reason(components: DataFrame, weights: Weights) -> DataFrame:
    points = {
        f"{name}_points": F.col(f"{name}_component") * (weight * MAX_SCORE)
        for name, weight in asdict(weights).items()
    }
    tie_threshold = F.greatest(*points) - _POINTS_TOLERANCE
    reasons = (
        F.when(F.col(f"{name}_points") >= tie_threshold, name) for name in COMPONENTS
    )
    return components.withColumns(points).withColumn(
        "reason_code", F.coalesce(*reasons)
    )


def with_risk_score(
    peer_stats: DataFrame,
    weights: Weights = Weights(),
    bands: Bands = Bands(),
    decimals: int | None = None,
) -> DataFrame:
    """Add ``risk_score``, ``risk_flag``, ``reason_code`` and each component with its points.

    Rows with a null component get a score of 0 and a null band. Out-of-range scores also get a
    null band.
    """
    raw_score = composite_score(asdict(weights))
    score = raw_score if decimals is None else F.round(raw_score, decimals)
    band = F.when(
        is_in_score_range(raw_score),
        score_band(F.col("risk_score"), bands.moderate, bands.high),
    )
    return (
        _with_points_and_reason(with_components(peer_stats), weights)
        .withColumn("risk_score", score)
        .withColumns({"risk_score": or_zero("risk_score"), "risk_flag": band})
    )


def neutral_components(
    features: DataFrame, percentiles: Sequence[str] = ()
) -> DataFrame:
    """Compute the score components with a neutral cluster risk, so no fitted model is needed."""
    peer_stats = with_peer_comparisons(features, EXCEPTION_RATES, percentiles)
    return with_components(peer_stats.withColumn("cluster_risk", F.lit(NEUTRAL_RISK)))


def baseline_scores(
    features: DataFrame,
    weights: Weights = Weights(),
    bands: Bands = Bands(),
    percentiles: Sequence[str] = (),
) -> DataFrame:
    """Sum the points of :func:`neutral_components` into scores that can be verified by hand.

    Store percentiles for the additional metrics in ``percentiles`` reuse the same shuffle.
    """
    score = F.round(
        _total(F.col(f"{name}_points") for name in COMPONENTS), SCORE_DECIMALS
    )
    band = score_band(F.col("risk_score"), bands.moderate, bands.high)
    return (
        _with_points_and_reason(neutral_components(features, percentiles), weights)
        .withColumn("risk_score", score)
        .withColumns({"risk_score": or_zero("risk_score"), "risk_flag": band})
    )


def with_pattern_counts(
    employee_months: DataFrame, pattern_counts: DataFrame
) -> DataFrame:
    """Replace the monthly pattern counts with the per-employee values from ``pattern_counts``."""
    counts = pattern_counts.select("employee_id", *PATTERN_COUNTS)
    return employee_months.drop(*PATTERN_COUNTS).join(counts, "employee_id", "left")


def employee_risk_table(
    scored: DataFrame, pattern_counts: DataFrame | None = None
) -> DataFrame:
    """Select the output columns for scored employee-months, with per-employee pattern counts.

    If ``pattern_counts`` is omitted, :func:`with_pattern_counts` must already have been applied.
    Missing metrics default to 0. Null stores and bands stay null, since 0 can be a valid store ID.
    """

    def metric_or_zero(name: str) -> Column:
        return or_zero(name) if name in scored.columns else F.lit(0.0)

    if pattern_counts is not None:
        scored = with_pattern_counts(scored, pattern_counts)
    return scored.select(
        *EMPLOYEE_MONTH,
        "store_id",
        *(
            metric_or_zero(name).alias(name)
            for name in ("cluster_risk", "risk_score", *EXCEPTION_RATES)
        ),
        (metric_or_zero("refund_rate_percentile") * MAX_SCORE).alias("peer_percentile"),
        "risk_flag",
        "reason_code",
        *(or_zero(name).alias(name) for name in PATTERN_COUNTS),
    )


def terminal_score(
    columns: Iterable[str], weights: TerminalWeights = TerminalWeights()
) -> Column:
    """Return the scaled, weighted sum of the terminal features present in ``columns``."""
    feature_weights = asdict(weights)
    scale = feature_weights.pop("scale")
    terms = (
        F.col(name) * weight
        for name, weight in feature_weights.items()
        if name in set(columns)
    )
    return _total([F.lit(0.0), *terms]) * scale


def terminal_risk_table(
    features: DataFrame,
    weights: TerminalWeights = TerminalWeights(),
    bands: Bands = Bands(),
) -> DataFrame:
    """Score and band each row of terminal features, then select the available output columns."""
    score = F.col("risk_score")
    scored = features.withColumn(
        "risk_score", terminal_score(features.columns, weights)
    ).withColumn(
        "risk_flag",
        F.when(is_in_score_range(score), score_band(score, bands.moderate, bands.high)),
    )
    output_cols = (
        *("pos_terminal_id", "store_id", "year_month", "risk_score"),
        *("refund_rate", "void_rate", "high_risk_employee_ratio", "risk_flag"),
    )
    return scored.select(*(name for name in output_cols if name in scored.columns))
