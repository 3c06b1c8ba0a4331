"""Supervised models trained on confirmed fraud cases.

Predictions are out-of-fold: each employee is scored by a model trained without their fold's labels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_lookup
from tillwatch.distributed.logistic import LogisticFit, fit_logistic, with_probability
from tillwatch.functions.numeric import clip_lower, clip_upper, or_zero
from tillwatch.functions.text import normalize_text
from tillwatch.operators.labels import FOLDS, filter_confirmed, assign_fold, with_label
from tillwatch.operators.peers import with_peer_statistics
from tillwatch.operators.scoring import Z_CAP, neutral_components
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTIONS,
    LATE_NIGHT_METRIC,
    PEER_METRICS,
)
from tillwatch.sources.workspace import materialize, create_small_dataframe

_METRICS = (*PEER_METRICS, LATE_NIGHT_METRIC)

# Variance smoothing: damp rate differences below about 0.01, even if a few cases barely vary.
_MIN_VARIANCE = 1e-4


def fit_score_weights(
    features: DataFrame, labels: DataFrame, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on the score components and return its coefficients.

    The result is empty if the training data contains only one class.
    """
    terms = (*EXCEPTIONS, "time")
    predictors = [f"{term}_component" for term in terms]
    labelled = with_label(neutral_components(features), labels).dropna(
        subset=predictors
    )
    training_df = materialize(
        labelled.select(F.lit(0).alias("model"), "label", *predictors)
    )
    (fit,) = fit_logistic(training_df, predictors, penalty)
    weights = (
        () if fit.coefficients is None else zip(("intercept", *terms), fit.coefficients)
    )
    return create_small_dataframe(
        features.sparkSession,
        [(term, coefficient, fit.rows, fit.positives) for term, coefficient in weights],
        "term string, coefficient double, training_rows bigint, positive_rows bigint",
    )


def _explode_training_folds(folds: int) -> Column:
    """Explode a row into every fold except its own, one per model that can train on it."""
    return F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold")))


def fraud_probabilities(
    features: DataFrame, labels: DataFrame, folds: int = FOLDS, penalty: float = 0.0005
) -> DataFrame:
    """Predict the probability that each employee-month belongs to an offender.

    The logistic regression uses the employee's mean store z-score for each metric, which smooths
    out low-volume months, and the sum of the current month's exception rate z-scores.
    """
    clipped_z = {
        m: clip_upper(clip_lower(F.col(f"{m}_zscore"), -Z_CAP), Z_CAP) for m in _METRICS
    }
    by_employee = Window.partitionBy("employee_id")
    predictors = {
        f"usual_{m}": or_zero(F.avg(z).over(by_employee)) for m, z in clipped_z.items()
    }
    predictors["this_month"] = sum(
        or_zero(clipped_z[f"{name}_rate"]) for name in EXCEPTIONS
    )
    labelled = materialize(
        with_label(with_peer_statistics(features, _METRICS), labels).select(
            *EMPLOYEE_MONTH,
            assign_fold(features, folds).alias("fold"),
            "label",
            *(value.alias(name) for name, value in predictors.items()),
        )
    )
    training_df = labelled.withColumn("model", _explode_training_folds(folds))
    fits = fit_logistic(training_df, list(predictors), penalty, folds, tolerance=1e-2)
    coefficients = [_get_coefficients(fit, len(predictors)) for fit in fits]
    predictions = with_probability(labelled, "fold", list(predictors), coefficients)
    return predictions.select(*EMPLOYEE_MONTH, "fold", "label", "probability")


def _get_coefficients(fit: LogisticFit, num_predictors: int) -> np.ndarray:
    """Return the fitted coefficients.

    With only one class, fall back to an intercept-only model of the smoothed positive rate.
    """
    if fit.coefficients is not None:
        return fit.coefficients
    intercept = np.log((fit.positives + 0.5) / (fit.rows - fit.positives + 0.5))
    return np.append(intercept, np.zeros(num_predictors))


def fraud_types(
    features: DataFrame, labels: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Return the known and predicted fraud type for each offender.

    Uses diagonal discriminant analysis on each offender's mean rates. Training needs only
    per-class means and variances, so a single aggregation fits the models for all folds.
    """
    known_types = (
        filter_confirmed(labels)
        .filter(F.isnotnull("fraud_type"))
        .groupBy("employee_id")
        .agg(F.min(normalize_text("fraud_type")).alias("known_type"))
    )
    offenders = materialize(
        features.join(known_types, "employee_id")
        .groupBy(
            "employee_id", assign_fold(features, folds).alias("fold"), "known_type"
        )
        .agg(*(F.avg(metric).alias(metric) for metric in _METRICS))
    )
    class_stats = (
        offenders.withColumn("fold", _explode_training_folds(folds))
        .groupBy("fold", F.col("known_type").alias("candidate"))
        .agg(
            F.count("*").alias("cases"),
            *(F.avg(m).alias(f"{m}_centre") for m in _METRICS),
            *((F.var_pop(m) * F.count(m)).alias(f"{m}_squares") for m in _METRICS),
        )
    )
    by_fold = Window.partitionBy("fold")
    total_cases = F.sum("cases").over(by_fold)
    class_stats = class_stats.withColumns(
        {
            f"{m}_variance": F.sum(f"{m}_squares").over(by_fold) / total_cases
            for m in _METRICS
        }
    )

    def scaled_squared_distance(metric: str) -> Column:
        deviation = F.col(metric) - F.col(f"{metric}_centre")
        return or_zero(
            deviation * deviation / (F.col(f"{metric}_variance") + _MIN_VARIANCE)
        )

    cost = F.round(sum(map(scaled_squared_distance, _METRICS)) - 2 * F.log("cases"), 9)
    return (
        join_lookup(offenders, materialize(class_stats), "fold", ["employee_id"])
        .groupBy("employee_id", "fold", "known_type")
        .agg(F.min(F.struct(cost, "candidate"))["candidate"].alias("predicted_type"))
    )
