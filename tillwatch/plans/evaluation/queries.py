"""Queries that evaluate risk scores against confirmed fraud labels.

Unless stated otherwise, queries evaluate the baseline score, which uses a neutral cluster risk.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import risk_run
from tillwatch.operators import delays, evaluation, outliers, profiles, uncertainty
from tillwatch.operators.evaluation import CONFUSION, DETECTION_RATES
from tillwatch.operators.labels import with_label, with_period_label
from tillwatch.operators.scoring import baseline_scores, neutral_components
from tillwatch.settings import EMPLOYEE_MONTH, EXCEPTIONS, PEER_METRICS, Bands
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def _labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs.in_folder(spark, folder)
    return with_label(baseline_scores(inputs.archive), inputs.labels)


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and detection rates for thresholds from 0 to 100 in steps of 5."""
    return evaluation.threshold_metrics(
        _labelled_scores(spark, folder), range(0, 101, 5)
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and detection rates using each distinct score as the threshold."""
    curve = evaluation.threshold_curve(_labelled_scores(spark, folder))
    return curve.select("score_rank", "threshold", *CONFUSION, *DETECTION_RATES)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest threshold that meets both the recall target and the false-positive limit."""
    return evaluation.find_best_threshold(_labelled_scores(spark, folder))


def period_aware_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best threshold, counting only months within a fraud period as positives."""
    inputs = Inputs.in_folder(spark, folder)
    scores = baseline_scores(inputs.archive)
    return evaluation.find_best_threshold(
        with_period_label(scores, inputs.labels, inputs.fraud_periods)
    )


def calibrated_risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee-month's default risk band and its flag at the tuned threshold."""
    scores = _labelled_scores(spark, folder)
    scores = materialize(
        scores.select(*EMPLOYEE_MONTH, "risk_score", "risk_flag", "label")
    )
    threshold = evaluation.find_best_threshold(scores).first().threshold
    default_flags = scores.withColumn("default_flag", F.col("risk_flag"))
    return evaluation.with_calibrated_flag(default_flags, threshold).select(
        *EMPLOYEE_MONTH, "risk_score", "threshold", "default_flag", "risk_flag"
    )


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return false negatives and false positives at the High threshold, and log their counts."""
    errors = evaluation.misclassified(_labelled_scores(spark, folder), Bands.high)
    errors = materialize(
        errors.select(*EMPLOYEE_MONTH, "store_id", "risk_score", "error_kind")
    )
    log.info(
        "Errors at a threshold of %g: %s", Bands.high, evaluation.count_errors(errors)
    )
    return errors


def missed_fraud_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count false-negative employee-months per fraud type at the High threshold."""
    inputs = Inputs.in_folder(spark, folder)
    scores = baseline_scores(inputs.archive)
    return evaluation.missed_fraud_types(scores, inputs.labels, Bands.high).filter(
        "missed_rows > 0"
    )


def risk_run_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job with its error report and return each published score's outcome."""
    inputs = Inputs.in_folder(spark, folder)
    labels = inputs.labels
    run = risk_run.run_scoring(inputs, new_scratch_path(spark, "risk-run"))
    threshold = F.lit(run.threshold).cast("double").alias("threshold")
    scores = run.employee_risk.select(
        *EMPLOYEE_MONTH, "store_id", "cluster_risk", "risk_score", threshold
    )
    return evaluation.with_outcome(scores, labels, run.errors.threshold)


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute months from the start of a confirmed fraud to its first High flag, by fraud type."""
    inputs = Inputs.in_folder(spark, folder)
    flags = calibrated_risk_flags(spark, folder)
    rules = {"default": "default_flag", "tuned": "risk_flag"}
    return delays.detection_delay(flags, inputs.labels, inputs.fraud_periods, rules)


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the risk score and individual components rank positives above negatives."""
    signals = {
        "score": "risk_score",
        **{n: f"{n}_component" for n in (*EXCEPTIONS, "time")},
    }
    return evaluation.ranking_quality(_labelled_scores(spark, folder), signals)


def cross_validated_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate threshold tuning with five-fold cross-validation, grouped by employee."""
    return evaluation.cross_validate_threshold(_labelled_scores(spark, folder))


def detection_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute detection rates at the Moderate threshold with 95% confidence intervals.

    The intervals are bootstrapped by resampling employees.
    """
    return uncertainty.detection_intervals(
        _labelled_scores(spark, folder), Bands.moderate
    )


def review_capacity_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative gains: offenders found by reviewing only the top fraction of employees."""
    inputs = Inputs.in_folder(spark, folder)
    return evaluation.review_capacity_gains(
        baseline_scores(inputs.archive), inputs.labels
    )


def outlier_rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and detection rates for each of the 18 outlier flags."""
    inputs = Inputs.in_folder(spark, folder)
    labelled = with_label(outliers.flag_outliers(inputs.archive), inputs.labels)
    flags = (
        f"{m}_outlier_{rule}" for m in PEER_METRICS for rule in outliers.OUTLIER_RULES
    )
    results = evaluation.evaluate_rules(
        labelled, "flag", {name: F.col(name) == 1 for name in flags}
    )
    parts = F.split("flag", "_outlier_")
    return results.select(
        parts[0].alias("metric"),
        parts[1].alias("outlier_rule"),
        *CONFUSION,
        *DETECTION_RATES,
    )


def profile_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review volume and confirmed cases per risk band for each stored scoring profile."""
    inputs = Inputs.in_folder(spark, folder)
    components = with_label(neutral_components(inputs.archive), inputs.labels)
    return profiles.band_counts(components, profiles.collect_profiles(inputs.profiles))


def profile_best_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the alert threshold of each stored scoring profile to that profile's targets."""
    inputs = Inputs.in_folder(spark, folder)
    components = with_label(neutral_components(inputs.archive), inputs.labels)
    return profiles.best_thresholds(
        components, profiles.collect_profiles(inputs.profiles)
    )
