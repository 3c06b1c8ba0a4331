"""Score employees and terminals, tune the alert threshold and publish the results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.concurrency import run_concurrently
from tillwatch.functions.centroids import NEUTRAL_RISK, RISK_FEATURES
from tillwatch.jobs.feature_build import load_or_build_employee_features
from tillwatch.operators import clustering, evaluation, labels, patterns, peers, scoring
from tillwatch.settings import EXCEPTION_RATES, PATTERN_COUNTS, Settings
from tillwatch.sources import schemas, sinks
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.meter import QUALITY_METRICS, QualityObserver
from tillwatch.sources.readers import require_columns, require_rows
from tillwatch.sources.releases import (
    CONTENTS,
    MANIFESTS,
    DraftRelease,
    Release,
    Releases,
)
from tillwatch.sources.workspace import materialize, create_small_dataframe

log = logging.getLogger(__name__)

# Release outputs. The last three are written only if the run has labels.
EMPLOYEE_RISK = "employee_risk"
TERMINAL_RISK = "pos_risk"
PATTERN_REPORT = "repeat_patterns"
MISCLASSIFIED = "misclassified"
MISSED_FRAUD_TYPES = "missed_fraud_types"
EVALUATION = "evaluation"

# Subfolder of the output location where built features are cached.
FEATURES = "employee_features"


@dataclass(frozen=True)
class TuningResult:
    """The tuned threshold and its detection rates; None and empty if the targets cannot be met."""

    threshold: float | None
    rates: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class ErrorReport:
    """Classification errors at the tuned ``threshold``, or at the High band if none was found.

    ``totals`` counts the ``misclassified`` employee-months by error type.
    """

    threshold: float
    totals: dict[str, int]
    misclassified: DataFrame
    missed_fraud_types: DataFrame


@dataclass(frozen=True)
class RiskRun:
    """A release with its three outputs and, for labelled runs, the tuning result and error report."""

    release: Release
    employee_risk: DataFrame
    terminal_risk: DataFrame
    pattern_report: DataFrame
    errors: ErrorReport | None
    tuning: TuningResult | None

    @property
    def threshold(self) -> float | None:
        """The alert threshold that replaced the bands, if any."""
        return self.tuning.threshold if self.tuning else None


def score_features(
    features: DataFrame, settings: Settings = Settings(), decimals: int | None = None
) -> DataFrame:
    """Add peer comparisons, clusters and risk scores using the available metrics.

    Cluster risk is neutral if there are too few metrics to rank the clusters.
    """
    available_features = set(settings.clusters.features) & set(features.columns)
    can_rank_clusters = len(available_features) >= RISK_FEATURES
    model, peer_comparisons = run_concurrently(
        lambda: (
            clustering.fit_clusters(features, settings.clusters)
            if can_rank_clusters
            else None
        ),
        lambda: peers.with_peer_comparisons(
            features, EXCEPTION_RATES, percentiles=["refund_rate"]
        ),
    )
    clustered = clustering.with_clusters(peer_comparisons, model).fillna(
        {"cluster_risk": NEUTRAL_RISK}
    )
    return scoring.with_risk_score(
        clustered, settings.weights, settings.bands, decimals
    )


def _pattern_counts(features: DataFrame) -> DataFrame:
    return patterns.latest_pattern_counts(
        require_columns(features, schemas.ARCHIVE.name, PATTERN_COUNTS)
    )


def load_stored_features(inputs: Inputs) -> DataFrame:
    """Load the stored employee features, adding the home store from the master table if missing."""
    features = inputs.checked(schemas.ARCHIVE)
    if "store_id" in features.columns:
        return features
    return materialize(peers.with_home_store(features, inputs.employees))


def _build_risk_table(
    features: DataFrame,
    counts: DataFrame,
    settings: Settings,
    is_bucketed: bool,
    decimals: int | None = None,
) -> DataFrame:
    """Build the risk table. If bucketed by employee, join the counts first to avoid a shuffle."""
    if is_bucketed:
        features = scoring.with_pattern_counts(features, _pattern_counts(features))
    scored = score_features(features, settings, decimals)
    return scoring.employee_risk_table(scored, None if is_bucketed else counts)


def employee_risk(inputs: Inputs, settings: Settings = Settings()) -> DataFrame:
    """Build the employee risk table from the stored features, using the fixed bands."""
    features = load_stored_features(inputs)
    is_bucketed = inputs.feature_store is not None
    return _build_risk_table(features, _pattern_counts(features), settings, is_bucketed)


def score_employees(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the employee risk table, using the fixed bands, as CSV and return the result."""
    return sinks.write_csv(employee_risk(inputs, settings), inputs.apart(output))


def score_terminals(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the terminal risk table as CSV and return the result."""
    feed = inputs.checked(schemas.TERMINAL_FEED)
    return sinks.write_csv(_build_terminal_risk(feed, settings), inputs.apart(output))


def _build_terminal_risk(feed: DataFrame, settings: Settings) -> DataFrame:
    return scoring.terminal_risk_table(
        feed, settings.terminal_weights, settings.terminal_bands
    )


def report_patterns(inputs: Inputs, output: str) -> DataFrame:
    """Write each store's ranked repeat patterns as JSON and return the result."""
    report = patterns.store_pattern_report(
        _pattern_counts(inputs.archive), inputs.employees
    )
    return sinks.write_json(report, inputs.apart(output))


def log_pattern_preview(counts: DataFrame, size: int = 5) -> None:
    """Log the number of employees with pattern counts and the first ``size`` rows by employee ID."""
    preview = [row.asDict() for row in counts.orderBy("employee_id").take(size)]
    log.info(
        "Pattern counts of %d employees, starting with %s", counts.count(), preview
    )


def tune_threshold(
    risk: DataFrame, cases: DataFrame, settings: Settings = Settings()
) -> TuningResult:
    """Find the lowest threshold that meets the targets."""
    best = evaluation.find_best_threshold(
        labels.with_label(risk, cases), settings.targets
    ).first()
    rates = {name: best[name] for name in evaluation.DETECTION_RATES if best.found}
    return TuningResult(best.threshold, rates)


def report_errors(
    risk: DataFrame, cases: DataFrame, threshold: float, draft: DraftRelease
) -> ErrorReport:
    """Write the false negatives and false positives, misses by fraud type, and error totals."""
    outcomes = evaluation.with_outcome(risk, cases, threshold)
    misclassified = outcomes.filter(F.col("outcome").startswith("false"))
    missed_by_type = evaluation.missed_fraud_types(risk, cases, threshold)
    misclassified, missed_by_type = run_concurrently(
        partial(draft.write, MISCLASSIFIED, misclassified),
        partial(draft.write, MISSED_FRAUD_TYPES, missed_by_type),
    )
    totals = evaluation.count_errors(misclassified, "outcome")
    ddl = ", ".join(
        ["threshold double", *(f"{error_type} bigint" for error_type in totals)]
    )
    draft.write(
        EVALUATION,
        create_small_dataframe(risk.sparkSession, [(threshold, *totals.values())], ddl),
    )
    log.info("Errors at a threshold of %g: %s", threshold, totals)
    return ErrorReport(threshold, totals, misclassified, missed_by_type)


def run_scoring(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> RiskRun:
    """Score the stored features and publish all three outputs as the next release at ``output``.

    With labels, the bands are replaced by High or Monitor at the tuned threshold, and the release
    includes the classification errors. All inputs are validated before anything is written.
    A rerun replaces the current outputs with identical rows; a failed run leaves them unchanged.
    """
    is_bucketed = inputs.feature_store is not None
    return publish_scores(
        lambda: load_stored_features(inputs), inputs, output, settings, is_bucketed
    )


def run_from_sale_lines(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> RiskRun:
    """Build and store the features, or reuse them on restart, then score and publish them."""

    def load_features() -> DataFrame:
        features = load_or_build_employee_features(
            inputs, f"{output}/{FEATURES}", settings.features
        )
        return require_rows(features, FEATURES)

    return publish_scores(load_features, inputs, output, settings)


def publish_scores(
    load_features: Callable[[], DataFrame],
    inputs: Inputs,
    output: str,
    settings: Settings,
    is_bucketed: bool = False,
    **facts: Any,
) -> RiskRun:
    """Validate the other inputs, then load and score the features and publish a release.

    The release metadata includes ``facts``, the ``threshold`` with its ``rates``, and ``rows_in``.
    """
    feed = inputs.checked(schemas.TERMINAL_FEED)
    employees = inputs.checked(schemas.EMPLOYEES)
    features = load_features()
    cases = inputs.labels if inputs.has(schemas.LABELS) else None
    for folder in (MANIFESTS, CONTENTS):
        inputs.apart(f"{output}/{folder}")
    observer = QualityObserver()
    counts = materialize(
        _pattern_counts(observer.watch(schemas.ARCHIVE.name, features))
    )
    terminal_risk = _build_terminal_risk(
        observer.watch(schemas.TERMINAL_FEED.name, feed), settings
    )
    report = patterns.store_pattern_report(
        counts, observer.watch(schemas.EMPLOYEES.name, employees)
    )

    def write_employee_risk(
        draft: DraftRelease,
    ) -> tuple[DataFrame, ErrorReport | None, TuningResult | None]:
        risk = _build_risk_table(
            features, counts, settings, is_bucketed, scoring.SCORE_DECIMALS
        )
        if not labels.has_usable_labels(cases):
            log.info("No usable labels: the fixed bands are kept")
            return draft.write(EMPLOYEE_RISK, risk), None, None
        risk = materialize(risk)
        tuning = tune_threshold(
            risk, observer.watch(schemas.LABELS.name, cases), settings
        )
        log.info("%s", tuning)
        risk = evaluation.with_calibrated_flag(risk, tuning.threshold).drop("threshold")
        threshold = (
            settings.bands.high if tuning.threshold is None else tuning.threshold
        )
        write_risk = partial(draft.write, EMPLOYEE_RISK, risk)
        return (
            *run_concurrently(
                write_risk, partial(report_errors, risk, cases, threshold, draft)
            ),
            tuning,
        )

    with Releases(inputs.spark, output).drafting() as draft:
        (risk, errors, tuning), terminal_risk, report, _ = run_concurrently(
            partial(write_employee_risk, draft),
            partial(draft.write, TERMINAL_RISK, terminal_risk),
            partial(draft.write, PATTERN_REPORT, report, "json"),
            partial(log_pattern_preview, counts),
        )
        release = draft.publish(
            **facts, **vars(tuning or TuningResult(None)), rows_in=observer.readings()
        )
    log.info("Release %d read %s", release.number, release.facts["rows_in"])
    log.info("Release %d holds %s", release.number, release.rows_out)
    return RiskRun(release, risk, terminal_risk, report, errors, tuning)


def row_counts(release: Release) -> DataFrame:
    """Return the counts observed during a run, one row per input (``in``) or output (``out``) table."""
    records = [
        (direction, name, *(metrics[metric] for metric in QUALITY_METRICS))
        for direction, tables in (
            ("in", release.facts["rows_in"]),
            ("out", release.rows_out),
        )
        for name, metrics in tables.items()
    ]
    ddl = ", ".join(
        [
            "direction string",
            "table_name string",
            *map("{} bigint".format, QUALITY_METRICS),
        ]
    )
    return create_small_dataframe(release.spark, records, ddl)
