"""Month-end job: ingest deliveries, rescore, publish and report alert changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.concurrency import run_concurrently
from tillwatch.jobs import ingest, risk_run
from tillwatch.operators import deliveries, exports, features
from tillwatch.operators.scoring import HIGH
from tillwatch.settings import EMPLOYEE_MONTH, FeatureRules, Settings
from tillwatch.sources import schemas
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.releases import Release, Releases
from tillwatch.sources.stored_table import StoredTable

# Subfolder for the accepted and quarantined export lines.
EXPORTS = "exports"

_FEATURE_INPUTS = (
    schemas.ARCHIVE,
    schemas.SALE_LINES,
    schemas.EXPORT_LINES,
    schemas.EMPLOYEES,
    schemas.STORES,
)


def release_month_end(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> Release:
    """Score the archive merged with all deliveries, then publish and return the release.

    The first run also publishes the scores of the archive alone as a baseline for comparison.
    Clusters are refitted and the threshold is retuned for each release.

    Each release records a fingerprint of its input files and settings, so a rerun publishes
    nothing unless they changed, and an interrupted run resumes with only the remaining work.
    """
    releases = Releases(inputs.spark, output)
    fingerprint = inputs.fingerprint(
        [*_FEATURE_INPUTS, schemas.TERMINAL_FEED, schemas.LABELS], settings
    )
    current = releases.current()
    if current and current.facts.get("basis") == fingerprint:
        return current
    extended, _ = run_concurrently(
        partial(extended_archive, inputs, output, settings.features),
        lambda: current or risk_run.run_scoring(inputs, output, settings),
    )
    return risk_run.publish_scores(
        lambda: extended, inputs, output, settings, basis=fingerprint
    ).release


def extended_archive(inputs: Inputs, output: str, rules: FeatureRules) -> DataFrame:
    """Return the archive upserted with the monthly features built from the ledger.

    The ledger has one row per sale line: its latest till export booking, or otherwise its latest
    delivery. Export lines that cannot be parsed are quarantined. The result is cached in storage
    and rebuilt only when its inputs change.
    """
    folder = inputs.apart(f"{output}/{risk_run.FEATURES}")
    table = StoredTable(
        inputs.spark, f"{folder}/{inputs.fingerprint(_FEATURE_INPUTS, rules)}"
    )
    if not table.has_version(0):
        archive = risk_run.load_stored_features(inputs)
        loaded = ingest.load_exports(
            inputs.export_lines, inputs.apart(f"{output}/{EXPORTS}")
        )
        ledger = deliveries.upsert_bookings(
            inputs.sale_lines, exports.get_latest_bookings(loaded.accepted)
        )
        features_df = features.employee_features(
            ledger, inputs.employees, inputs.stores, rules
        )
        table.commit(features.upsert_employee_months(archive, features_df), 0)
    return table.read()


def alert_history(releases: Sequence[Release]) -> DataFrame:
    """Return each release's employee risk rows with its number, threshold and alert changes.

    ``alert_change`` compares a row's High flag with the previous release in the sequence:
    ``raised``, ``cleared``, ``standing`` or ``none``. It is null for the first release.
    """
    release_dfs = (
        _with_alert_changes(previous, release)
        for previous, release in pairwise([None, *releases])
    )
    return reduce(DataFrame.unionByName, release_dfs)


def _with_alert_changes(previous: Release | None, release: Release) -> DataFrame:
    risk_df = release.read(risk_run.EMPLOYEE_RISK).select(
        F.lit(release.number).alias("release_no"),
        "*",
        F.lit(release.facts.get("threshold")).cast("double").alias("threshold"),
    )
    if previous is None:
        return risk_df.withColumn("alert_change", F.lit(None).cast("string"))
    is_high = F.col("risk_flag") == HIGH
    was_high = F.col("was_high")
    previous_alerts = previous.read(risk_run.EMPLOYEE_RISK).filter(is_high)
    previous_alerts = previous_alerts.select(
        *EMPLOYEE_MONTH, F.lit(True).alias("was_high")
    )
    change = (
        F.when(is_high & was_high, "standing")
        .when(is_high, "raised")
        .when(was_high, "cleared")
        .otherwise("none")
    )
    joined_df = risk_df.join(previous_alerts, list(EMPLOYEE_MONTH), "left")
    return joined_df.select(*risk_df.columns, change.alias("alert_change"))
