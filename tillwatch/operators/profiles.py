"""What-if scoring using stored profiles of weights, band thresholds and targets.

Peer statistics are computed once, and all profiles are applied in a single scan.
Profiles are manually maintained configuration, so they are embedded in the query plan as literals.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.distributed.joins import broadcast_if_small
from tillwatch.functions.numeric import or_zero
from tillwatch.operators import evaluation, scoring
from tillwatch.sources.schemas import PROFILES
from tillwatch.sources.workspace import create_small_dataframe

UNBANDED = "Unbanded"


def collect_profiles(profiles: DataFrame) -> list[Row]:
    """Collect the scoring profiles to the driver."""
    return profiles.select(*PROFILES.types).collect()


def _explode_profiles(profiles: Sequence[Row]) -> Column:
    profiles_json = json.dumps([profile.asDict() for profile in profiles])
    return F.inline(F.from_json(F.lit(profiles_json), f"array<struct<{PROFILES.ddl}>>"))


def profile_scores(components: DataFrame, profiles: Sequence[Row]) -> DataFrame:
    """Return one row per input row and profile, with the profile's columns and ``risk_score``."""
    weights = {name: F.col(f"{name}_weight") for name in scoring.COMPONENTS}
    score = F.round(scoring.composite_score(weights), scoring.SCORE_DECIMALS)
    return components.select("*", _explode_profiles(profiles)).withColumn(
        "risk_score", score
    )


def band_counts(labelled_components: DataFrame, profiles: Sequence[Row]) -> DataFrame:
    """Count rows, distinct employees and positively labelled rows per profile and band."""
    score = F.col("risk_score")
    band = (
        F.when(score.isNull(), scoring.UNSCORED)
        .when(~scoring.is_in_score_range(score), UNBANDED)
        .otherwise(
            scoring.score_band(score, F.col("moderate_edge"), F.col("high_edge"))
        )
    )
    return (
        profile_scores(labelled_components, profiles)
        .groupBy("profile_name", band.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            F.sum("label").alias("positive_rows"),
        )
    )


def best_thresholds(
    labelled_components: DataFrame, profiles: Sequence[Row]
) -> DataFrame:
    """Find the lowest threshold, if any, that meets each profile's recall and FPR targets."""
    keys = ["profile_name"]
    targets = create_small_dataframe(
        labelled_components.sparkSession, profiles, PROFILES.ddl
    )
    scored = profile_scores(labelled_components, profiles)
    curve = evaluation.threshold_curve(
        scored.withColumn("risk_score", or_zero("risk_score")), keys
    )
    candidates = curve.join(broadcast_if_small(targets, len(profiles)), keys)
    meets_targets = evaluation.meets_targets(
        F.col("target_recall"), F.col("target_fpr")
    )
    thresholds = evaluation.find_lowest_threshold(
        candidates, meets_targets, keys, evaluation.DETECTION_RATES
    )
    return targets.select(*keys).join(thresholds, keys, "left").fillna({"found": False})
