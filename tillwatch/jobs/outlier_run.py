"""Publish the stored features with peer comparisons and outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.jobs.risk_run import load_stored_features
from tillwatch.operators import outliers
from tillwatch.settings import Settings
from tillwatch.sources import sinks
from tillwatch.sources.inputs import Inputs


def run_outliers(
    inputs: Inputs, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write every employee-month, flagged or not, as Parquet and return the result.

    Compares the metrics available in the features, using the thresholds in ``settings.outliers``.
    If the features have no store column, it is looked up in the employee master table.
    """
    features = load_stored_features(inputs)
    feature_store = inputs.feature_store
    outliers_df = outliers.peer_outlier_table(
        features, settings.outliers, feature_store and feature_store.sketches()
    )
    return sinks.write_parquet(outliers_df, inputs.apart(output))
