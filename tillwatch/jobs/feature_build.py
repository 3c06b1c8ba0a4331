"""Build the monthly feature tables from sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.operators import features
from tillwatch.settings import FeatureRules
from tillwatch.sources import schemas, sinks
from tillwatch.sources.feature_store import FeatureStore, estimate_bucket_count
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import materialize


def build_employee_features(
    inputs: Inputs, output: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Write the employee features as CSV, overwriting existing output, and return the result."""
    features_df = features.employee_features(
        inputs.sale_lines, inputs.employees, inputs.stores, rules
    )
    return sinks.write_csv(features_df, inputs.apart(output))


def build_terminal_features(inputs: Inputs, output: str) -> DataFrame:
    """Write the terminal features as Parquet for use as the terminal scoring feed."""
    return sinks.write_parquet(
        features.terminal_features(inputs.sale_lines), inputs.apart(output)
    )


def load_or_build_employee_features(
    inputs: Inputs, folder: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Load cached employee features from the folder, building them if missing or incomplete.

    The cache is keyed by a fingerprint of the input files and rules, so a restart skips the
    sale-line scan, while new or changed inputs never return stale features.
    """
    fingerprint = inputs.fingerprint(
        [schemas.SALE_LINES, schemas.EMPLOYEES, schemas.STORES], rules
    )
    table = StoredTable(inputs.spark, f"{folder}/{fingerprint}")
    if not table.has_version(0):
        master_tables = (inputs.employees, inputs.stores)
        table.commit(
            features.employee_features(inputs.sale_lines, *master_tables, rules), 0
        )
    return table.read()


def update_feature_store(
    inputs: Inputs, folder: str, rules: FeatureRules = FeatureRules()
) -> FeatureStore:
    """Upsert the monthly features built from the sale lines into a feature store.

    A new store is initialized with the archive's rows and schema, if an archive exists. Any job can
    then read the folder as its ``employee_archive``.
    """
    features_df = features.employee_features(
        inputs.sale_lines, inputs.employees, inputs.stores, rules
    )
    store = FeatureStore(
        inputs.spark,
        inputs.apart(folder),
        estimate_bucket_count(inputs.employees.count()),
    )
    if store.is_started():
        store.upsert(materialize(features_df.to(store.read().schema)))
    elif inputs.has(schemas.ARCHIVE):
        store.replace_months(
            features.upsert_employee_months(inputs.archive, features_df)
        )
    else:
        store.replace_months(features_df)
    return store
