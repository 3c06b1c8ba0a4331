"""Behaviour clustering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import model_store
from tillwatch.operators import clustering, store_clusters, uncertainty
from tillwatch.settings import BEHAVIOUR_METRICS, EMPLOYEE_MONTH, ClusterOptions
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.workspace import new_scratch_path


def _compute_clusters(spark: SparkSession, folder: str, method: str) -> DataFrame:
    archive = Inputs.in_folder(spark, folder).archive
    model = clustering.fit_clusters(archive, ClusterOptions(method))
    clustered = clustering.with_clusters(archive, model)
    return clustered.select(
        *EMPLOYEE_MONTH, "cluster", "centre_distance", "cluster_risk"
    )


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the five clustering features for each employee-month."""
    scaled = clustering.standardize(
        Inputs.in_folder(spark, folder).archive, BEHAVIOUR_METRICS
    )
    return scaled.select(
        *EMPLOYEE_MONTH, *(f"{name}_scaled" for name in BEHAVIOUR_METRICS)
    )


def behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each employee-month to one of five clusters, each with a risk from 0 to 1."""
    return _compute_clusters(spark, folder, "best_start")


def cluster_risk_mllib(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cluster risk from the best of five MLlib fits with that of the default model."""
    archive = Inputs.in_folder(spark, folder).archive
    default_clusters = clustering.with_clusters(
        archive, clustering.fit_clusters(archive)
    )
    default_clusters = default_clusters.withColumnRenamed(
        "cluster_risk", "default_cluster_risk"
    )
    model = clustering.fit_clusters(archive, ClusterOptions("mllib", starts=5))
    return clustering.with_clusters(default_clusters, model).select(
        *EMPLOYEE_MONTH,
        "cluster",
        "centre_distance",
        "cluster_risk",
        "default_cluster_risk",
    )


def reproducible_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute behaviour clusters deterministically so the results are auditable."""
    return _compute_clusters(spark, folder, "auditable").drop("centre_distance")


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and summarise models with two to eight clusters to help choose the cluster count."""
    variants = [ClusterOptions(count=count) for count in range(2, 9)]
    models = clustering.fit_variants(Inputs.in_folder(spark, folder).archive, variants)
    return clustering.describe_models(spark, models, BEHAVIOUR_METRICS)


def saved_cluster_model_scoring(
    spark: SparkSession, folder: str, first_new_month: str = "2023-01"
) -> DataFrame:
    """Train on months before ``first_new_month``, save and reload the model, and score all rows."""
    archive = Inputs.in_folder(spark, folder).archive
    df = archive.withColumn("trained", F.col("year_month") < first_new_month)
    model_path = new_scratch_path(spark, "cluster-model")
    model_store.save_cluster_model(
        spark, clustering.fit_clusters(df.filter("trained")), model_path
    )
    clustered = clustering.with_clusters(
        df, model_store.load_cluster_model(spark, model_path)
    )
    return clustered.select(*EMPLOYEE_MONTH, "trained", "cluster", "cluster_risk")


def store_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit clusters separately for each store to capture store-specific behaviour."""
    return store_clusters.store_clusters(Inputs.in_folder(spark, folder).archive)


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each employee-month's score and risk band stability across ten initialisations."""
    return uncertainty.cluster_stability(
        Inputs.in_folder(spark, folder).archive, fits=10
    )
