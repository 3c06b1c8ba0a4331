"""Persist a cluster model so that later months can be assigned to clusters without refitting."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwatch.operators.clustering import MODEL_SCHEMA, ClusterModel
from tillwatch.sources import sinks
from tillwatch.sources.workspace import create_small_dataframe


def save_cluster_model(
    spark: SparkSession, model: ClusterModel | None, folder: str
) -> None:
    """Write the scaling, centroids and cluster risks as one Parquet row, or no rows for None."""
    records = [model.to_record()] if model else []
    sinks.write_parquet(create_small_dataframe(spark, records, MODEL_SCHEMA), folder)


def load_cluster_model(spark: SparkSession, folder: str) -> ClusterModel | None:
    """Load the model written by :func:`save_cluster_model`, or None if the table is empty."""
    record = spark.read.schema(MODEL_SCHEMA).parquet(folder).first()
    return ClusterModel.from_record(record) if record else None
