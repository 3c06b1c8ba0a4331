"""Queries that train supervised models on confirmed fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import models
from tillwatch.sources.inputs import Inputs


def learned_risk_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit score component weights using logistic regression on confirmed fraud labels."""
    inputs = Inputs.in_folder(spark, folder)
    return models.fit_score_weights(inputs.archive, inputs.labels)


def fraud_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fraud probability per employee-month, with that employee held out of training."""
    inputs = Inputs.in_folder(spark, folder)
    return models.fraud_probabilities(inputs.archive, inputs.labels)


def fraud_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offender's recorded fraud type and the type predicted from till behaviour."""
    inputs = Inputs.in_folder(spark, folder)
    return models.fraud_types(inputs.archive, inputs.labels)
