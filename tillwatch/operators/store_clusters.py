"""Fit a separate behavioural clustering model for each store."""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.distributed.groups import split_hot_groups
from tillwatch.distributed.kmeans import MODEL_COLUMN, ROW_HASH_COLUMN
from tillwatch.functions import centroids
from tillwatch.functions.numeric import or_zero
from tillwatch.operators.clustering import (
    assign_models,
    fit_models,
    hash_rows,
    compute_scalings,
)
from tillwatch.settings import EMPLOYEE_MONTH, ClusterOptions

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(centroids)

_KEYS = [*EMPLOYEE_MONTH, "store_id"]
_HOT_STORES_PER_FIT = 64


def store_clusters(
    features: DataFrame, options: ClusterOptions = ClusterOptions()
) -> DataFrame:
    """Assign ``cluster`` and ``cluster_risk`` from per-store models, dropping null-store rows.

    Stores classified as small are each fitted in a single task and share one shuffle. Hot stores
    are fitted in batches with distributed k-means. Both paths use the same algorithm and random
    draws, so a store gets the same clusters either way.
    """
    feature_cols = (or_zero(name).alias(name) for name in options.features)
    df = features.filter(F.isnotnull("store_id")).select(*_KEYS, *feature_cols)
    small_groups, hot_groups = split_hot_groups(df, ["store_id"], EMPLOYEE_MONTH)
    results = [_fit_per_store(small_groups.rows, options)]
    if hot_groups:
        store_ids = (row.store_id for row in hot_groups.group_keys.toLocalIterator())
        while batch := list(islice(store_ids, _HOT_STORES_PER_FIT)):
            results.append(_fit_distributed(df, batch, options))
    return reduce(DataFrame.unionByName, results)


def _fit_per_store(df: DataFrame, options: ClusterOptions) -> DataFrame:
    keys, feature_cols = _KEYS, options.features
    kmeans_params = (
        options.count,
        options.seed,
        options.starts,
        options.tolerance,
        options.max_iterations,
    )

    def fit_store(table: pa.Table) -> pa.Table:
        feature_matrix = np.column_stack(
            [table[name].to_numpy() for name in feature_cols]
        )
        clusters, risks = centroids.cluster_rows(
            feature_matrix, table[ROW_HASH_COLUMN].to_numpy(), *kmeans_params
        )
        clustered = table.select(keys).append_column("cluster", pa.array(clusters))
        return clustered.append_column("cluster_risk", pa.array(risks))

    schema = StructType([df.schema[name] for name in keys])
    schema = schema.add("cluster", "integer").add("cluster_risk", "double")
    hashed = df.select("*", hash_rows(df, feature_cols))
    return hashed.groupBy("store_id").applyInArrow(fit_store, schema)


def _fit_distributed(
    df: DataFrame, store_ids: list, options: ClusterOptions
) -> DataFrame:
    model_index = F.array_position(F.lit(store_ids), F.col("store_id")).cast("int") - 1
    batch_df = df.filter(F.col("store_id").isin(store_ids)).withColumn(
        MODEL_COLUMN, model_index
    )
    scalings = compute_scalings(batch_df, options.features, MODEL_COLUMN)
    models = fit_models(
        batch_df,
        [scalings[i] for i in range(len(store_ids))],
        [options] * len(store_ids),
    )
    return assign_models(batch_df, models).select(*_KEYS, "cluster", "cluster_risk")
