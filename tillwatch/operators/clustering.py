"""K-means clustering of employee-months by behaviour, with a risk score per cluster."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.distributed import kmeans
from tillwatch.distributed.concurrency import run_concurrently
from tillwatch.distributed.kmeans import MODEL_COLUMN
from tillwatch.functions import centroids
from tillwatch.functions.numeric import or_zero
from tillwatch.functions.reshape import with_parameters
from tillwatch.settings import EMPLOYEE_MONTH, ClusterOptions
from tillwatch.sources.workspace import create_small_dataframe

# Maximum centroid updates and squared-distance precision for the auditable method.
AUDIT_ITERATIONS = 10
AUDIT_DECIMALS = 9

_MLLIB_PARTITION_ROWS = 500_000

# Up to this many rows fit in one input split. Coalescing explicitly avoids a shuffle per scan.
_SINGLE_SPLIT_ROWS = 100_000

MODEL_SCHEMA = (
    "features array<string>, row_count bigint, feature_means array<double>,"
    " feature_deviations array<double>, centres array<array<double>>, sizes array<double>,"
    " member_means array<array<double>>, squared_errors array<double>,"
    " cluster_risks array<double>, decimals int"
)


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each feature, with nulls treated as 0."""

    features: tuple[str, ...]
    row_count: int
    means: np.ndarray
    deviations: np.ndarray

    @property
    def divisors(self) -> np.ndarray:
        """Standard deviations, with infinity for constant features so they always scale to 0."""
        return np.where(self.deviations > 0, self.deviations, np.inf)

    def to_original(self, points: np.ndarray) -> np.ndarray:
        """Convert standardised points back to the original feature units."""
        return points * self.deviations + self.means

    def to_standard(self, values: np.ndarray) -> np.ndarray:
        """Standardise values given in the original feature units."""
        return (values - self.means) / self.divisors

    def pooled_with(self, other: Scaling) -> Scaling:
        """Return the scaling statistics of the two datasets combined."""
        count = self.row_count + other.row_count
        weight = other.row_count / count
        mean_diff = other.means - self.means
        within_variance = (
            1 - weight
        ) * self.deviations**2 + weight * other.deviations**2
        deviations = np.sqrt(within_variance + weight * (1 - weight) * mean_diff**2)
        return Scaling(
            self.features, count, self.means + weight * mean_diff, deviations
        )


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling and fitted centroids used to assign rows to clusters.

    If ``decimals`` is set, squared distances are compared at that precision.
    """

    scaling: Scaling
    fit: centroids.KMeansFit
    decimals: int | None = None

    @property
    def risks(self) -> np.ndarray:
        """Risk score of each cluster, from 0 to 1."""
        return centroids.cluster_risks(self.scaling.to_original(self.fit.means))

    def to_record(self) -> tuple:
        """Serialise the model to a row matching :data:`MODEL_SCHEMA`."""
        scaling, fit = self.scaling, self.fit
        cluster_stats = (fit.centres, fit.sizes, fit.means, fit.errors, self.risks)
        arrays = (
            a.astype(float).tolist()
            for a in (scaling.means, scaling.deviations, *cluster_stats)
        )
        return list(scaling.features), scaling.row_count, *arrays, self.decimals

    @classmethod
    def from_record(cls, record: Row) -> ClusterModel:
        """Deserialise a model from a row with the columns of :data:`MODEL_SCHEMA`."""
        feature_stats = (
            np.array(record.feature_means),
            np.array(record.feature_deviations),
        )
        cluster_stats = (
            record.centres,
            record.sizes,
            record.member_means,
            record.squared_errors,
        )
        scaling = Scaling(tuple(record.features), record.row_count, *feature_stats)
        return cls(
            scaling, centroids.KMeansFit(*map(np.array, cluster_stats)), record.decimals
        )


def compute_scalings(
    rows: DataFrame, features: Sequence[str], key: str | None = None
) -> dict:
    """Compute a scaling per value of ``key``, which must have low cardinality, or one keyed by None."""
    feature_columns = [or_zero(name) for name in features]
    aggregates = (
        F.array(*map(agg, feature_columns))
        for agg in (F.avg, F.stddev_pop, F.min, F.max)
    )
    grouped = rows.groupBy(key) if key else rows.groupBy()
    scalings = {}
    group_stats = grouped.agg(F.count("*"), *aggregates).collect()
    for *key_values, count, means, deviations, mins, maxes in group_stats:
        if not count:
            continue
        if not np.isfinite([mins, maxes]).all():
            raise ValueError(
                f"cannot cluster infinite or NaN values of {', '.join(features)}"
            )
        is_constant = np.equal(mins, maxes)
        feature_stats = np.where(is_constant, mins, means), np.where(
            is_constant, 0.0, deviations
        )
        scalings[key_values[0] if key else None] = Scaling(
            tuple(features), count, *feature_stats
        )
    return scalings


def with_scaled_features(rows: DataFrame, scalings: Sequence[Scaling]) -> DataFrame:
    """Add standardised coordinate columns, using a shared scaling or that of each row's model."""
    features = scalings[0].features
    axes = kmeans.coordinate_columns(len(features))
    param_names = [f"{axis}_{stat}" for stat in ("mean", "divisor") for axis in axes]
    param_values = ([*scaling.means, *scaling.divisors] for scaling in scalings)
    coordinates = (
        f"(coalesce({name}, 0) - {axis}_mean) / {axis}_divisor AS {axis}"
        for name, axis in zip(features, axes, strict=True)
    )
    rows_with_params = with_parameters(
        rows,
        MODEL_COLUMN if MODEL_COLUMN in rows.columns else "0",
        param_names,
        param_values,
    )
    return rows_with_params.selectExpr("*", *coordinates).drop(*param_names)


def standardize(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<feature>_scaled`` with mean 0 and population standard deviation 1, or 0 if constant."""
    identity_scaling = Scaling(
        tuple(features), 0, np.zeros(len(features)), np.ones(len(features))
    )
    scaling = compute_scalings(rows, features).get(None, identity_scaling)
    column_pairs = zip(kmeans.coordinate_columns(len(features)), features, strict=True)
    scaled = with_scaled_features(rows, [scaling])
    return scaled.withColumnsRenamed(
        {axis: f"{name}_scaled" for axis, name in column_pairs}
    )


@contextmanager
def _cached_points(
    rows: DataFrame, scalings: Sequence[Scaling], *extras: Column | str
) -> Iterator[DataFrame]:
    axes = kmeans.coordinate_columns(len(scalings[0].features))
    if sum(scaling.row_count for scaling in scalings) <= _SINGLE_SPLIT_ROWS:
        rows = rows.coalesce(1)
    points = with_scaled_features(rows, scalings).select(*axes, *extras).persist()
    try:
        yield points
    finally:
        points.unpersist()


def hash_rows(rows: DataFrame, features: Sequence[str]) -> Column:
    """Return the deterministic row hash used to sample initial centroids."""
    return kmeans.row_hash(
        *(name for name in EMPLOYEE_MONTH if name in rows.columns), *features
    )


def fit_models(
    rows: DataFrame, scalings: Sequence[Scaling], variants: Sequence[ClusterOptions]
) -> list[ClusterModel]:
    """Fit one model per variant, initialising and ranking all restarts together on the full data.

    Either the variants share all rows and one scaling, or ``MODEL_COLUMN`` identifies each row's
    variant and each variant has its own scaling. Variants may differ in cluster count and seed.
    """
    features = scalings[0].features
    shared_options = variants[0]
    model_columns = [MODEL_COLUMN] if MODEL_COLUMN in rows.columns else []
    variant_params = [(variant.count, variant.seed) for variant in variants]
    with _cached_points(
        rows, scalings, hash_rows(rows, features), *model_columns
    ) as cached:
        points = kmeans.DataFramePoints(cached, len(features))
        try:
            fits = centroids.fit_kmeans_variants(
                points,
                variant_params,
                shared_options.starts,
                shared_options.tolerance,
                shared_options.max_iterations,
            )
        finally:
            points.release()
    return [
        ClusterModel(scalings[i if model_columns else 0], fit)
        for i, fit in enumerate(fits)
    ]


def _compute_global_scaling(rows: DataFrame, options: ClusterOptions) -> Scaling | None:
    features = [name for name in options.features if name in rows.columns]
    return compute_scalings(rows, features).get(None) if features else None


def fit_variants(
    rows: DataFrame, variants: Sequence[ClusterOptions]
) -> list[ClusterModel]:
    """Fit each variant on all rows and available features; return [] if either is empty."""
    scaling = _compute_global_scaling(rows, variants[0])
    return fit_models(rows, [scaling], variants) if scaling else []


def fit_clusters(
    rows: DataFrame, options: ClusterOptions = ClusterOptions()
) -> ClusterModel | None:
    """Fit k-means on the available features; return None if there are no rows or features."""
    scaling = _compute_global_scaling(rows, options)
    if scaling is None:
        return None
    if options.method == "auditable":
        return _fit_auditable_kmeans(rows, scaling, options)
    if options.method == "mllib":
        return _fit_with_mllib(rows, scaling, options)
    return fit_models(rows, [scaling], [options])[0]


def _fit_auditable_kmeans(
    rows: DataFrame, scaling: Scaling, options: ClusterOptions
) -> ClusterModel:
    """Fit with farthest-first seeding, breaking ties by smallest key and dropping empty clusters."""
    with _cached_points(rows, [scaling], *EMPLOYEE_MONTH) as points:
        centres = kmeans.farthest_first_seeds(
            points, len(scaling.features), options.count, EMPLOYEE_MONTH, AUDIT_DECIMALS
        )
        for _ in range(AUDIT_ITERATIONS + 1):
            fit = kmeans.run_lloyd_iteration(points, centres, AUDIT_DECIMALS)
            centres = fit.means
            if np.array_equal(fit.centres, fit.means, equal_nan=True):
                break
    return ClusterModel(scaling, fit, AUDIT_DECIMALS)


def _fit_with_mllib(
    rows: DataFrame, scaling: Scaling, options: ClusterOptions
) -> ClusterModel:
    """Run MLlib k-means with several seeds and return the model with the lowest squared error.

    MLlib samples by position within a partition, so rows are partitioned and sorted deterministically.
    """
    axes = kmeans.coordinate_columns(len(scaling.features))
    feature_columns = [or_zero(name) for name in scaling.features]
    num_partitions = 1 + scaling.row_count // _MLLIB_PARTITION_ROWS
    repartitioned = rows.repartition(num_partitions, hash_rows(rows, scaling.features))
    with _cached_points(
        repartitioned.sortWithinPartitions(*feature_columns), [scaling]
    ) as points:
        # MLlib requires k >= 2 and fails if k exceeds the number of distinct points.
        distinct_count = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*axes)))
        num_clusters = min(options.count, points.agg(distinct_count).first()[0])
        if num_clusters < 2:
            return ClusterModel(
                scaling, kmeans.run_lloyd_iteration(points, np.zeros((1, len(axes))))
            )
        vectors = points.select(array_to_vector(F.array(*axes)).alias("features"))

        def fit_restart(restart: int) -> centroids.KMeansFit:
            estimator = KMeans(
                k=num_clusters,
                seed=options.seed + restart,
                maxIter=options.max_iterations,
            )
            centres = (
                estimator.setTol(options.tolerance**0.5).fit(vectors).clusterCenters()
            )
            return kmeans.run_lloyd_iteration(points, np.array(centres))

        fits = run_concurrently(
            *(partial(fit_restart, restart) for restart in range(options.starts))
        )
    return ClusterModel(
        scaling, min(fits, key=lambda fit: np.float32(fit.errors.sum()))
    )


def assign_models(rows: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Assign each row a cluster using the model in its ``MODEL_COLUMN``; see :func:`with_clusters`."""
    axes = kmeans.coordinate_columns(len(models[0].scaling.features))
    unassigned = rows.drop("cluster", "cluster_risk")
    points = with_scaled_features(unassigned, [model.scaling for model in models])
    active_centres = [
        np.where(m.fit.sizes[:, None] > 0, m.fit.centres, np.nan) for m in models
    ]
    stride = max(len(m.fit.sizes) for m in models)
    mean_columns = [f"{axis}_mean" for axis in axes]
    cluster_params = np.zeros((len(models), stride, len(axes) + 1))
    for model_params, model in zip(cluster_params, models, strict=True):
        model_params[: len(model.risks)] = np.column_stack(
            [model.fit.means, model.risks]
        )
    assigned = with_parameters(
        kmeans.assign_clusters(points, active_centres, models[0].decimals),
        f"{MODEL_COLUMN} * {stride} + cluster",
        [*mean_columns, "cluster_risk"],
        np.vstack(cluster_params),
    )
    distance = F.sqrt(F.expr(kmeans.squared_distance_sql(axes, mean_columns)))
    return assigned.withColumn("centre_distance", distance).drop(
        kmeans.DISTANCE_COLUMN, *axes, *mean_columns
    )


def with_clusters(rows: DataFrame, model: ClusterModel | None) -> DataFrame:
    """Add ``cluster``, ``centre_distance`` and ``cluster_risk``; all null if ``model`` is None.

    Rows are assigned independently, so no shuffle is needed.
    """
    if model is None:
        types = {
            "cluster": "int",
            "centre_distance": "double",
            "cluster_risk": "double",
        }
        return rows.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
        )
    return assign_models(rows.withColumn(MODEL_COLUMN, F.lit(0)), [model]).drop(
        MODEL_COLUMN
    )


def describe_models(
    spark: SparkSession, models: Sequence[ClusterModel], features: Sequence[str]
) -> DataFrame:
    """Return one row per model and non-empty cluster, with its size, squared error and centroid."""
    records = [
        (len(model.fit.sizes), cluster, int(size), model.fit.errors[cluster], *centre)
        for model in models
        for cluster, (size, centre) in enumerate(
            zip(
                model.fit.sizes,
                model.scaling.to_original(model.fit.centres),
                strict=True,
            )
        )
        if size
    ]
    centre_columns = "".join(f", {name} double" for name in features)
    ddl = f"k int, cluster int, member_count bigint, within_ss double{centre_columns}"
    return create_small_dataframe(spark, records, ddl)
