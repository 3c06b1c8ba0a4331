"""PCA whitening: project embeddings onto their leading components, scaled to unit variance.

Raw embeddings are anisotropic, which inflates the similarity of unrelated vectors. Whitening gives
every direction equal weight and also reduces dimensionality.

Fitting takes two full scans, and applying the model takes one more. Vectors are never shuffled:
each task emits one matrix of partial sums. Only the covariance is collected and only the projection
is broadcast, and their sizes depend on the dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.distributed.quantiles import few_partials
from tillwatch.llm.eigen import leading_eigenpairs
from tillwatch.session import ship_package
from tillwatch.sources.workspace import create_small_dataframe

# The covariance matrix takes 128 MB at this dimensionality. Longer vectors are rejected.
MAX_DIMENSIONS = 4096

# A variance below this fraction of the total is rounding noise and cannot be scaled to 1.
_RELATIVE_NOISE_FLOOR = 1e-12

# Maximum number of entries a task converts to a dense matrix at a time.
_BLOCK_ENTRIES = 1 << 21

_MODEL_SCHEMA = (
    "count long, mean array<double>, components array<array<double>>, variances array<double>,"
    " total_variance double"
)


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def merged_with(self, other: Moments) -> Moments:
        """Merge two sets of moments, so that incremental updates only need to scan new vectors.

        Only the difference between the means is squared (Chan, Golub and LeVeque, 1979), so the
        merge stays numerically stable far from the origin.
        """
        count = self.count + other.count
        dim = max(len(self.mean), len(other.mean))
        old, new = self._widened(dim), other._widened(dim)
        weight = new.count / max(count, 1)
        delta = new.mean - old.mean
        within_cov = (1 - weight) * old.covariance + weight * new.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(count, old.mean + weight * delta, within_cov + between_cov)

    def _widened(self, dim: int) -> Moments:
        padding = (0, dim - len(self.mean))
        return Moments(
            self.count, np.pad(self.mean, padding), np.pad(self.covariance, padding)
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the mean and unit-norm ``components`` as columns, by descending variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, n_components: int) -> Whitening:
        """Build a whitening model from moments, dropping components with negligible variance."""
        total_variance = float(moments.covariance.trace())
        variances, eigenvectors = leading_eigenpairs(moments.covariance, n_components)
        above_noise = variances > max(
            _RELATIVE_NOISE_FLOOR * total_variance,
            (np.spacing(moments.mean) ** 2).sum(),
        )
        return cls(
            moments.count,
            moments.mean,
            eigenvectors[:, above_noise],
            variances[above_noise],
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all vectors with only finite entries, zero-padding shorter ones.

    Vectors are centred before multiplication to avoid losing precision far from the origin.
    Duplicate rows are counted each time.
    """
    ship_package(df.sparkSession)
    vectors = few_partials(df.select(_to_double_array(column)))
    count, *sums = _summed(
        vectors, 0, lambda block: _prepend_ones_column(block).sum(axis=0)[None]
    )[0]
    if not sums:
        return Moments(int(count), np.zeros(0), np.zeros((0, 0)))
    approx_mean = np.array(sums) / count

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = _prepend_ones_column(block - approx_mean)
        return centred.T @ centred

    # The column of ones measures the rounding error in the first-pass mean.
    mean_products = _summed(vectors, len(approx_mean), compute_gram_matrix) / count
    correction = mean_products[0, 1:]
    return Moments(
        int(count),
        approx_mean + correction,
        mean_products[1:, 1:] - np.outer(correction, correction),
    )


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model with at most ``n_components`` components on all valid vectors.

    Null vectors and vectors with a null or non-finite entry are ignored. Zero-variance directions
    are dropped, so empty input or a single repeated vector yields no components.
    """
    if n_components < 1:
        raise ValueError("whitening needs at least one component")
    moments = compute_moments(df, column)
    if not np.isfinite(moments.covariance).all():
        raise ValueError(f"the entries of {column} are too large to be squared")
    return Whitening.of(moments, n_components)


def save_whitening(spark: SparkSession, model: Whitening, model_dir: str) -> None:
    """Save the model as one Parquet row in a new directory, so later vectors get the same axes."""
    arrays = (model.mean, model.components.T, model.variances)
    record = (model.count, *(array.tolist() for array in arrays), model.total_variance)
    create_small_dataframe(spark, [record], _MODEL_SCHEMA).write.parquet(model_dir)


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load a model written by :func:`save_whitening`, with no loss of precision."""
    count, mean, components, variances, total_variance = spark.read.parquet(
        model_dir
    ).first()
    eigenvectors = np.array(components).reshape(len(variances), len(mean)).T
    return Whitening(
        count, np.array(mean), eigenvectors, np.array(variances), total_variance
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add or replace ``output_column`` with each vector's component scores in standard deviations.

    All rows are preserved, and invalid vectors yield null. Vectors are zero-padded or truncated to
    the fitted dimensionality.
    """
    spark = df.sparkSession
    ship_package(spark)
    projection = model.components / np.sqrt(model.variances)
    broadcast_model = spark.sparkContext.broadcast((model.mean, projection))

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, matrix = broadcast_model.value
        is_valid = _valid_vector_mask(vectors)
        blocks = _blocks(vectors.filter(is_valid), len(mean))
        values = np.concatenate(
            [np.zeros(0), *(((b - mean) @ matrix).ravel() for b in blocks)]
        )
        offsets = np.pad(np.cumsum(is_valid, dtype=np.int32), (1, 0)) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return df.withColumn(output_column, project(_to_double_array(column)))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the covariance's maximum absolute deviation from the identity; 0 without vectors.

    On training data this validates the fit. On new data it detects drift that calls for a refit.
    """
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _to_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _prepend_ones_column(block: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(block)), block])


def _vector_lengths(vectors: pa.Array) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _valid_vector_mask(vectors: pa.Array) -> np.ndarray:
    """Return a mask of non-null vectors with only finite entries. Null entries count as NaN."""
    non_finite_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_valid[
        np.searchsorted(
            np.cumsum(_vector_lengths(vectors)), non_finite_indices, "right"
        )
    ] = False
    return is_valid


def _blocks(vectors: pa.Array, dim: int) -> Iterator[np.ndarray]:
    """Yield dense matrices with one vector per row, truncated or zero-padded to ``dim``."""
    rows_per_block = _BLOCK_ENTRIES // max(dim, 1)
    for start in range(0, len(vectors), rows_per_block):
        chunk = vectors.slice(start, rows_per_block)
        lengths = _vector_lengths(chunk)[:, None]
        entries = np.append(chunk.flatten().to_numpy(), 0.0)
        indices = np.cumsum(lengths)[:, None] - lengths + np.arange(dim)
        yield entries[np.where(np.arange(dim) < lengths, indices, -1)]


def _summed(
    vectors: DataFrame, min_dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices ``block_fn`` returns for all blocks of vectors, zero-padding smaller ones."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, dim = np.zeros((1, 1)), min_dim
        for batch in batches:
            valid_vectors = batch[0].filter(_valid_vector_mask(batch[0]))
            dim = _vector_lengths(valid_vectors).max(initial=dim)
            if dim > MAX_DIMENSIONS:
                raise ValueError(
                    f"a vector has {dim} dimensions, more than {MAX_DIMENSIONS}"
                )
            for block in _blocks(valid_vectors, dim):
                prev_total, total = total, block_fn(block)
                total[: prev_total.shape[0], : prev_total.shape[1]] += prev_total
        yield pa.record_batch({"row": np.arange(len(total)), "entries": list(total)})

    cells = (
        vectors.mapInArrow(sum_partition, "row long, entries array<double>")
        .select("row", F.posexplode("entries").alias("column", "entry"))
        .groupBy("row", "column")
        .agg(F.sum("entry"))
    )
    rows, columns, sums = (values.to_numpy() for values in cells.toArrow().columns)
    matrix = np.zeros((rows.max(initial=0) + 1, columns.max(initial=0) + 1))
    matrix[rows, columns] = sums
    return matrix
