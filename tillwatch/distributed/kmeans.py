"""k-means implemented as Spark aggregations, fitting several models at once.

Points are rows with standardised coordinates in the columns named by :func:`coordinate_columns`.
If :data:`MODEL_COLUMN` is present, each point belongs to the model with that index; otherwise every
model uses all points. Each iteration is a single scan that shuffles a few partial sums per task,
and its result is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.centroids import (
    CELL_AXES,
    CELL_MARGIN,
    DISTANCE_FLOOR,
    HASH_RANGE,
    SAMPLING_MODULUS,
    TIE_RATIO,
    KMeansFit,
)
from tillwatch.functions.reshape import with_parameters

MODEL_COLUMN = "_model"
DISTANCE_COLUMN = "_squared_distance"
ROW_HASH_COLUMN = "_row_hash"
_SECOND_DISTANCE_COLUMN = "_second_squared_distance"

# Spark skips whole-stage codegen above 100 fields, so centres are compared in batches that fit.
_MAX_CENTRE_FIELDS = 80


def coordinate_columns(dimensions: int) -> list[str]:
    """Return the coordinate column names."""
    return [f"_x{index}" for index in range(dimensions)]


def squared_distance_sql(left_cols: Sequence[str], right_cols: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance between two sets of coordinate columns."""
    return " + ".join(
        f"pow({a} - {b}, 2D)" for a, b in zip(left_cols, right_cols, strict=True)
    )


def row_hash(*columns: str) -> Column:
    """Build :data:`ROW_HASH_COLUMN`, which makes sampling independent of partitioning."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_RANGE)).alias(ROW_HASH_COLUMN)


def assign_clusters(
    points: DataFrame, centres: Sequence[np.ndarray], decimals: int | None = None
) -> DataFrame:
    """Add ``cluster`` and :data:`DISTANCE_COLUMN` for the nearest centre in each row's model.

    Distances within floating-point tolerance, or equal when rounded to ``decimals``, are tied.
    Ties go to the lowest cluster index.
    """
    return _with_nearest_two(points, centres, decimals).drop(_SECOND_DISTANCE_COLUMN)


def _with_nearest_two(
    points: DataFrame, centres: Sequence[np.ndarray], decimals: int | None
) -> DataFrame:
    k = max(map(len, centres))
    dimensions = centres[0].shape[1]
    padded = np.full((len(centres), k, dimensions), np.inf)
    for model, model_centres in enumerate(centres):
        padded[model, : len(model_centres)] = np.where(
            np.isnan(model_centres), np.inf, model_centres
        )

    batch_size = max(1, _MAX_CENTRE_FIELDS // (dimensions + 1))
    for cluster_ids in np.array_split(np.arange(k), math.ceil(k / batch_size)):
        points = _update_nearest_two(
            points, padded[:, cluster_ids], cluster_ids[0], decimals
        )
    return points


def _update_nearest_two(
    points: DataFrame, centres: np.ndarray, offset: int, decimals: int | None
) -> DataFrame:
    """Update the cluster and two smallest distances with a batch of centres indexed from ``offset``."""
    point_cols = coordinate_columns(centres.shape[2])
    cluster_ids = range(offset, offset + centres.shape[1])
    centre_cols = [
        f"_centre{cluster_id}{axis}"
        for cluster_id in cluster_ids
        for axis in point_cols
    ]
    round_template = (
        "{}" if decimals is None else f"rint(({{}}) * 1e{decimals}) / 1e{decimals}"
    )
    distances = {
        f"_to{n}": round_template.format(
            squared_distance_sql(point_cols, [f"_centre{n}{x}" for x in point_cols])
        )
        for n in cluster_ids
    }
    labels, temp_cols = dict(zip(distances, cluster_ids, strict=True)), list(distances)
    if offset:
        renames = {
            DISTANCE_COLUMN: "_to_earlier",
            "cluster": "_earlier",
            _SECOND_DISTANCE_COLUMN: "_to_second",
        }
        points = points.withColumnsRenamed(renames)
        labels, temp_cols = {"_to_earlier": "_earlier", **labels}, [
            *temp_cols,
            *renames.values(),
        ]

    tie_threshold = (
        f"{DISTANCE_COLUMN} * {TIE_RATIO}D" if decimals is None else DISTANCE_COLUMN
    )
    when_clauses = " ".join(
        f"WHEN {dist} <= {tie_threshold} THEN {label}" for dist, label in labels.items()
    )
    other_distances = [
        f"if(cluster = {label}, NULL, {dist})" for dist, label in labels.items()
    ]
    other_distances.append("_to_second" if offset else "double('inf')")
    return (
        with_parameters(
            points, MODEL_COLUMN, centre_cols, centres.reshape(len(centres), -1)
        )
        .selectExpr(
            _select_except_sql(centre_cols),
            *(f"{dist} AS {name}" for name, dist in distances.items()),
        )
        .selectExpr(
            "*", f"least({', '.join(labels)}, double('inf')) AS {DISTANCE_COLUMN}"
        )
        .selectExpr("*", f"CASE {when_clauses} END AS cluster")
        .selectExpr(
            _select_except_sql(temp_cols),
            f"least({', '.join(other_distances)}) AS {_SECOND_DISTANCE_COLUMN}",
        )
    )


def _select_except_sql(columns: Sequence[str]) -> str:
    return f"* EXCEPT ({', '.join(columns)})"


def expand_rows_by_model(points: DataFrame, models: Sequence[int]) -> DataFrame:
    """Return the input rows for each of the given models, tagged with the model index."""
    models_sql = f"array({', '.join(map(str, models))})"
    if MODEL_COLUMN in points.columns:
        return points.filter(f"array_contains({models_sql}, {MODEL_COLUMN})")
    return points.selectExpr("*", f"explode({models_sql}) AS {MODEL_COLUMN}")


@dataclass
class DataFramePoints:
    """DataFrame-backed points for k-means fitting. Sampling requires :data:`ROW_HASH_COLUMN`."""

    points: DataFrame
    dimensions: int
    decimals: int | None = None
    _border: DataFrame | None = field(default=None, init=False)

    def totals(self, centres: np.ndarray, models: np.ndarray) -> np.ndarray:
        """Return the count, sum of squared errors and coordinate sums per model and cluster."""
        return self._summed(
            self._placed(centres, models), "cluster", centres.shape[:2]
        )[models]

    def draw(
        self,
        centres: np.ndarray,
        models: np.ndarray,
        multipliers: np.ndarray,
        bucket_counts: np.ndarray,
    ) -> np.ndarray:
        """Sample one point per model and hash bucket (``_lane``), weighted by squared distance.

        Each row gets an exponentially distributed key with its weight as the rate, and the row with
        the smallest key in each bucket is selected. Buckets with no eligible point yield NaN.
        """
        mixed_hash = f"{ROW_HASH_COLUMN} % {SAMPLING_MODULUS} * bigint(_multiplier) % {SAMPLING_MODULUS}"
        uniform = (
            f"({mixed_hash} + {ROW_HASH_COLUMN} / {HASH_RANGE}) / {SAMPLING_MODULUS}"
        )
        rate = f"if({DISTANCE_COLUMN} = double('inf'), 1D, {DISTANCE_COLUMN})"
        sampling_key = f"if({DISTANCE_COLUMN} > {DISTANCE_FLOOR}D, -log1p(-{uniform}) / {rate}, NULL) AS _wait"
        sampled_point_sql = ", ".join(
            f"min_by({axis}, _wait)" for axis in coordinate_columns(self.dimensions)
        )
        parameters = np.column_stack([multipliers, bucket_counts])
        samples_df = (
            with_parameters(
                self._placed(centres, models),
                MODEL_COLUMN,
                ["_multiplier", "_n"],
                parameters,
            )
            .selectExpr("*", sampling_key, f"{mixed_hash} % bigint(_n) AS _lane")
            .groupBy(MODEL_COLUMN, "_lane")
            .agg(F.expr(f"array({sampled_point_sql})"))
        )
        samples = np.full((len(centres), bucket_counts.max(), self.dimensions), np.nan)
        for model, bucket, point in samples_df.collect():
            samples[model, bucket] = point
        return samples[models]

    def cells(self, centres: np.ndarray) -> list[np.ndarray]:
        """Return each model's totals for non-empty cells, ordered by centre and then orthant."""
        (model_count, k, _), split_axes = centres.shape, coordinate_columns(
            min(self.dimensions, CELL_AXES)
        )
        assigned_df = with_parameters(
            self._placed(centres, np.arange(model_count)),
            f"{MODEL_COLUMN} * {k} + cluster",
            [f"_own{axis}" for axis in split_axes],
            np.vstack(centres)[:, : len(split_axes)] + CELL_MARGIN,
        )
        cell_sql = "cluster"
        for axis in split_axes:
            cell_sql = f"2 * ({cell_sql}) + int({axis} > _own{axis})"
        totals = self._summed(
            assigned_df, cell_sql, (model_count, k << len(split_axes))
        )
        return [cells[cells[:, 0] > 0] for cells in totals]

    def split(
        self, centres: np.ndarray, models: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, DataFramePoints]:
        """Return stable-point totals, border-point totals and the border points for further scans.

        A point is stable if its nearest centre is closer than the next by more than the margin.
        Border points are cached on their first scan, until the next split or :meth:`release`.
        """
        assigned_df = with_parameters(
            self._placed(centres, models), MODEL_COLUMN, ["_lead"], margins[:, None]
        )
        is_stable = f"sqrt({_SECOND_DISTANCE_COLUMN}) > sqrt({DISTANCE_COLUMN}) + _lead"
        # explode() blocks predicate pushdown, which would inline every distance into the filter.
        flagged_df = assigned_df.selectExpr(
            "*", f"explode(array({is_stable})) AS _is_safe"
        )
        shape = (len(centres), 2 * centres.shape[1])
        totals = self._summed(flagged_df, "2 * cluster + int(_is_safe)", shape)[models]
        self.release()
        self._border = (
            flagged_df.filter("NOT _is_safe")
            .select(MODEL_COLUMN, *coordinate_columns(self.dimensions))
            .persist()
        )
        return (
            totals[:, 1::2],
            totals[:, ::2],
            DataFramePoints(self._border, self.dimensions),
        )

    def release(self) -> None:
        """Unpersist the border points cached by :meth:`split`."""
        if self._border is not None:
            self._border.unpersist()

    def _placed(self, centres: np.ndarray, models: np.ndarray) -> DataFrame:
        return _with_nearest_two(
            expand_rows_by_model(self.points, models), centres, self.decimals
        )

    def _summed(
        self, assigned_df: DataFrame, group_sql: str, shape: tuple[int, int]
    ) -> np.ndarray:
        sums_sql = ", ".join(
            f"sum({name})"
            for name in ("1D", DISTANCE_COLUMN, *coordinate_columns(self.dimensions))
        )
        totals_df = assigned_df.groupBy(MODEL_COLUMN, F.expr(group_sql)).agg(
            F.expr(f"array({sums_sql})")
        )
        totals = np.zeros((*shape, 2 + self.dimensions))
        for model, group_id, group_totals in totals_df.collect():
            totals[model, group_id] = group_totals
        return totals


def run_lloyd_iteration(
    points: DataFrame, centres: np.ndarray, decimals: int | None = None
) -> KMeansFit:
    """Run one iteration of Lloyd's algorithm for a single model."""
    dataset = DataFramePoints(points, centres.shape[1], decimals=decimals)
    return KMeansFit.from_totals(
        centres, dataset.totals(centres[None], np.array([0]))[0]
    )


def find_extreme_point(
    points: DataFrame,
    centres: np.ndarray,
    farthest: bool = True,
    tie_break_cols: Sequence[str] = (),
    decimals: int | None = None,
) -> tuple[np.ndarray, float]:
    """Return the point farthest from (or nearest to) a model's centres and its squared distance."""
    point_cols = coordinate_columns(centres.shape[1])
    assigned_df = assign_clusters(
        expand_rows_by_model(points, [0]), [centres], decimals
    )
    sort_order = F.desc(DISTANCE_COLUMN) if farthest else F.asc(DISTANCE_COLUMN)
    distance, *point = (
        assigned_df.orderBy(sort_order, *tie_break_cols, *point_cols)
        .select(DISTANCE_COLUMN, *point_cols)
        .first()
    )
    return np.array(point), distance


def farthest_first_seeds(
    points: DataFrame,
    dimensions: int,
    k: int,
    tie_break_cols: Sequence[str],
    decimals: int,
) -> np.ndarray:
    """Select up to ``k`` seeds by farthest-first traversal (Gonzalez).

    The first seed is the point nearest the origin.
    """
    origin = np.zeros((1, dimensions))
    seeds = find_extreme_point(points, origin, False, tie_break_cols, decimals)[0][None]
    while len(seeds) < k:
        point, distance = find_extreme_point(
            points, seeds, True, tie_break_cols, decimals
        )
        if distance == 0:
            break
        seeds = np.vstack([seeds, point])
    return seeds
