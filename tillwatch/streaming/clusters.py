"""Incremental behaviour clustering of employee-months without reprocessing history."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.distributed import kmeans
from tillwatch.functions.calendar import UNKNOWN_MONTH, is_calendar_month
from tillwatch.functions.centroids import KMeansFit
from tillwatch.operators import clustering
from tillwatch.operators.clustering import MODEL_SCHEMA, ClusterModel, Scaling
from tillwatch.settings import EMPLOYEE_MONTH
from tillwatch.sources.schemas import ARCHIVE
from tillwatch.sources.workspace import create_small_dataframe
from tillwatch.streaming.job import StreamJob

_STEP_SCHEMA = f"step int, year_month string, new_rows array<bigint>, {MODEL_SCHEMA}"


@dataclass
class ClusterUpdates(StreamJob):
    """Streaming k-means with exponential decay.

    The first month gets a full fit. Each later month is one update step: rows are assigned to the
    nearest centroid, which moves toward them in proportion to their share of the cluster's weight.
    Existing weights are multiplied by ``decay`` whenever the latest month advances. Months within
    a batch are processed in order, so a backlog produces the same steps as monthly ingestion. Rows
    without a valid month form the final step of their batch, with no decay. The model is saved for
    every step.
    """

    decay: float = 0.9

    streamed = ARCHIVE

    def prepare(self) -> None:
        self.options = self.settings.clusters
        self.steps = self._table("steps")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        df = stream.select(*EMPLOYEE_MONTH, *self.options.features)
        df = df.withColumn(
            "year_month", F.coalesce(_valid_month(), F.lit(UNKNOWN_MONTH))
        )
        return {"steps": df.writeStream.foreachBatch(self._update)}

    def model(self) -> ClusterModel | None:
        """Return the current model for use with ``with_clusters``, or None if not yet fitted."""
        return self._state()[2]

    def _state(self) -> tuple[int, str, ClusterModel | None]:
        """Return the step count, the latest valid month seen and the current model."""
        if self.steps.latest_version() is None:
            return 0, "", None
        month, last = (
            self.steps.read().agg(F.max(_valid_month()), F.max(F.struct("*"))).first()
        )
        return (
            (last.step, month or "", ClusterModel.from_record(last))
            if last
            else (0, "", None)
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.steps.has_version(batch_id):
            return
        step, latest_month, model = self._state()
        records = []
        # Sort by month so each month's filter can skip cached blocks using their statistics.
        sorted_df = batch_df.sortWithinPartitions("year_month").persist()
        try:
            scalings = clustering.compute_scalings(
                sorted_df, self.options.features, "year_month"
            )
            for month, scaling in sorted(scalings.items()):
                month_df = sorted_df.filter(F.col("year_month") == month)
                is_newer_month = month != UNKNOWN_MONTH and month > latest_month
                if model is None:
                    (model,) = clustering.fit_models(
                        month_df, [scaling], [self.options]
                    )
                    new_row_counts = model.fit.sizes
                else:
                    decay = self.decay if is_newer_month else 1.0
                    model, new_row_counts = _update_model(
                        model, month_df, scaling, decay
                    )
                step, latest_month = step + 1, month if is_newer_month else latest_month
                records.append(
                    (step, month, new_row_counts.tolist(), *model.to_record())
                )
        finally:
            sorted_df.unpersist()
        self.steps.commit(
            create_small_dataframe(self.inputs.spark, records, _STEP_SCHEMA), batch_id
        )

    def result(self) -> DataFrame:
        """Return the new row count, weight, risk and unscaled centroid per step and cluster."""
        cluster = F.col("cluster")
        centroid_cols = [
            (
                F.col("member_means")[cluster][i] * F.col("feature_deviations")[i]
                + F.col("feature_means")[i]
            ).alias(name)
            for i, name in enumerate(self.options.features)
        ]
        return (
            self.steps.read()
            .select("*", F.posexplode("sizes").alias("cluster", "weight"))
            .filter(F.col("weight") > 0)
            .select(
                "step",
                "year_month",
                "cluster",
                F.col("new_rows")[cluster].alias("new_rows"),
                "weight",
                F.col("cluster_risks")[cluster].alias("cluster_risk"),
                *centroid_cols,
            )
        )


def _valid_month() -> Column:
    return F.when(is_calendar_month("year_month"), F.col("year_month"))


def _update_model(
    model: ClusterModel, month_df: DataFrame, month_scaling: Scaling, decay: float
) -> tuple[ClusterModel, np.ndarray]:
    """Run one update step and return the updated model and the new row count per cluster."""
    scaling = model.scaling.pooled_with(month_scaling)
    points = clustering.with_scaled_features(
        kmeans.expand_rows_by_model(month_df, [0]), [scaling]
    )
    centroids = scaling.to_standard(model.scaling.to_original(model.fit.means))
    # An initial fit on too few distinct rows leaves empty clusters; reseed them from distant points.
    for empty_cluster in np.flatnonzero(model.fit.sizes == 0):
        point, distance = kmeans.find_extreme_point(points, centroids)
        if distance > 1e-12:
            centroids[empty_cluster] = point
    new = kmeans.run_lloyd_iteration(points, centroids)
    weights = model.fit.sizes * decay + new.sizes
    mask = new.sizes > 0
    centroids[mask] += (new.sizes[mask] / weights[mask])[:, None] * (
        new.means - centroids
    )[mask]
    fit = KMeansFit(
        centroids, weights, centroids, model.fit.errors * decay + new.errors
    )
    return ClusterModel(scaling, fit), new.sizes
