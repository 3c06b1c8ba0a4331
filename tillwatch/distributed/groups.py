"""Add per-group statistics to every row, with handling for skewed groups.

A window partitioned by the group keys is cheapest because all metrics share one shuffle, but it
processes each group in a single task. Group sizes are therefore counted first, and the few
oversized (hot) groups use an equivalent, exact plan that distributes them across many tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.distributed.joins import broadcast_if_small
from tillwatch.distributed.quantiles import sketch_cuts
from tillwatch.functions.numeric import all_not_null, double_array, bucket_index
from tillwatch.functions.reshape import labelled_struct_array
from tillwatch.sources.workspace import materialize

# A group is hot if it exceeds the average shuffle partition size, clamped to these bounds. Below
# the minimum, splitting costs more than it saves; above the maximum, one task should not hold it.
MIN_HOT_ROWS = 25_000
MAX_GROUP_ROWS = 1_000_000
MAX_GROUP_ROWS_SETTING = "spark.tillwatch.maxGroupRows"

# A hot group must also exceed 1 / MAX_HOT_GROUPS of all rows, so a row per group can be broadcast.
MAX_HOT_GROUPS = 200_000

_MIN_CUTS, _MAX_CUTS = 64, 8192
_SKETCHED_ROWS_PER_CUT = 200
_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Groups(ABC):
    """Grouped rows with a size-appropriate strategy for computing group statistics."""

    rows: DataFrame
    keys: Sequence[str]
    identity: Sequence[str]

    @abstractmethod
    def with_statistics(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        percentiles: Mapping[str, str],
    ) -> DataFrame:
        """Add a column for each named group aggregate and percentile rank.

        The percentile rank is the value's average rank divided by the group's non-null count.
        """


class RegularGroups(Groups):
    """Groups that fit in a single task, plus null-key rows, which belong to no group.

    Null-key rows are salted across all tasks and get null for every statistic.
    """

    def with_statistics(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        percentiles: Mapping[str, str],
    ) -> DataFrame:
        has_group = all_not_null(self.keys)
        if "_scatter" not in df.columns:
            df = df.withColumn("_scatter", F.when(~has_group, F.hash(*self.identity)))
        group_window = unbounded_window = Window.partitionBy(*self.keys, "_scatter")
        # Each ranked column needs its own sort and window pass. Computing the aggregates in the
        # last pass avoids an extra pass and does not widen the rows being sorted.
        passes = []
        for name, column in percentiles.items():
            unbounded_window = _rank_window(column, group_window).rowsBetween(
                *_UNBOUNDED
            )
            percentile = _average_rank(column, group_window) / F.count(column).over(
                unbounded_window
            )
            passes.append({name: F.when(F.isnotnull(column), percentile)})
        *earlier_passes, last_pass = passes or [{}]
        last_pass |= {
            name: value.over(unbounded_window) for name, value in aggregates.items()
        }
        for columns in (*earlier_passes, last_pass):
            df = df.withColumns(
                {n: F.when(has_group, value) for n, value in columns.items()}
            )
        return df


@dataclass(frozen=True)
class HotGroups(Groups):
    """Groups too large for a single task. There are fewer than :data:`MAX_HOT_GROUPS` of them."""

    group_keys: DataFrame
    group_count: int
    row_count: int
    cut_count: int

    def with_statistics(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        percentiles: Mapping[str, str],
    ) -> DataFrame:
        df = result_df = materialize(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        if percentiles:
            result_df = result_df.join(
                self._percentiles(df, percentiles), "_row", "left"
            )
        if aggregates:
            summary_df = df.groupBy(*self.keys).agg(
                *(v.alias(n) for n, v in aggregates.items())
            )
            result_df = result_df.join(F.broadcast(summary_df), list(self.keys))
        return result_df.drop("_row")

    def _percentiles(self, df: DataFrame, percentiles: Mapping[str, str]) -> DataFrame:
        """Compute percentiles by ranking within range buckets and adding the lower buckets' counts.

        All columns are ranked in one shuffle in long format, then pivoted back by ``_row``.
        """
        values_df = self._sliced_values(df, percentiles)
        bucket_keys = [*self.keys, "_name", "_slice"]
        window = Window.partitionBy(*self.keys, "_name")
        bucket_sizes = (
            values_df.groupBy(*bucket_keys, "_salts")
            .agg(F.count("*").alias("_size"))
            .withColumn(
                "_below", F.sum("_size").over(window.orderBy("_slice")) - F.col("_size")
            )
            .withColumn("_total", F.sum("_size").over(window))
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
            .drop("_salts")
        )
        estimated_rows = len(percentiles) * self.group_count * (2 * self.cut_count + 1)
        salted_keys = [*bucket_keys, "_salt"]
        rank = F.when(F.col("_slice") % 2 == 1, (F.col("_size") + 1) / 2).otherwise(
            F.col("_rank")
        )
        percentile = (F.col("_below") + rank) / F.col("_total")
        return (
            values_df.withColumn("_salt", F.pmod(F.hash("_row"), F.col("_salts")))
            .withColumn(
                "_rank", _average_rank("_value", Window.partitionBy(*salted_keys))
            )
            .join(broadcast_if_small(bucket_sizes, estimated_rows), salted_keys)
            .groupBy("_row")
            .agg(
                *(
                    F.max(F.when(F.col("_name") == n, percentile)).alias(n)
                    for n in percentiles
                )
            )
        )

    def _sliced_values(
        self, df: DataFrame, percentiles: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per non-null value, with its range bucket (``_slice``) and salt count.

        As in range partitioning, the cut points are estimated from a sample. This affects bucket
        balance but never the result. Values equal to a cut point can be numerous but need no
        sorting, so their bucket gets one salt per occurrence of that cut point in the sketch.
        """
        fraction = min(self.cut_count * _SKETCHED_ROWS_PER_CUT / self.row_count, 1.0)
        sketches = df.sample(fraction, seed=0).agg(
            *(
                sketch_cuts(column, self.cut_count).alias(n)
                for n, column in percentiles.items()
            )
        )
        bucket_columns, struct_fields = {}, {}
        for (name, column), sketch in zip(
            percentiles.items(), sketches.first(), strict=True
        ):
            cuts, occurrences = np.unique(sketch, return_counts=True)
            salt_counts = np.ones(2 * len(cuts) + 1)
            salt_counts[1::2] = occurrences
            bucket_columns[f"_slice_{name}"] = bucket_index(F.col(column), cuts)
            bucket = F.col(f"_slice_{name}")
            salt_count = double_array(salt_counts)[bucket].cast("int")
            struct_fields[name] = {
                "_value": F.col(column),
                "_slice": bucket,
                "_salts": salt_count,
            }
        unpivoted = F.inline(labelled_struct_array("_name", struct_fields))
        return (
            df.withColumns(bucket_columns)
            .select("_row", *self.keys, unpivoted)
            .filter("_value IS NOT NULL")
        )


def _rank_window(column: str, group_window: WindowSpec) -> WindowSpec:
    return group_window.orderBy(F.asc_nulls_last(column))


def _average_rank(column: str, group_window: WindowSpec) -> Column:
    """Return the row's rank, giving ties the mean of their first and last positions."""
    ordered_window = _rank_window(column, group_window)
    return (F.rank().over(ordered_window) + F.count(column).over(ordered_window)) / 2


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> tuple[RegularGroups, HotGroups | None]:
    """Split the input by group size into regular groups and hot groups, if any.

    ``id_columns`` distinguish the rows within a group and are used only for salting.
    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    group_sizes = df.groupBy(*keys).count().dropna(subset=list(keys))
    total_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    threshold = _hot_group_threshold(df, total_rows or 0)
    if (max_group_size or 0) <= threshold:
        return RegularGroups(df, keys, id_columns), None

    hot_sizes = materialize(group_sizes.filter(F.col("count") > threshold))
    group_count, hot_row_count = hot_sizes.agg(F.count("*"), F.sum("count")).first()
    group_keys = hot_sizes.select(*keys)
    lookup_df = F.broadcast(group_keys)
    cut_count = min(max(8 * hot_row_count // threshold, _MIN_CUTS), _MAX_CUTS)
    regular_df, hot_df = (
        df.join(lookup_df, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return (
        RegularGroups(regular_df, keys, id_columns),
        HotGroups(
            hot_df, keys, id_columns, group_keys, group_count, hot_row_count, cut_count
        ),
    )


def _hot_group_threshold(df: DataFrame, total_rows: int) -> int:
    conf = df.sparkSession.conf
    avg_partition_rows = total_rows // int(conf.get("spark.sql.shuffle.partitions"))
    max_rows = int(conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))
    return max(
        min(max(avg_partition_rows, MIN_HOT_ROWS), max_rows),
        total_rows // MAX_HOT_GROUPS,
    )


def with_group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    percentiles: Mapping[str, str],
) -> DataFrame:
    """Apply :meth:`Groups.with_statistics` to regular and hot groups and union the results."""
    result_dfs = (
        groups.with_statistics(groups.rows, aggregates, percentiles).drop("_scatter")
        for groups in split_hot_groups(df, keys, id_columns)
        if groups
    )
    return reduce(DataFrame.unionByName, result_dfs)
