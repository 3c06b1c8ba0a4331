"""Top-N and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.workspace import materialize

# Running totals are computed in blocks of at most 2 ** 16 rows.
_BLOCK_BITS = 16


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, optionally with a 1-based rank column.

    Spark also applies the limit (up to 1,000) before the shuffle, so each task emits at most
    ``n`` rows per group, however skewed the keys are.
    """
    rank = rank_column or "_rank"
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= n).drop("_rank")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<amount>`` and the group total ``total_<amount>``.

    Keys must be non-null, ``order`` unique within a group, and amounts integers. A distributed
    sort splits the rows into blocks of bounded size. Each block is summed independently and offset
    by the totals of the preceding blocks, so the group-wide window sees only one row per block.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order)
        .withColumns({"_place": F.monotonically_increasing_id(), "_all": F.lit(True)})
        .withColumn("_block", F.shiftright("_place", _BLOCK_BITS))
    )
    window = Window.partitionBy("_all", *keys)
    block_keys = ["_block", *keys]
    offsets_df = (
        sorted_df.groupBy("_all", *block_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *block_keys,
            *(
                (F.sum(a).over(window.orderBy("_block")) - F.col(a)).alias(f"_{a}")
                for a in amounts
            ),
            *(F.sum(a).over(window).alias(f"total_{a}") for a in amounts),
        )
    )
    frame = (
        Window.partitionBy(*block_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(offsets_df, block_keys).select(
        *df.columns,
        *(
            (F.sum(a).over(frame) + F.col(f"_{a}")).alias(f"running_{a}")
            for a in amounts
        ),
        *(f"total_{a}" for a in amounts),
    )
