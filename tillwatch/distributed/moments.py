"""Mergeable moments: combine partial counts, means and variances without the raw values.

Moments are a struct of ``n``, ``mean`` and ``squares``, the sum of squared deviations from the
mean. Partial aggregates are only ever added, so an excluded one has no effect on the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.numeric import or_zero


def _moments_struct(n: Column, mean: Column, squares: Column) -> Column:
    return F.struct(
        or_zero(n).alias("n"), mean.alias("mean"), or_zero(squares).alias("squares")
    )


def clamped_mean(
    mean: Column | str, min_value: Column | str, max_value: Column | str
) -> Column:
    """Clamp a mean to the range of its values, so the mean of a constant column is exact.

    Z-scores divide by as little as 1e-6, which would magnify the rounding error of a long sum.
    """
    return F.least(F.greatest(mean, min_value), max_value)


def aggregate_moments(value: Column | str) -> Column:
    """Aggregate the non-null values into a moments struct."""
    mean = clamped_mean(F.avg(value), F.min(value), F.max(value))
    return _moments_struct(F.count(value), mean, F.var_pop(value) * F.count(value))


def with_cumulative_moments(
    df: DataFrame,
    columns: Mapping[str, str],
    window: WindowSpec,
    include_own: bool = True,
) -> DataFrame:
    """Add cumulative moments over an ordered window.

    ``columns`` maps each output name to its source moments column. Sums are taken relative to a
    pivot, the first mean, which keeps the variance accurate even when it is tiny compared with
    the mean.
    """
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    pivot_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    pivots, results = {}, {}
    for name, source in columns.items():
        moments = F.col(source)
        pivot = F.col(f"_pivot_{name}")
        pivots[f"_pivot_{name}"] = F.first(moments["mean"], ignorenulls=True).over(
            pivot_frame
        )
        count = moments["n"]
        offset = moments["mean"] - pivot
        n = F.sum(count).over(frame)
        shifted_sum = F.sum(count * offset).over(frame)
        shifted_squares = F.sum(moments["squares"] + count * offset * offset).over(
            frame
        )
        shifted_mean = F.try_divide(shifted_sum, n)
        squares = F.greatest(shifted_squares - shifted_sum * shifted_mean, F.lit(0.0))
        results[name] = _moments_struct(n, pivot + shifted_mean, squares)
    return df.withColumns(pivots).withColumns(results).drop(*pivots)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge two moments structs (Chan, Golub and LeVeque, 1979)."""
    n = left["n"] + right["n"]
    delta = or_zero(right["mean"] - left["mean"])
    shift = delta * F.try_divide(right["n"], n)
    mean = F.coalesce(left["mean"] + shift, right["mean"])
    return _moments_struct(
        n, mean, left["squares"] + right["squares"] + left["n"] * delta * shift
    )


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation, or null with fewer than two values."""
    return F.when(moments["n"] > 1, F.sqrt(moments["squares"] / (moments["n"] - 1)))
