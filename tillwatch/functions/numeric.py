"""Numeric expressions with explicit null handling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STDDEV = 1e-6


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def clip_lower(value: Column, lower: float) -> Column:
    """Clip the value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def clip_upper(value: Column, upper: float) -> Column:
    """Clip the value to an upper bound. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper, upper).otherwise(value)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return or_zero(F.try_divide(numerator, denominator))


def strict_sum(value: Column | str) -> Column:
    """Sum a column, returning null if any value is null."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column's non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def zscore(value: Column, mean: Column, stddev: Column | str) -> Column:
    """Compute the z-score, using :data:`MIN_STDDEV` if ``stddev`` is smaller or null."""
    return (value - mean) / F.greatest(stddev, F.lit(MIN_STDDEV))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles in a single call, regardless of its length."""
    return F.expr(f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)")


def bucket_index(value: Column, cuts: Sequence[float]) -> Column:
    """Find a value's bucket by binary search over ascending, distinct cut points.

    Bucket ``2i + 1`` holds the values equal to cut ``i``; bucket ``2i`` holds those strictly
    between it and the previous cut. Giving each cut its own bucket isolates heavily tied values.
    """
    cut_array = double_array(cuts)
    steps = [1 << bit for bit in reversed(range(max(len(cuts), 1).bit_length()))]
    bucket = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda i, step: F.when(
            F.get(cut_array, i + step - 1) < value, i + step
        ).otherwise(i),
        lambda i: i * 2 + flag(F.get(cut_array, i) == value),
    )
    return F.when(value.isNotNull(), bucket)
