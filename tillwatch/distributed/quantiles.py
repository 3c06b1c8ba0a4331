"""Column quantiles computed from mergeable sketches, without a global sort."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import clip_lower, clip_upper, double_array

# A sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 2000

# Maximum number of partial sketches that one task has to merge.
MAX_PARTIALS = 8192

# Maximum number of values inside a bracket for it to be resolved exactly in one task.
MAX_BRACKET_VALUES = 100_000


# KLL size parameter for stored sketches. It gives a rank error within 0.07% at 99% confidence;
# the assumed error bound, 1 / accuracy, is three times that.
_STORED_SKETCH_SIZE = 4096
_STORED_SKETCH_ACCURACY = 500


def few_partials(rows: DataFrame) -> DataFrame:
    """Coalesce without a shuffle so that merging one sketch per partition stays cheap."""
    return rows.coalesce(MAX_PARTIALS)


def sketch_cuts(column: str, num_buckets: int) -> Column:
    """Aggregate a column into the approximate medians of ``num_buckets`` equal-frequency buckets.

    A value that spans several buckets is repeated. A column without values gives an empty array.
    """
    percentiles = double_array((i + 0.5) / num_buckets for i in range(num_buckets))
    return F.coalesce(
        F.percentile_approx(column, percentiles, 4 * num_buckets), double_array([])
    )


def mergeable_sketch(column: str) -> Column:
    """Aggregate the non-null values into a KLL sketch that can be stored and merged."""
    return F.kll_sketch_agg_double(F.col(column).cast("double"), _STORED_SKETCH_SIZE)


@dataclass(frozen=True)
class _Bracket:
    """Bounds enclosing both neighbours of a quantile, with at most ``inside`` values between."""

    column: str
    probability: float
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf
    value_count: int = 0

    @property
    def position(self) -> float:
        return self.probability * (self.value_count - 1)


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_bracket_values: int = MAX_BRACKET_VALUES,
    sketches: DataFrame | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles per column, or None if it has no values.

    Spark's exact percentile collects all distinct values in one task. Clamping a column to a
    bracket around the quantile preserves the quantile and leaves few distinct values, so sketches
    first narrow each bracket, by a factor of about 200 per scan, until it is small enough.

    ``sketches`` may hold, under each column's name, a :func:`mergeable_sketch` for each partition
    of the data. These replace the count scan and the first narrowing scan. The final scan
    validates them, so stale or mismatched sketches cost time but never change the result.
    """
    if not columns:
        return {}
    if sketches is None:
        counts = dict(
            zip(columns, rows.agg(*map(F.count, columns)).first(), strict=True)
        )
        brackets = _unbounded_brackets(counts, probabilities)
    else:
        counts, brackets = _brackets_from_sketches(sketches, columns, probabilities)
    max_size = max(max_bracket_values, _NARROWEST)
    while wide := [bracket for bracket in brackets if bracket.inside > max_size]:
        brackets = [
            bracket for bracket in brackets if bracket not in wide
        ] + _narrow_brackets(rows, wide)

    checks = [F.lit(True)]
    if sketches is not None:
        checks += [
            *(F.count(name) == n for name, n in counts.items()),
            *map(_contains_quantile, brackets),
        ]
    passed, *neighbours = rows.agg(
        F.array(*checks), *map(_interpolation_bounds, brackets)
    ).first()
    if not all(passed):
        return exact_quantiles(rows, columns, probabilities, max_bracket_values)
    quantiles = {}
    for bracket, (lower, upper) in zip(brackets, neighbours, strict=True):
        value = (
            lower
            if lower == upper
            else lower + (upper - lower) * (bracket.position % 1)
        )
        quantiles[bracket.column, bracket.probability] = value
    return {name: [quantiles.get((name, p)) for p in probabilities] for name in columns}


def _unbounded_brackets(
    counts: Mapping[str, int], probabilities: Sequence[float]
) -> list[_Bracket]:
    return [
        _Bracket(name, probability, inside=count, value_count=count)
        for name, count in counts.items()
        for probability in probabilities
        if count
    ]


def _brackets_from_sketches(
    sketches: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> tuple[dict[str, int], list[_Bracket]]:
    """Merge the stored sketches and return each column's value count and initial brackets."""
    percentiles = _shares()

    def summarise(name: str) -> Column:
        n = F.kll_sketch_get_n_double(name)
        return F.struct(
            n, F.when(n > 0, F.kll_sketch_get_quantile_double(name, percentiles))
        )

    merge_exprs = (
        F.kll_merge_agg_double(name, _STORED_SKETCH_SIZE).alias(name)
        for name in columns
    )
    merged_df = sketches.agg(*merge_exprs)
    summaries = dict(
        zip(columns, merged_df.select(*map(summarise, columns)).first(), strict=True)
    )
    counts = {name: count for name, (count, _) in summaries.items()}
    return counts, [
        _tighten_bracket(
            bracket, 0, *summaries[bracket.column], _STORED_SKETCH_ACCURACY
        )
        for bracket in _unbounded_brackets(counts, probabilities)
    ]


def _contains_quantile(bracket: _Bracket) -> Column:
    """Return an aggregate checking that both neighbours of the quantile lie within the bracket."""
    value = F.col(bracket.column)
    low_is_valid = F.count_if(value < bracket.low) <= math.floor(bracket.position)
    return low_is_valid & (
        F.count_if(value <= bracket.high) > math.ceil(bracket.position)
    )


# Narrowing evaluates this many evenly spaced ranks, and always makes progress above _NARROWEST.
_STEPS = 1000
_NARROWEST = 16


def _shares() -> Column:
    return double_array(step / _STEPS for step in range(_STEPS + 1))


def _narrow_brackets(rows: DataFrame, brackets: Sequence[_Bracket]) -> list[_Bracket]:
    percentiles = _shares()

    def summarise(column: str, low: float, high: float) -> Column:
        value = F.col(column)
        value_in_range = F.when((value > low) & (value < high), value)
        sketch = F.percentile_approx(value_in_range, percentiles, SKETCH_ACCURACY)
        return F.struct(F.count_if(value <= low), F.count(value_in_range), sketch)

    ranges = list(dict.fromkeys((b.column, b.low, b.high) for b in brackets))
    summaries = (
        few_partials(rows).agg(*(summarise(*bounds) for bounds in ranges)).first()
    )
    summary_by_range = dict(zip(ranges, summaries, strict=True))
    return [
        _tighten_bracket(b, *summary_by_range[b.column, b.low, b.high])
        for b in brackets
    ]


def _tighten_bracket(
    bracket: _Bracket,
    count_below: int,
    count_inside: int,
    cuts: list[float] | None,
    accuracy: int = SKETCH_ACCURACY,
) -> _Bracket:
    """Move the bounds to the nearest cuts that enclose the quantile, allowing for sketch error."""
    if not count_inside:
        return replace(bracket, inside=0)
    rank_error = count_inside / accuracy + 2
    rank = math.floor(bracket.position) - count_below
    low_idx = min(math.floor((rank - rank_error) / count_inside * _STEPS), _STEPS)
    high_idx = max(math.ceil((rank + 2 + rank_error) / count_inside * _STEPS), 0)
    return replace(
        bracket,
        low=cuts[low_idx] if low_idx >= 0 else bracket.low,
        high=cuts[high_idx] if high_idx <= _STEPS else bracket.high,
        inside=(min(high_idx, _STEPS) - max(low_idx, 0)) / _STEPS * count_inside
        + 2 * rank_error,
    )


def _interpolation_bounds(bracket: _Bracket) -> Column:
    """Return an aggregate of the two values that the quantile is interpolated between."""
    clamped = clip_upper(clip_lower(F.col(bracket.column), bracket.low), bracket.high)
    ranks = (math.floor(bracket.position), math.ceil(bracket.position))
    # A frequency of 2 gives each rank a constant interval, where percentile does not interpolate.
    percentiles = double_array(
        (2 * rank + 0.5) / (2 * bracket.value_count - 1) for rank in ranks
    )
    return F.percentile(clamped, percentiles, 2)
