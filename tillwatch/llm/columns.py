"""Column expressions shared by several corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(
    rows: DataFrame, output_columns: Sequence[str] = (), **temp_columns: Column
) -> DataFrame:
    """Pack the input columns into a ``row`` struct so ``temp_columns`` cannot collide with them.

    Input columns listed in ``output_columns`` are dropped so that they can be replaced.
    """
    row = F.struct("*").dropFields(*output_columns) if output_columns else F.struct("*")
    return rows.select(
        row.alias("row"), *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(rows: DataFrame, output_columns: Sequence[str] = ()) -> DataFrame:
    """Expand the ``row`` struct into the original columns, followed by ``output_columns``."""
    return rows.select("row.*", *output_columns)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array from one string, since ``lit`` would make a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    constants = long_array(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(constants, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)
