"""Helpers for building rows and columns from arrays of structs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numeric import double_sql


def labelled_struct_array(
    label_column: str, exprs: Mapping[Hashable, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per labelled set of expressions, for use with ``inline``.

    Unlike ``unpivot``, this supports several value columns per row.
    """
    return F.array(
        *(
            F.struct(
                F.lit(label).alias(label_column),
                *(v.alias(n) for n, v in fields.items()),
            )
            for label, fields in exprs.items()
        )
    )


def aggregate_into_rows(
    df: DataFrame, label_column: str, exprs: Mapping[Hashable, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per labelled set of aggregates in a single scan, even if ``df`` is empty."""
    return df.agg(labelled_struct_array(label_column, exprs).alias("rows")).select(
        F.inline("rows")
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, which Spark plans as a separate operator.

    As plain projections they would be inlined into every filter that uses them, and compiled into
    one method too large for the JVM to optimise.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_parameters(
    df: DataFrame,
    index: str,
    names: Sequence[str],
    lookup_table: Iterable[Iterable[float]],
) -> DataFrame:
    """Look up row ``index`` in a small numeric table and add its values as the named columns.

    The values enter the plan as data rather than as generated code, so a fit that reruns the same
    plan with new values compiles it only once.
    """
    structs = ", ".join(
        f"struct({', '.join(map(double_sql, row))})" for row in lookup_table
    )
    lookup_sql = f"slice(array({structs}), {index} + 1, 1)"
    return df.selectExpr("*", f"inline({lookup_sql}) AS ({', '.join(names)})")
