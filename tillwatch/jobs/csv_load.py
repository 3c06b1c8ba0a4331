"""Load CSV inputs into typed tables so that downstream jobs do not have to parse text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tillwatch.distributed.concurrency import run_concurrently
from tillwatch.functions.csv_fields import NULL_MARKERS
from tillwatch.functions.numeric import sum_or_zero
from tillwatch.functions.reshape import aggregate_into_rows
from tillwatch.session import short_methods
from tillwatch.sources import schemas, sinks
from tillwatch.sources.csv_files import quoted
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.readers import READ_ERRORS, Source, summarize_error
from tillwatch.sources.workspace import create_small_dataframe

_REPORT_SCHEMA = (
    "input_name string, column_name string, loaded boolean, row_count bigint, null_count bigint,"
    " value_sum double, char_count bigint, line_breaks bigint, error string"
)


def load_csv_inputs(
    spark: SparkSession, sources: Mapping[str, Source | str], output: str
) -> DataFrame:
    """Write each named CSV input to ``<output>/<name>.parquet``, typed by column name.

    Returns control totals, one row per written column, for reconciliation with the source system.
    An input that cannot be read in full (e.g. a record has too many fields) produces no table and
    is reported in a single row with its ``error``. The other inputs are still loaded.
    """
    inputs = _csv_inputs(spark, sources)
    with short_methods(spark):
        reports = run_concurrently(
            *(partial(_load_csv_input, inputs, name, output) for name in sources)
        )
    empty_df = create_small_dataframe(spark, [], _REPORT_SCHEMA)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports, empty_df
    )


def load_sale_lines(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Load a sale-line CSV file of any size into a typed table and return that table.

    The file is split across tasks, even if it has quoted line breaks. A record with too many fields
    or an unterminated quoted field raises an error naming the file, and nothing is published.
    """
    inputs = _csv_inputs(spark, {schemas.SALE_LINES.name: source})
    with short_methods(spark):
        return sinks.write_parquet(inputs.sale_lines, inputs.apart(output))


def _csv_inputs(spark: SparkSession, sources: Mapping[str, Source | str]) -> Inputs:
    as_csv = partial(replace, format="csv", missing_tokens=NULL_MARKERS)
    return Inputs(
        spark, {name: as_csv(Source.of(source)) for name, source in sources.items()}
    )


def _load_csv_input(inputs: Inputs, name: str, output: str) -> DataFrame:
    try:
        source_df = inputs.read(schemas.get_table_spec(name))
        written_df = sinks.write_parquet(
            source_df, inputs.apart(f"{output}/{name}.parquet")
        )
    except READ_ERRORS as error:
        error_rows = [(name, False, f"{name} was refused: {summarize_error(error)}")]
        return create_small_dataframe(
            inputs.spark, error_rows, "input_name string, loaded boolean, error string"
        )
    totals = {field.name: _control_totals(field) for field in written_df.schema}
    return aggregate_into_rows(written_df, "column_name", totals).withColumns(
        {"input_name": F.lit(name), "loaded": F.lit(True)}
    )


def _control_totals(field: StructField) -> dict[str, Column]:
    column = F.col(quoted(field.name))
    null_value = F.lit(None).cast("long")
    is_numeric, is_string = (
        isinstance(field.dataType, dtype) for dtype in (NumericType, StringType)
    )
    return {
        "row_count": F.count("*"),
        "null_count": F.count_if(column.isNull()),
        "value_sum": (
            sum_or_zero(column.cast("double"))
            if is_numeric
            else null_value.cast("double")
        ),
        "char_count": sum_or_zero(F.length(column)) if is_string else null_value,
        "line_breaks": (
            sum_or_zero(F.regexp_count(column, F.lit("\n")))
            if is_string
            else null_value
        ),
    }
