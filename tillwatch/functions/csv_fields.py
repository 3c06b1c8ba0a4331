"""CSV field splitting and strict type parsing for till exports, using built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in till exports.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# The only formats accepted for each type. Spark's own casts are far more permissive.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "int": r"-?[0-9]+(\.0)?|True|False",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes; return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(line.rlike(_VALID_LINE_PATTERN), fields)


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def unless_missing(field: Column) -> Column:
    """Replace any of the :data:`NULL_MARKERS` with null."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse the field as ``data_type``, returning null if it is invalid."""
    if data_type == "string":
        return field
    text = field
    if data_type == "int":
        digits = F.substring_index(field, ".", 1)
        text = (
            F.when(field == "True", "1").when(field == "False", "0").otherwise(digits)
        )
    return F.when(
        field.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
