"""Format-preserving pseudonymization of PII in text.

Validated numbers, dates and addresses are replaced using a keyed permutation over their format.
A card number maps to another card number of the same length, and equal values get equal
pseudonyms across documents, so the text stays readable and records can still be linked.

The operator is a single projection of DataFrame expressions, with no shuffle or lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import feistel
from tillwatch.llm.columns import let, pack_columns
from tillwatch.llm.personal_formats import FORMATS, PiiFormat

OUTPUT_COLUMNS = ("n_replaced", "replaced")

# A match must not be part of a longer word or a decimal fraction. A time may follow a date.
_BEFORE = r"(?<!\w)(?<!\d\.)"
_AFTER = r"(?:(?!\w)|(?=T\d\d:))"


def pseudonymize(
    documents: DataFrame,
    key: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in the text column and add the ``n_replaced`` and ``replaced`` columns.

    ``replaced`` lists the ``kind`` and ``pseudonym`` of each replacement in text order, never the
    original value. Text length is preserved, and matches that fail validation are left unchanged.
    ``inverse`` with the same key restores the originals. The query plan contains a digest of the
    key, so treat the job's plans and event logs as being as sensitive as the key itself.

    Null and empty texts pass through with no replacements. Texts are scanned in full regardless
    of length, duplicate rows get the same result, and empty input yields empty output. Input
    columns with the same names as the output columns are overwritten.
    """
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    pattern = f"{_BEFORE}(?:{'|'.join(f.pattern for f in formats)}){_AFTER}"
    text = F.col("text")

    def apply_replacements(matches: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, m: F.concat_ws("", gap, m["pseudonym"]),
        )
        replacements = F.filter(
            F.flatten(matches), lambda part: part["kind"].isNotNull()
        )
        new_text = F.when(
            F.size(replacements) > 0, F.array_join(segments, "")
        ).otherwise(text)
        return F.struct(new_text.alias("text"), replacements.alias("replaced"))

    def pseudonymize_parts(match: Column) -> Column:
        parts = F.coalesce(*(f.parts(match) for f in formats), F.array(match))
        return F.transform(
            parts, lambda part: _pseudonymize_match(part, key, formats, inverse)
        )

    raw_matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    result = let(F.transform(raw_matches, pseudonymize_parts), apply_replacements)
    return (
        pack_columns(documents, OUTPUT_COLUMNS, text=F.col(text_column))
        .select("row", F.inline(F.array(result)))
        .withColumn("row", F.col("row").withField(text_column, text))
        .select("row.*", F.size("replaced").alias("n_replaced"), "replaced")
    )


def _pseudonymize_match(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's ``kind`` and ``pseudonym``, or null and the original value if invalid."""

    def apply_format(format_index: Column) -> Column:
        def dispatch(func: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(format_index == i, func(f)) for i, f in enumerate(formats))
            )

        kind = dispatch(lambda f: F.lit(f.kind))
        permuted = feistel.permute(
            dispatch(lambda f: f.symbols(value)), key, kind, inverse
        )
        formatted = let(
            permuted, lambda digits: dispatch(lambda f: f.written(value, digits))
        )
        pseudonym = F.when(format_index.isNotNull(), formatted).otherwise(value)
        return F.struct(kind.alias("kind"), pseudonym.alias("pseudonym"))

    matching_indices = (
        F.when(value.rlike(f"^(?:{f.pattern})$"), F.when(f.valid(value), format_index))
        for format_index, f in enumerate(formats)
    )
    return let(F.coalesce(*matching_indices), apply_format)
