"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's sampling rate is its target word count divided by its size. The integer part of the rate
is the number of guaranteed copies of each document. The rest of the target is sampled: documents
are ranked by random odds divided by their inclusion odds, and selected in that order. Sample size
is measured in words, because a fixed document count would miss the target when lengths vary widely.

Only one cutoff rank per source is joined back to the documents, so texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import materialize_with_broadcast_hint
from tillwatch.distributed.ordering import with_running_totals
from tillwatch.llm.columns import pack_columns, unpack_columns
from tillwatch.sources.workspace import materialize

OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Size and sampling configuration for a data mixture.

    ``budget`` is the output size as a multiple of the total input word count. No source is repeated
    more than ``max_epochs`` times. Within a source, the probability of an extra sampled copy is
    proportional to ``preference(row, size)``, which takes the input row as a struct and its word
    count. The default mildly favours longer documents. A null, NaN or negative preference is
    treated as 0.
    """

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    preference: Callable[[Column, Column], Column] = lambda row, size: F.log1p(size)

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs cannot be negative")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(
        F.col(source_column).alias("source"), F.lit(1).alias("one")
    )
    ranked = with_running_totals(
        sources.distinct(), [], [F.asc_nulls_last("source")], ["one"]
    )
    index = ((F.col("running_one") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weight_cycle])[index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and ``target``, and the number of ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source, and
    a source without a positive weight gets a target of 0. Each source's sampled word count is
    within half a document of its target. Null and empty texts have size 0 and only get the
    guaranteed copies.

    Sampling hashes the seed, id and text, so it is deterministic and duplicate rows are sampled
    together as one document. Empty input produces empty output. Input columns that share a name
    with an output column are overwritten.
    """
    rows = pack_columns(
        documents,
        OUTPUT_COLUMNS,
        **_sampling_columns(mixture, id_column, text_column, source_column),
    )
    return unpack_columns(_with_copy_counts(rows, weights, mixture), OUTPUT_COLUMNS)


def mix(
    documents: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by :func:`plan_mix`."""
    rows = pack_columns(
        documents, **_sampling_columns(mixture, id_column, text_column, source_column)
    )
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unpack_columns(
        _with_copy_counts(rows, weights, mixture).select("row", repeats)
    )


def _sampling_columns(
    mixture: Mixture, id_column: str, text_column: str, source_column: str
) -> dict[str, Column]:
    """Build the sampling columns. Wrapping the source in a struct makes it a null-safe join key."""
    return {
        "source": F.struct(F.col(source_column).alias("name")),
        "size": F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(_WORD)).cast(
            "long"
        ),
        "draw": F.xxhash64(F.lit(mixture.seed), id_column, text_column),
    }


def _with_copy_counts(
    rows: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    preference = mixture.preference(F.col("row"), F.col("size")).cast("double")
    rows = rows.withColumn(
        "preference", F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0))
    )
    doc_stats = materialize(rows.drop("row"))
    targets = materialize_with_broadcast_hint(
        _compute_source_targets(doc_stats, weights, mixture)
    )
    quotas = materialize_with_broadcast_hint(
        targets.join(
            _compute_rank_cutoffs(doc_stats.join(targets, "source")), "source", "left"
        )
    )
    is_sampled = (F.col("size") > 0) & (_pareto_rank() <= F.col("cut_off"))
    return rows.join(quotas, "source", "left").withColumn(
        "copies", F.col("certain") + F.when(is_sampled, 1).otherwise(0)
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    """Compute each source's size, target, guaranteed copy count and remaining words to sample."""
    weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    ).agg(F.sum(_to_decimal(F.col("weight"))).alias("weight"))
    sources = materialize(
        doc_stats.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum(_to_decimal(F.col("preference") * F.col("size"))).alias(
                "preferred_size"
            ),
        )
        .join(weights.filter("weight > 0"), "source", "left")
    )
    size = F.col("source_size")
    allocation = F.coalesce(
        F.col("weight") * _words_per_weight(sources, mixture), F.lit(0.0)
    )
    return (
        sources.withColumn(
            "target", F.least(allocation, size * float(mixture.max_epochs))
        )
        .withColumn(
            "certain", F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
        )
        .withColumn("sample_size", F.col("target") - F.col("certain") * size)
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return value.try_cast("decimal(38, 12)")


def _words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Compute the words per unit of weight after redistributing the excess from capped sources.

    Sources reach the ``max_epochs`` cap in order of size / weight. Each source gives a candidate
    rate, assuming that all earlier sources are capped and the rest share the remaining budget. No
    candidate overestimates and one is exact, so the maximum is the result.
    """
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    running_totals = with_running_totals(
        sources,
        [],
        [(size / weight).asc_nulls_last(), "source"],
        ["source_size", "weight"],
    )
    capped_words = (F.col("running_source_size") - size) * float(mixture.max_epochs)
    remaining_words = F.col("total_source_size") * float(mixture.budget) - capped_words
    remaining_weight = (
        F.col("total_weight").cast("double")
        - F.col("running_weight").cast("double")
        + weight
    )
    return (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )


def _pareto_rank() -> Column:
    """Rank by random odds / inclusion odds, with ties broken by ``draw``. Lowest is sampled first."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    inclusion_prob = F.try_divide(
        F.col("sample_size") * F.col("preference"), "preferred_size"
    )
    odds_against = F.try_divide(
        F.greatest(1 - inclusion_prob, F.lit(0.0)), inclusion_prob
    )
    ratio = F.coalesce(uniform / (1 - uniform) * odds_against, F.lit(float("inf")))
    return F.struct(ratio.alias("ratio"), "draw")


def _compute_rank_cutoffs(doc_stats: DataFrame) -> DataFrame:
    """Find each source's last rank whose document brings the sample closer to ``sample_size``."""
    ranked = (
        doc_stats.filter("size > 0 AND sample_size > 0")
        .groupBy("source", "sample_size", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_totals(ranked, ["source"], ["rank"], ["size"])
        .filter(F.col("running_size") - F.col("size") / 2 <= F.col("sample_size"))
        .groupBy("source")
        .agg(F.max("rank").alias("cut_off"))
    )
