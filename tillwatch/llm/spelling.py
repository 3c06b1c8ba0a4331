"""Group the spelling variants in a corpus under their canonical forms.

No dictionary is needed: a word is treated as a variant if it is at edit distance 1 from a much more
frequent word. :mod:`tillwatch.llm.near_words` finds the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_lookup
from tillwatch.llm.near_words import MAX_LETTERS_PER_CELL, find_near_pairs
from tillwatch.sources.workspace import written


@dataclass(frozen=True)
class VariantRules:
    """Tokenization and frequency thresholds for detecting spelling variants.

    Words are runs of ``letters``, and a form must be at least ``dominance`` times as frequent as its
    variant. Short words are excluded because one edit usually turns them into other valid words.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if min(self.min_length, self.min_count) < 1 or self.dominance <= 1:
            raise ValueError(
                "min_length and min_count must be at least 1, and dominance above 1"
            )


def extract_word_occurrences(
    documents: DataFrame,
    rules: VariantRules = VariantRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters.

    Only A to Z are lowercased, and texts are not truncated. Null and empty texts produce no rows,
    and duplicate rows are each counted.
    """
    tokens = F.regexp_extract_all(
        text_column, F.lit(f"{rules.letters}{{{rules.min_length},}}+"), 0
    )
    token = F.col("run")
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    tokens_df = documents.select(
        F.col(id_column).alias("doc_id"), F.explode(tokens).alias("run")
    )
    return tokens_df.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``."""
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts_df.filter(
        (F.length("word") >= rules.min_length) & (F.col("n") >= rules.min_count)
    )


def group_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    cell_letters: int = MAX_LETTERS_PER_CELL,
) -> DataFrame:
    """Group spelling variants, returning one row per word from :func:`count_words`.

    The input has one row per ``word`` occurrence. ``n_near`` counts the neighbours at edit distance
    1. The most frequent neighbour, with ties going to the first in code-point order, is the word's
    ``form`` if it meets the dominance ratio, and ``form_n`` is its count; otherwise both are null.
    ``root`` is the end of the ``form`` chain and identifies the group.

    Null words and other columns are ignored, words may be of any length, and empty input gives
    empty output.
    """
    vocabulary_df = written(count_words(occurrences, rules), "vocabulary")
    edges_df = find_near_pairs(vocabulary_df, cell_letters).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    is_dominant = F.col("other_n") >= rules.dominance * F.col("n")
    best_form = F.min(
        F.when(is_dominant, F.struct((-F.col("other_n")).alias("rarity"), "other"))
    )
    words_df = (
        edges_df.unionByName(vocabulary_df, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.count("other").alias("n_near"),
            best_form["other"].alias("form"),
            (-best_form["rarity"]).alias("form_n"),
        )
    )
    return _with_roots(words_df, rules).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_roots(words_df: DataFrame, rules: VariantRules) -> DataFrame:
    """Add ``root`` by resolving each ``form`` chain with pointer jumping.

    Counts grow geometrically along a chain, so chains are short and only the few frequent words can
    be intermediate nodes. Their pointers are doubled until they span the longest possible chain.
    """
    words_df = written(words_df.withColumn("root", F.coalesce("form", "word")), "forms")
    min_form_count = rules.dominance * rules.min_count
    pointers_df = words_df.filter(
        F.isnotnull("form") & (F.col("n") >= min_form_count)
    ).select("word", "root")
    max_form_count = words_df.agg(F.max("form_n")).first()[0] or 0
    hops = 1
    while min_form_count * rules.dominance ** (hops + 1) <= max_form_count:
        pointers_df = written(_advance_root_pointers(pointers_df, pointers_df), "links")
        hops = 2 * hops
    return _advance_root_pointers(words_df, pointers_df)


def _advance_root_pointers(df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    next_roots_df = pointers_df.select(
        F.col("word").alias("root"), F.col("root").alias("onward")
    )
    joined_df = join_lookup(df, next_roots_df, "root", ["word"])
    return joined_df.withColumn("root", F.coalesce("onward", "root")).drop("onward")
