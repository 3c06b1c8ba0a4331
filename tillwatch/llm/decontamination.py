"""Benchmark decontamination by spaced-seed hashing (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens that a mask selects from an n-gram, so it tolerates substitutions
at the positions that the mask ignores. A seed shared by a document and a benchmark item gives a
candidate alignment, which is then verified token by token.

Everything is a DataFrame expression. The benchmark seeds are broadcast if there are few enough.
Otherwise they populate a Bloom filter that prefilters the document seeds before a shuffle join.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed import joins
from tillwatch.distributed.joins import (
    KeyBloomFilter,
    join_lookup,
    join_summary,
    materialize_with_broadcast_hint,
)
from tillwatch.functions.reshape import with_columns_evaluated_once
from tillwatch.llm.columns import document_key, pack_columns, unpack_columns
from tillwatch.sources.workspace import materialize

_LARGEST_OVERLAP_COLUMNS = ("item_id", "matched_tokens", "first_token", "last_token")
RESULT_COLUMNS = ("contaminated", "n_items", *_LARGEST_OVERLAP_COLUMNS, "n_short_items")

# Kana and Han characters are written without spaces, so each of them is a token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_TOKEN_PATTERN = (
    rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]++|[\p{{L}}&&[{_CJK_RANGES}]]"
)


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned tokens of which at most ``substitutions`` differ.

    The default is 13 matching tokens out of 16, which covers every shared 13-gram. A shorter item
    must match in full, with proportionally fewer substitutions, and an item under ``shortest_item``
    tokens must match exactly. Matches under ``telling_tokens`` occur in clean text by chance, so
    they are reported but only count as contamination if they span the entire document.

    The masks must be lossless: wherever the substitutions fall, at least one mask must still match.
    """

    window: int = 16
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = ("110111", "11001011")
    telling_tokens: int = 5

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        if not (
            0 < self.shortest_item <= self.window
            and 0 <= self.substitutions < self.window
        ):
            raise ValueError("shortest_item and substitutions must fit in the window")
        for length in range(self.shortest_item, self.window + 1):
            max_substitutions = length * self.substitutions // self.window
            for mismatches in itertools.combinations(range(length), max_substitutions):
                if not self._seeded(length, mismatches):
                    raise ValueError(
                        f"the masks miss {length} tokens changed at {mismatches}"
                    )

    def _seeded(self, length: int, mismatches: tuple[int, ...]) -> bool:
        match_bits = "".join(
            "0" if position in mismatches else "1" for position in range(length)
        )
        return any(re.search(mask.replace("0", "."), match_bits) for mask in self.masks)

    def equal_tokens_needed(self, item_length: Column) -> Column:
        """Return how many tokens must match within one window for an item of the given length."""
        window_size = F.least(item_length, F.lit(self.window))
        return (
            window_size - F.floor(window_size * self.substitutions / self.window)
        ).cast("int")


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the number of overlapping items ``n_items``, and the largest overlap.

    That overlap is described by ``item_id``, ``matched_tokens``, ``first_token`` and
    ``last_token``, which are null for clean documents. Ties are broken by lowest item id, then
    earliest position. Null and empty texts are clean, texts are never truncated, and duplicate rows
    get the same result. An empty benchmark flags nothing, empty input yields empty output, and
    input columns with the same name as a result column are replaced.

    ``n_short_items`` counts the matching items under ``shortest_item``, including chance matches.
    """
    overlap_sort_key = F.struct(
        (-F.col("matched_tokens")).alias("order"), *_LARGEST_OVERLAP_COLUMNS
    )
    is_significant, is_short, item_count = map(
        F.col, ("is_telling", "is_short", "n_items")
    )
    overlap_stats_df = (
        find_overlaps(documents_df, benchmark_df, rule, id_column, text_column)
        .groupBy("document", "item", is_significant, is_short)
        .agg(
            F.first("n_items").alias("n_items"),
            F.min(overlap_sort_key).alias("largest"),
        )
        .groupBy("document")
        .agg(
            F.sum(F.when(is_significant, item_count)).alias("n_items"),
            F.min(F.when(is_significant, F.col("largest"))).alias("largest"),
            F.sum(F.when(is_short, item_count)).alias("n_short_items"),
        )
        .select("document", "n_items", "largest.*", "n_short_items")
    )
    flagged_df = (
        pack_columns(
            documents_df, RESULT_COLUMNS, document=document_key(id_column, text_column)
        )
        .join(materialize_with_broadcast_hint(overlap_stats_df), "document", "left")
        .withColumn("contaminated", F.col("n_items").isNotNull())
        .fillna(0, ["n_items", "n_short_items"])
    )
    return unpack_columns(flagged_df, RESULT_COLUMNS)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`flag_contaminated` considers clean, unchanged."""
    overlaps_df = find_overlaps(
        documents_df, benchmark_df, rule, id_column, text_column
    ).filter("is_telling")
    packed_df = pack_columns(
        documents_df, document=document_key(id_column, text_column)
    )
    return unpack_columns(
        packed_df.join(
            materialize_with_broadcast_hint(overlaps_df.select("document").distinct()),
            "document",
            "anti",
        )
    )


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per verified alignment of a ``document`` (its id and text hash) with an item.

    The benchmark has ``item_id`` and ``text``. Tokens are lowercased runs of letters and digits.
    Items with identical tokens are deduplicated into one ``item``, with their count in ``n_items``
    and their lowest id in ``item_id``. The overlap has ``matched_tokens`` matches, from the
    document's ``first_token`` to its ``last_token`` (zero-based). For ``is_short`` items, only the
    first occurrence is reported. ``is_telling`` marks overlaps that count as contamination.
    """
    items_df = materialize(
        benchmark_df.groupBy(_tokenize(F.col("text")).alias("tokens"))
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
        .filter(F.size("tokens") > 0)
        .withColumns(
            {"item": F.monotonically_increasing_id(), "item_length": F.size("tokens")}
        )
    )
    texts_df = documents_df.select(
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    is_short = F.col("item_length") < rule.shortest_item
    overlaps_df = _find_fuzzy_overlaps(texts_df, items_df.filter(~is_short), rule)
    overlaps_df = overlaps_df.withColumns(
        {"is_short": F.lit(False), "is_telling": F.lit(True)}
    )
    short_lengths = (
        items_df.filter(is_short).agg(F.collect_set("item_length")).first()[0]
    )
    if not short_lengths:
        return overlaps_df
    return overlaps_df.unionByName(
        _find_exact_overlaps(texts_df, items_df.filter(is_short), short_lengths, rule)
    )


def _find_exact_overlaps(
    texts_df: DataFrame, items_df: DataFrame, lengths: list[int], rule: OverlapRule
) -> DataFrame:
    """Match short items in an extra scan. Each is its own seed, so hits need no verification."""
    tokenized_df = with_columns_evaluated_once(
        texts_df, {"tokens": _tokenize(F.col("text"))}
    )
    tokens = [F.col(f"stretch.token_{offset}") for offset in range(max(lengths))]
    ngrams = (
        F.when(tokens[n - 1].isNotNull(), F.concat_ws(" ", *tokens[:n]))
        for n in lengths
    )
    ngrams_df = tokenized_df.select(
        "document", F.size("tokens").alias("length"), "tokens"
    ).select("document", "length", _explode_ngrams(max(lengths)))
    ngrams_df = ngrams_df.select(
        "document", "length", "place", F.explode(F.array(*ngrams)).alias("seed")
    )
    item_seeds_df = items_df.withColumn("seed", F.array_join("tokens", " ")).drop(
        "tokens"
    )
    item_length = F.col("item_length")
    first_position = F.min("place")
    return (
        _match_seeds(ngrams_df.filter(F.isnotnull("seed")), item_seeds_df)
        .groupBy("document", "item", "item_id", "n_items", "length", item_length)
        .agg(
            item_length.alias("matched_tokens"),
            first_position.alias("first_token"),
            (first_position + item_length - 1).alias("last_token"),
            F.lit(True).alias("is_short"),
            (
                (item_length >= rule.telling_tokens) | (item_length == F.col("length"))
            ).alias("is_telling"),
        )
        .drop("length", "item_length")
    )


def _match_seeds(document_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Inner join the document seeds to the benchmark item seeds."""
    item_seeds_df = materialize(item_seeds_df)
    if (num_seeds := item_seeds_df.count()) <= joins.MAX_BROADCAST_ROWS:
        return document_seeds_df.join(F.broadcast(item_seeds_df), "seed")
    candidates_df = materialize(
        KeyBloomFilter(item_seeds_df.select("seed"), num_seeds).passing(
            document_seeds_df
        )
    )
    return join_lookup(candidates_df, item_seeds_df, "seed", ["document"], "inner")


def _find_fuzzy_overlaps(
    texts_df: DataFrame, items_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    alignments_df = materialize(_find_candidate_alignments(texts_df, items_df, rule))
    candidates_df = (
        texts_df.join(
            materialize_with_broadcast_hint(
                alignments_df.select("document").distinct()
            ),
            "document",
            "semi",
        )
        .dropDuplicates(["document"])
        .select("document", _tokenize(F.col("text")).alias("tokens"))
    )
    start = F.greatest("shift", F.lit(0))
    excerpts_df = alignments_df.join(candidates_df, "document").select(
        "document",
        "item",
        "shift",
        F.slice("tokens", start + 1, "item_length").alias("excerpt"),
    )
    return _verify_alignments(
        join_summary(excerpts_df, items_df, "item", "inner"), rule
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _explode_ngrams(length: int) -> Column:
    """Explode ``tokens`` into positions (``place``) and the n-grams starting there (``stretch``).

    Zips shifted copies of the tokens, which supports codegen, unlike a lambda over the positions.
    N-grams that run past the end of the text are padded with nulls.
    """
    num_tokens = F.size("tokens")
    shifted = (
        F.slice("tokens", offset + 1, num_tokens).alias(f"token_{offset}")
        for offset in range(length)
    )
    return F.posexplode(F.arrays_zip(*shifted)).alias("place", "stretch")


def _generate_seeds(
    tokenized_df: DataFrame, rule: OverlapRule, *passthrough_columns: str
) -> DataFrame:
    """Return one row per ``seed`` of the ``tokens``, with its start position (``place``)."""
    ngrams = _explode_ngrams(max(map(len, rule.masks)))

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = [
            F.col(f"stretch.token_{offset}")
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.when(
            selected_tokens[-1].isNotNull(),
            F.xxhash64(F.lit(mask_index), *selected_tokens),
        )

    seeds = F.array(*itertools.starmap(compute_seed, enumerate(rule.masks)))
    return (
        tokenized_df.select(*passthrough_columns, ngrams)
        .select(*passthrough_columns, "place", F.explode(seeds).alias("seed"))
        .filter(F.col("seed").isNotNull())
    )


def _find_candidate_alignments(
    texts_df: DataFrame, items_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the distinct document, item and token offset (``shift``) of each seed match."""
    tokenized_df = texts_df.select("document", _tokenize(F.col("text")).alias("tokens"))
    item_seeds_df = _generate_seeds(
        items_df, rule, "item", "item_length"
    ).withColumnRenamed("place", "item_place")
    shift = F.col("place") - F.col("item_place")
    return (
        _match_seeds(_generate_seeds(tokenized_df, rule, "document"), item_seeds_df)
        .select("document", "item", "item_length", shift.alias("shift"))
        .distinct()
    )


def _verify_alignments(alignments_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments with enough matching tokens in one window, and compute their spans."""
    excerpt_offset = F.least("shift", F.lit(0))
    match_positions = F.col("equal")
    window_starts = F.col("openers")
    end_offset = F.col("needed") - 1

    def is_match(position: Column) -> Column:
        return F.get("tokens", position) == F.get("excerpt", position + excerpt_offset)

    def is_window_start(index: Column) -> Column:
        return (
            F.get(match_positions, index + end_offset) - F.get(match_positions, index)
            < rule.window
        )

    windows_df = (
        alignments_df.withColumn(
            "equal", F.filter(F.sequence(F.lit(0), F.col("item_length")), is_match)
        )
        .withColumn("needed", rule.equal_tokens_needed(F.col("item_length")))
        .withColumn(
            "openers",
            F.filter(F.sequence(F.lit(0), F.size(match_positions)), is_window_start),
        )
    )
    first_index = F.array_min(window_starts)
    last_index = F.array_max(window_starts) + end_offset
    overlap = F.struct(
        (last_index - first_index + 1).alias("matched_tokens"),
        (F.get(match_positions, first_index) + F.col("shift")).alias("first_token"),
        (F.get(match_positions, last_index) + F.col("shift")).alias("last_token"),
    )
    # A filter would be pushed below the projections and recompute `equal` for every index.
    verified_overlap = F.inline(F.when(F.size(window_starts) > 0, F.array(overlap)))
    return windows_df.select("document", "item", "item_id", "n_items", verified_overlap)
