"""Classification of token sets with association rules (Liu, Hsu and Ma, 1998).

A rule states that an itemset of tokens implies a label. Spark's FP-growth finds the itemsets with
enough support, and those with enough confidence become rules. A row is classified by its matching
rule with the highest confidence; ties are broken by higher support, fewer tokens, then token order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed import joins
from tillwatch.llm.columns import pack_columns, unpack_columns
from tillwatch.sources.workspace import materialize, create_small_dataframe

RULE_SCHEMA = "tokens array<string>, label string, support bigint, confidence double"
_RULE_FIELDS = ("tokens", "label", "support", "confidence")

# FP-growth enumerates every subset of a frequent itemset, so limit baskets to about this size.
_BASKET_WIDTH = 14


@dataclass(frozen=True)
class MiningOptions:
    """Thresholds that an itemset must meet to become a rule.

    At least ``min_count`` examples, and a ``min_support`` fraction of all examples, must match its
    tokens and label. They must make up at least ``min_confidence`` of those matching its tokens.
    Inputs larger than ``max_examples`` are downsampled to about that size by key hash.
    """

    min_support: float = 0.001
    min_count: int = 10
    min_confidence: float = 0.8
    max_tokens: int = 3
    max_examples: int = 1_000_000

    def __post_init__(self) -> None:
        if not (0 < self.min_support <= 1 and 0.5 < self.min_confidence <= 1):
            raise ValueError(
                "min_support must lie in (0, 1] and min_confidence in (0.5, 1]"
            )
        if min(self.min_count, self.max_tokens, self.max_examples) < 1:
            raise ValueError(
                "min_count, max_tokens and max_examples must be at least 1"
            )


def mine_rules(
    examples_df: DataFrame, options: MiningOptions = MiningOptions()
) -> DataFrame:
    """Mine rules from examples with a ``key``, distinct ``tokens`` and a ``label``, all non-null.

    The result has the :data:`RULE_SCHEMA` columns plus ``anchor``, the rule's rarest token. Rules
    always outranked by a more general rule are pruned, which does not affect predictions. Empty
    input yields no rules.
    """
    examples_df = materialize(examples_df.select("key", "tokens", "label"))
    if (num_examples := examples_df.count()) > options.max_examples:
        examples_df = examples_df.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_examples)) < options.max_examples
        )
        num_examples = examples_df.count()
    min_count = max(
        options.min_count, math.ceil(round(options.min_support * num_examples, 9))
    )
    if num_examples < min_count:
        return create_small_dataframe(
            examples_df.sparkSession, [], f"{RULE_SCHEMA}, anchor string"
        )

    label_freq = F.when(F.isnotnull("label"), F.col("freq"))
    itemset_stats_df = materialize(
        _mine_frequent_itemsets(
            examples_df, num_examples, min_count, options.max_tokens
        )
        .groupBy("tokens")
        .agg(
            F.max_by("label", label_freq).alias("label"),
            F.max(label_freq).alias("support"),
            F.max("freq").alias("covered"),
            (F.max(label_freq) / F.max("freq")).alias("confidence"),
        )
    )
    return materialize(_prune_rules(itemset_stats_df, options.min_confidence))


def _mine_frequent_itemsets(
    examples_df: DataFrame, num_examples: int, min_count: int, max_tokens: int
) -> DataFrame:
    """Return itemsets as sorted ``tokens``, a nullable ``label`` and ``freq``; rows may repeat.

    Forty frequently co-occurring tokens would make FP-growth enumerate 2 ** 40 itemsets, although
    only the short ones are needed. Tokens are therefore hashed into buckets, and each combination
    of ``max_tokens`` buckets is mined in its own item namespace. Every short itemset is contained
    in some combination, with its full count. Typical baskets need just one combination, which
    holds all tokens.
    """
    max_itemset_size = _itemset_size_bound(examples_df, min_count)
    num_buckets = max(
        max_tokens, math.ceil(max_tokens * max_itemset_size / _BASKET_WIDTH)
    )
    bucket_combinations = ";".join(
        ",".join(map(str, c)) for c in combinations(range(num_buckets), max_tokens)
    )

    def encode_item(kind: str, value: Column) -> Column:
        return F.concat_ws(" ", "choice", F.lit(kind), value)

    def decode_items(kind: str) -> Column:
        fields = F.transform("items", lambda item: F.split(item, " ", 3))
        return F.transform(
            F.filter(fields, lambda parts: parts[1] == kind), lambda parts: parts[2]
        )

    def is_in_combination(token: Column) -> Column:
        bucket = F.pmod(F.xxhash64(token), F.lit(num_buckets)).cast("string")
        return F.find_in_set(bucket, "choice") > 0

    items = F.transform(
        F.filter("tokens", is_in_combination), lambda token: encode_item("token", token)
    )
    baskets_df = examples_df.select(
        "*", F.explode(F.split(F.lit(bucket_combinations), ";")).alias("choice")
    ).select(F.array_append(items, encode_item("label", F.col("label"))).alias("items"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5)
        / (num_examples * math.comb(num_buckets, max_tokens)),
        numPartitions=int(
            examples_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(
        F.size("items") <= max_tokens + 1
    )
    tokens = F.sort_array(decode_items("token"))
    label = F.get(decode_items("label"), 0)
    decoded_df = itemsets_df.select(
        tokens.alias("tokens"), label.alias("label"), "freq"
    )
    return decoded_df.filter(F.size("tokens").between(1, max_tokens))


def _itemset_size_bound(examples_df: DataFrame, min_count: int) -> int:
    """Return an upper bound on the size of a frequent itemset.

    This is the largest n for which at least ``min_count`` examples have n or more frequent tokens.
    """
    tokens_df = examples_df.select("key", "label", F.explode("tokens").alias("token"))
    frequent_tokens_df = materialize(
        tokens_df.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    basket_sizes_df = (
        joins.join_lookup(tokens_df, frequent_tokens_df, "token", ["key"], "inner")
        .groupBy("key", "label")
        .agg(F.count("*").alias("width"))
    )
    cumulative_count = 0
    for size, count in sorted(
        basket_sizes_df.groupBy("width").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count >= min_count:
            return size
    return 0


def _prune_rules(itemset_stats_df: DataFrame, min_confidence: float) -> DataFrame:
    """Keep confident rules that beat the confidence of every proper subset, and add anchors."""
    subsets = F.transform(
        F.sequence(F.lit(1), F.expr("shiftleft(1, size(tokens)) - 1")),
        lambda mask: F.filter("tokens", lambda _, index: F.getbit(mask, index) == 1),
    )
    subset_stats_df = itemset_stats_df.select(
        F.col("tokens").alias("part"),
        "covered",
        F.col("confidence").alias("part_confidence"),
    )
    candidates_df = itemset_stats_df.filter(F.col("confidence") >= min_confidence)
    rule_subsets_df = candidates_df.select(
        *_RULE_FIELDS, F.explode(subsets).alias("part")
    )
    max_subset_confidence = F.max(
        F.when(F.size("part") < F.size("tokens"), F.col("part_confidence"))
    )
    rarest_token = F.min(F.when(F.size("part") == 1, F.struct("covered", "part")))
    return (
        joins.join_lookup(rule_subsets_df, subset_stats_df, "part", ["tokens"], "inner")
        .groupBy(*_RULE_FIELDS)
        .agg(
            rarest_token["part"][0].alias("anchor"),
            max_subset_confidence.alias("rival"),
        )
        .filter("rival IS NULL OR rival < confidence")
        .drop("rival")
    )


def _rule_sort_key() -> Column:
    """Return a sort key that puts the highest-priority rule first."""
    return F.struct(-F.col("confidence"), -F.col("support"), F.size("tokens"), "tokens")


def with_deciding_rule(
    df: DataFrame, tokens: Column, rules_df: DataFrame, output_column: str = "rule"
) -> DataFrame:
    """Add or replace ``output_column`` with the best matching rule (:data:`RULE_SCHEMA`), or null.

    An inverted index lists each rule under its anchor, so a row is only checked against rules
    whose rarest token it contains. Small rule sets are broadcast to avoid shuffling the rows.
    """
    if rules_df.count() <= joins.MAX_BROADCAST_ROWS:
        return df.withColumn(output_column, _lookup_deciding_rule(tokens, rules_df))
    packed_df = pack_columns(df, [output_column], basket=F.coalesce(tokens, F.array()))
    baskets_df = (
        packed_df.select("basket")
        .distinct()
        .select("*", F.explode("basket").alias("anchor"))
    )
    best_rules_df = (
        joins.join_lookup(baskets_df, rules_df, "anchor", ["basket"], "inner")
        .filter(F.size(F.array_except("tokens", "basket")) == 0)
        .groupBy("basket")
        .agg(F.min_by(F.struct(*_RULE_FIELDS), _rule_sort_key()).alias(output_column))
    )
    packed_df = packed_df.withColumn("spread", F.col("row").cast("string"))
    return unpack_columns(
        joins.join_lookup(packed_df, materialize(best_rules_df), "basket", ["spread"]),
        [output_column],
    )


def _lookup_deciding_rule(tokens: Column, rules_df: DataFrame) -> Column:
    ranked_rules = rules_df.orderBy(_rule_sort_key()).toArrow()
    inverted_index = defaultdict(list)
    for rank, rule in enumerate(ranked_rules.select(["anchor", "tokens"]).to_pylist()):
        inverted_index[rule["anchor"]].append((rank, rule["tokens"]))
    columns = [ranked_rules[name].combine_chunks() for name in _RULE_FIELDS]
    rules_by_rank = pa.StructArray.from_arrays(columns, _RULE_FIELDS)
    broadcast_rules = rules_df.sparkSession.sparkContext.broadcast(
        (dict(inverted_index), rules_by_rank)
    )

    def find_best_rank(basket: set[str], postings: dict) -> int | None:
        candidate_ranks = (
            next(
                (
                    rank
                    for rank, antecedent in postings[token]
                    if basket.issuperset(antecedent)
                ),
                None,
            )
            for token in basket
            if token in postings
        )
        return min((rank for rank in candidate_ranks if rank is not None), default=None)

    @F.arrow_udf(f"struct<{RULE_SCHEMA}>")
    def find_deciding_rule(baskets: pa.Array) -> pa.Array:
        postings, rule_array = broadcast_rules.value
        ranks = [
            find_best_rank(set(basket or ()), postings)
            for basket in baskets.to_pylist()
        ]
        return rule_array.take(pa.array(ranks, pa.int32()))

    return find_deciding_rule(tokens)
