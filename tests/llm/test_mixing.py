"""Test source mixing against reference implementations of target allocation and sampling."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
)
from tillwatch.llm import mixing, queries
from tillwatch.sources.workspace import create_small_dataframe

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def expected_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes.keys() - capped.keys()
        }
        scale = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def test_query_matches_reference_pareto_sample(spark, small):
    hashed_df = queries.read_table(spark, small, "documents").withColumn(
        "draw", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    documents = [
        (*row, len(row.text.split()))
        for row in hashed_df.drop("lang", "n_chars").collect()
    ]
    sizes = Counter()
    for _, _, source, _, size in documents:
        sizes[source] += size
    weights = dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    actual = {row.doc_id: row for row in queries.source_mix(spark, small).collect()}
    assert len(actual) == len(documents)

    for source, target in expected_redistributed_targets(
        sizes, weights, 1.5 * sizes.total()
    ).items():
        source_docs = [
            (doc_id, draw, size)
            for doc_id, _, s, draw, size in documents
            if s == source
        ]
        full_epochs, remaining_words = divmod(target, sizes[source])
        scale = remaining_words / sum(
            size * math.log1p(size) for _, _, size in source_docs
        )

        def pareto_sort_key(document, scale=scale):
            uniform = document[1] % 2**64 / 2**64
            probability = scale * math.log1p(document[2])
            odds_against = (
                max(1 - probability, 0) / probability if probability else math.inf
            )
            return uniform / (1 - uniform) * odds_against, document[1]

        for doc_id, _, size in sorted(source_docs, key=pareto_sort_key):
            copies = full_epochs + (size / 2 <= remaining_words)
            remaining_words -= size
            assert actual[doc_id][1:5] == (
                size,
                sizes[source],
                pytest.approx(target),
                copies * size,
            )
        sampled_words = sum(actual[doc_id].taken for doc_id, _, _ in source_docs)
        assert (
            abs(sampled_words - target) <= max(size for _, _, size in source_docs) / 2
        )


def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(spark):
    documents = spark.range(8000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'s' AS source"
    )
    mixture = mixing.Mixture(
        0.4, preference=lambda row, size: 1 + 2 * (row["doc_id"] % 2)
    )
    mixed_df = mixing.mix(
        documents, create_small_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA), mixture
    )
    counts_by_parity = Counter(row.doc_id % 2 for row in mixed_df.collect())
    assert counts_by_parity.total() == 3200 and counts_by_parity[
        1
    ] / 4000 == pytest.approx(0.6, abs=0.02)


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        *[(1, "a b", "twice")] * 2,
        (None, "word\x0b" * 100_000, None),
        (2, None, None),
        (3, " \t", "wordless"),
        (4, "a b c", "unweighted"),
    ]
    documents = create_df_with_conflicting_columns(
        spark, rows, SOURCED_DOCUMENTS_SCHEMA, also=mixing.OUTPUT_COLUMNS
    )
    weights = create_small_dataframe(
        spark, [("twice", 1.0), (None, 1.0), ("wordless", 1.0)], WEIGHTS_SCHEMA
    )
    plan_rows = mixing.plan_mix(documents, weights).collect()
    assert_conflicting_columns_preserved(plan_rows)
    assert Counter((row.doc_id, *row[-4:]) for row in plan_rows) == {
        (1, 2, 4, 8, 2): 2,
        (None, 100_000, 100_000, 99_998, 1): 1,
        (2, 0, 100_000, 99_998, 0): 1,
        (3, 0, 0, 0, 0): 1,
        (4, 2, 2, 0, 0): 1,
    }
    assert mixing.plan_mix(documents.limit(0), weights).collect() == []


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = create_small_dataframe(
        spark, [("a",), (None,), ("B",), ("é",), ("a",)], "source string"
    )
    expected = {"B": 5, "a": 2, "é": 1, None: 5}
    assert dict(mixing.assign_cyclic_weights(sources, [5, 2, 1]).collect()) == expected
