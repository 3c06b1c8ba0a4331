"""Test MaxScore top-k search against brute-force scoring of every query-vector pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.support import (
    assert_matches_reference_sql,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwatch.llm import definitions, queries, search

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 7), st.integers(-3, 3))


def brute_force_top_k(corpus, query, k, excluded=None):
    scores = [
        (-sum(weight * vector.get(term, 0) for term, weight in query.items()), vec_id)
        for vec_id, vector in enumerate(corpus)
        if vec_id != excluded
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def build_shard(corpus):
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(vector) for vector in corpus], list_type)
    weights = pa.array([list(vector.values()) for vector in corpus], list_type)
    return search.Shard(
        pa.table({"id": range(len(corpus)), "terms": terms, "weights": weights})
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=25), SPARSE_VECTORS, st.integers(1, 5)
)
def test_shard_search_is_exact_with_ties_and_negative_weights(corpus, query, k):
    actual = build_shard(corpus).search(
        list(query), list(query.values()), k, excluded_id=1
    )
    assert list(zip(*actual)) == brute_force_top_k(corpus, query, k, excluded=1)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(SPARSE_VECTORS, max_size=25),
    SPARSE_VECTORS,
    st.integers(1, 5),
    st.integers(-9, 9),
)
def test_threshold_excludes_only_lower_scores(corpus, query, k, min_score):
    actual = build_shard(corpus).search(
        list(query), list(query.values()), k, least_score=min_score
    )
    assert list(zip(*actual)) == [
        hit for hit in brute_force_top_k(corpus, query, k) if hit[1] >= min_score
    ]


def test_shard_reads_no_postings_when_threshold_is_unreachable():
    shard = build_shard([{0: vec_id % 7, 1: vec_id % 5} for vec_id in range(1000)])
    ids, _ = shard.search([0, 1], [1, 1], 3, least_score=11)
    assert not len(ids) and shard.touched == 0


def test_later_shards_receive_each_row_once_and_return_few_hits(spark, monkeypatch):
    original_search, calls = search._searched, []

    def spy_search(vectors, *args):
        calls.append((vectors, original_search(vectors, *args)))
        return calls[-1][1]

    monkeypatch.setattr(search, "_searched", spy_search)
    dense = np.random.default_rng(1).integers(-99, 100, (400, 12))
    corpus = [dict(enumerate(row)) for row in dense.tolist()]
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in enumerate(corpus)
    ]
    vectors = create_df_with_conflicting_columns(spark, rows, VECTORS_SCHEMA)
    actual = search.top_k(
        vectors, vectors.filter("id < 60"), 3, block_rows=20, shard_postings=1000
    )
    expected_rankings = (
        (n, enumerate(brute_force_top_k(corpus, corpus[n], 3), 1)) for n in range(60)
    )
    assert_same_rows(
        actual, [(n, rank, *hit) for n, hits in expected_rankings for rank, hit in hits]
    )
    (first_pass_vectors, _), (second_pass_vectors, hits) = calls
    assert first_pass_vectors.count() // 3 + second_pass_vectors.count() == 400
    assert hits.count() < 0.9 * 60 * 3 * 4


def test_top_k_is_exact_with_small_or_empty_shards(spark):
    vectors = create_df_with_conflicting_columns(
        spark, [(n, [0, 1], [n, -1]) for n in range(4)], VECTORS_SCHEMA
    )
    actual = search.top_k(vectors, vectors.filter("id = 1"), 3, shard_postings=1)
    assert_same_rows(actual, [(1, 1, 3, 4), (1, 2, 2, 3), (1, 3, 1, 2)])


def test_common_low_weight_terms_are_probed_without_full_scan():
    corpus = [{0: 1 + vec_id % 3, 1: 1} for vec_id in range(5000)]
    for weight, vector in enumerate(corpus[::100], 50):
        vector[2] = weight
    shard = build_shard(corpus)
    query = {0: 1, 1: 1, 2: 1}
    assert list(zip(*shard.search([0, 1, 2], [1, 1, 1], 5))) == brute_force_top_k(
        corpus, query, 5
    )
    assert shard.touched < 100


def test_merged_shard_and_block_results_match_brute_force(spark):
    dense = np.random.default_rng(0).integers(-2, 3, (90, 4))
    corpus = [dict(enumerate(row)) for row in dense.tolist()]
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in enumerate(corpus)
    ]
    invalid_rows = [
        (None, [0], [9]),
        (100, None, None),
        (101, [0], [None]),
        (102, [0, 1], [9]),
    ]
    vectors = create_df_with_conflicting_columns(
        spark, rows + invalid_rows, VECTORS_SCHEMA, also=["score", "rank", "shard"]
    )
    actual = search.top_k(
        vectors, vectors.union(vectors), 4, True, shard_rows=20, block_rows=40
    )
    expected = [
        (vec_id, rank, *hit)
        for vec_id, query in enumerate(corpus)
        for rank, hit in enumerate(brute_force_top_k(corpus, query, 4, vec_id), 1)
    ]
    assert_same_rows(actual, expected)
    assert search.top_k(vectors.limit(0), vectors).collect() == []
    assert search.top_k(vectors, vectors.limit(0)).collect() == []


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    vectors = [[0.5, -0.0001], [1.0, 1.0], [], [1.0], *invalid_vectors]
    rows = [*enumerate(vectors), (1, [1.0, 1.0]), (100, None), (None, [1.0, 1.0])]
    embeddings = create_df_with_conflicting_columns(
        spark, rows, "vec_id long, embedding array<float>"
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        (0, 1, 3, 512 * 1024),
        (0, 2, 1, 511 * 1024),
        (0, 3, 1, 511 * 1024),
        (0, 4, 2, 0),
    ]
    assert_same_rows(queries.nearest_vectors(spark, str(tmp_path)), expected)


def test_includes_large_magnitude_vectors(spark, tmp_path):
    def run_query(name, vectors):
        embeddings = create_df_with_conflicting_columns(
            spark, vectors.items(), "vec_id long, embedding array<float>"
        )
        embeddings.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        return queries.nearest_vectors(spark, f"{tmp_path}/{name}").collect()

    scale = 1024**2
    actual = run_query("long", {0: [1, 0], 1: [0.5, 0.5], 2: [3e6, 0], 100: [0, 4e6]})
    first_query_hits = [
        (0, 1, 2, 3_000_000 * scale),
        (0, 2, 1, scale // 2),
        (0, 3, 100, 0),
    ]
    assert_same_rows(
        actual,
        [
            *first_query_hits,
            (100, 1, 1, 2_000_000 * scale),
            (100, 2, 0, 0),
            (100, 3, 2, 0),
        ],
    )

    unit_vectors = {vec_id: [0, 0, 1] for vec_id in range(3, 13)}
    actual = run_query(
        "huge", {0: [1, 1, 1], 1: [1e30, -1e30, 2], 2: [-1e30, 0, 0], **unit_vectors}
    )
    assert_same_rows(
        actual, [(0, 1, 1, 2 * scale), *((0, n - 1, n, scale) for n in range(3, 12))]
    )
    with pytest.raises(PySparkException, match="score of 7 for query 0 does not fit"):
        run_query("overflowing", {0: [1], 7: [1e30]})


def test_query_matches_reference_sql(spark, medium):
    result = queries.nearest_vectors(spark, medium)
    assert_matches_reference_sql(
        result, medium, "embeddings", definitions.NEAREST_VECTORS_SQL
    )
