"""Test near-duplicate detection against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.llm.support import (
    assert_matches_reference_sql,
    create_df_with_conflicting_columns,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from tillwatch.llm import (
    definitions,
    inverted_lists,
    near_duplicates,
    queries,
    shingles,
)
from tillwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups


def reference_shingles(text, shingle_size):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return {" ".join(tokens[start : start + shingle_size]) for start in starts}


def expected_groups(texts, shingle_size):
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    roots = brute.find_component_roots(
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    return [
        (n, len(shingle_set), roots.get(n, n), roots.get(n, n) == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[index] = word
    return edited


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.none() | st.text("aAbÉé\0  \t\x0b\n", max_size=14)), st.integers(1, 4)
)
def test_hash_overlap_matches_shingle_overlap(texts, shingle_size):
    hash_sets = map(
        set, shingles.shingle_hashes(pa.array(texts, pa.string()), shingle_size)
    )
    paired_sets = list(
        zip(
            hash_sets,
            (shingles.shingle_set((t or "").encode(), shingle_size) for t in texts),
        )
    )
    assert len(paired_sets) == len(texts)
    for (left_hashes, left_shingles), (
        right_hashes,
        right_shingles,
    ) in itertools.product(paired_sets, paired_sets):
        assert len(left_hashes & right_hashes) == len(left_shingles & right_shingles)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, longest_list=3)], ids=str
)
def test_groups_near_threshold_match_brute_force(spark, similarity):
    rng = random.Random(similarity.words)
    documents = []
    for length in (6, 12, 40, 150, 600):
        original = revision = words(rng, length)
        max_edits = 1 + length // (5 * similarity.words)
        documents += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(20)
        ]
        documents += [
            original[: length - num_dropped]
            for num_dropped in range(0, length // 2, 1 + length // 9)
        ]
        for _ in range(8):
            documents.append(
                revision := apply_random_edits(rng, revision, max_edits // 2)
            )
    shared_prefix = words(rng, 80)
    documents += [shared_prefix + words(rng, rng.randint(5, 60)) for _ in range(30)]
    rng.shuffle(documents)
    texts = list(map(" ".join, documents))
    expected = expected_groups(texts, similarity.words)
    assert 40 < sum(is_kept for *_, is_kept in expected) < len(texts) - 40
    groups = find_near_duplicate_groups(
        create_df_with_conflicting_columns(spark, enumerate(texts)), similarity
    )
    assert_same_rows(groups, expected)


def test_large_group_needs_linear_number_of_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    original_verified_links = near_duplicates.verified_links
    comparison_counts = []

    def spy_verified_links(pairs, *args):
        comparison_counts.append(pairs.count())
        return original_verified_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "verified_links", spy_verified_links)
    original = words(rng, 150)
    variants = [original] + [
        apply_random_edits(rng, original, 2 if n % 5 else 16) for n in range(1, 1500)
    ]
    documents = create_df_with_conflicting_columns(
        spark, enumerate(map(" ".join, variants))
    )
    groups = find_near_duplicate_groups(documents, SimilarityConfig(2))
    assert {row.doc_id for row in groups.filter("kept").collect()} == set(
        range(0, 1500, 5)
    )
    assert sum(comparison_counts) < 3 * 1500


def generate_templated_texts(count, choices):
    """Generate 200-word texts that differ only in every tenth word, which has `choices` variants."""
    rng = random.Random(choices)
    return [
        " ".join(
            f"w{n}" if n % 10 != 5 else f"w{n}-{rng.randrange(choices)}"
            for n in range(200)
        )
        for _ in range(count)
    ]


def brute_force_similar_pairs(texts):
    shingle_sets = [reference_shingles(text, 2) for text in texts]
    vocabulary = set().union(*shingle_sets)
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in vocabulary]
            for shingle_set in shingle_sets
        ],
        np.float32,
    )
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    return np.argwhere(
        np.triu(100 * overlaps >= 80 * (sizes + sizes[:, None] - overlaps), 1)
    ).tolist()


@pytest.mark.parametrize("count, choices", [(5000, 5), (1500, 8)])
def test_templated_texts_yield_unique_candidate_pairs_and_few_comparisons(
    spark, monkeypatch, count, choices
):
    original_first_meetings = inverted_lists.first_meetings
    original_verified_links = near_duplicates.verified_links
    candidate_dfs, comparison_counts = [], []

    def spy_first_meetings(*args):
        candidate_dfs.append(original_first_meetings(*args).checkpoint())
        return candidate_dfs[-1]

    def spy_verified_links(pairs, *args):
        comparison_counts.append(pairs.count())
        return original_verified_links(pairs, *args)

    monkeypatch.setattr(inverted_lists, "first_meetings", spy_first_meetings)
    monkeypatch.setattr(near_duplicates, "verified_links", spy_verified_links)
    texts = generate_templated_texts(count, choices)
    documents = create_df_with_conflicting_columns(spark, enumerate(texts))
    groups = find_near_duplicate_groups(
        documents, SimilarityConfig(2, longest_list=count // 20)
    )
    roots = brute.find_component_roots(brute_force_similar_pairs(texts))
    expected = [(doc_id, roots.get(doc_id, doc_id)) for doc_id in range(count)]
    assert_same_rows(groups.select("doc_id", "component_id"), expected)

    pairs = candidate_dfs[0].selectExpr("least(one, other)", "greatest(one, other)")
    assert pairs.count() == pairs.distinct().count() < 0.1 * count * (count - 1) / 2
    assert sum(comparison_counts) < 6 * count


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        *[(5, "a b c d e")] * 2,
        (6, "A\tB\nC  D E f"),
        (None, "a b c d e"),
        (None, "only one"),
        *[(7, None), (8, ""), (9, " \n")],
        *[(10, "Word"), (11, " word "), (12, "É"), (13, "é")],
        *[
            (14, f"{long_text} end"),
            (15, f"start {long_text}"),
            (16, long_text[: len(long_text) // 2]),
        ],
    ]
    documents = create_df_with_conflicting_columns(
        spark, rows, also=["kept", "n_shingles", "sketch"]
    )
    groups = find_near_duplicate_groups(documents, SimilarityConfig(2)).drop(
        "n_shingles"
    )
    expected = [(6, 5, False), (None, 5, False), (11, 10, False), (15, 14, False)]
    expected += [
        (doc_id, doc_id, True) for doc_id in (None, 5, 5, 7, 8, 9, 10, 12, 13, 14, 16)
    ]
    assert_same_rows(groups, expected)
    assert find_near_duplicate_groups(documents.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, small):
    result = queries.near_duplicate_components(spark, small)
    assert_matches_reference_sql(
        result, small, "documents", definitions.NEAR_DUPLICATE_COMPONENTS_SQL
    )
