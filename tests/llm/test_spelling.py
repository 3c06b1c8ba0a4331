"""Test spelling variant grouping against brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df_with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tillwatch.distributed import joins
from tillwatch.llm import near_words
from tillwatch.llm.kd_tree import KdTree
from tillwatch.llm.spelling import (
    VariantRules,
    group_variants,
    extract_word_occurrences,
)
from tillwatch.sources.workspace import create_small_dataframe


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:mismatch_index] + longer[mismatch_index + 1 :] == shorter


def expected_groups(texts, rules=VariantRules()) -> list[tuple]:
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    frequent_words = (word for word, n in counts.items() if n >= rules.min_count)
    counts = {
        word: counts[word] for word in frequent_words if len(word) >= rules.min_length
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    corrections = {
        w: form
        for w, form in top_neighbor.items()
        if counts[form] >= rules.dominance * counts[w]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def build_variant_groups(spark, texts, rules=VariantRules(), **options):
    documents = create_df_with_conflicting_columns(
        spark, [(None, text) for text in texts], also=["word", "run", "n"]
    )
    return group_variants(extract_word_occurrences(documents, rules), rules, **options)


def create_vocabulary_df(spark, words):
    return create_small_dataframe(
        spark, [(word, len(word)) for word in words], "word string, n int"
    )


COUNTS = st.lists(
    st.lists(st.integers(0, 3), min_size=4, max_size=4), min_size=1, max_size=60
)


@settings(deadline=None)
@given(COUNTS, COUNTS, st.integers(0, 2), st.integers(0, 2))
def test_kd_tree_range_search_matches_brute_force(
    points, queries, max_deficit, max_surplus
):
    points, queries = np.array(points, np.int8), np.array(queries, np.int8)
    deltas = queries[:, None] - points
    query_ids, point_ids = np.nonzero(
        (deltas.clip(0).sum(2) <= max_deficit)
        & ((-deltas).clip(0).sum(2) <= max_surplus)
    )

    def search_leaves(tree):
        return [
            pair
            for hits in tree.leaves_near(queries, max_deficit, max_surplus)
            for pair in zip(*hits)
        ]

    full_tree = KdTree.of(points)
    covering_tree = KdTree.of(points[::3], leaf_size=2).covering()
    assert sorted(search_leaves(full_tree)) == sorted(
        set(zip(query_ids, full_tree.leaves_of(points)[point_ids]))
    )
    assert set(search_leaves(covering_tree)) >= set(
        zip(query_ids, covering_tree.leaves_of(points)[point_ids])
    )


@pytest.mark.parametrize("cell_letters", [near_words.MAX_LETTERS_PER_CELL, 400, 25])
def test_finds_each_near_pair_once_regardless_of_cell_size(spark, cell_letters):
    rng = random.Random(3)
    # The first two letters map to the same k-d tree axis, and the last is a UTF-16 surrogate pair.
    words = {"".join(rng.choices("aáb𐐨", k=rng.randint(1, 7))) for _ in range(1200)}
    pairs = near_words.find_near_pairs(create_vocabulary_df(spark, words), cell_letters)
    rows = pairs.collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted((row.word, row.other))) for row in rows) == expected
    assert all((row.n, row.other_n) == (len(row.word), len(row.other)) for row in rows)
    assert get_physical_plan(pairs).count("Exchange") == 1


def test_large_anagram_group_is_partitioned_across_cells(spark):
    words = [*map("".join, permutations("abcdefg")), "abcdef", "abcdefx", "abcdxefg"]
    vocabulary = create_vocabulary_df(spark, words)
    layouts = near_words._build_partition_layouts(
        vocabulary, 7 * len(words), cell_letters=2800
    )
    cell_assignments = pa.Table.from_batches(
        near_words._placed(vocabulary.toArrow().to_batches(), layouts)
    )
    members = cell_assignments.to_pandas().query("role == 0")
    assert (
        len(members) == len(words)
        and members.groupby(["box", "part"]).size().max() < 600
    )
    expected = {
        frozenset((a, b)) for a in words[-3:] for b in words if is_one_edit_apart(a, b)
    }
    actual = (
        near_words.find_near_pairs(vocabulary, 2800).select("word", "other").collect()
    )
    assert len(actual) == len(expected) and set(map(frozenset, actual)) == expected


def test_resolves_corrections_ties_and_chains(spark):
    word_counts = {
        "separate": 20_000,
        "seperate": 2000,
        "seperat": 200,
        "seperet": 20,
        "sepereti": 2,
        "colours": 30,
        "colourz": 30,
        "colourx": 3,
        "colouré": 4,
        "oclours": 2,
        "singular": 1,
        "colour": 900,
    }
    expected = [
        ("separate", None, "separate", 20_000, 1, None),
        ("seperate", "separate", "separate", 2000, 2, 20_000),
        ("seperat", "seperate", "separate", 200, 2, 2000),
        ("seperet", "seperat", "separate", 20, 2, 200),
        ("sepereti", "seperet", "separate", 2, 1, 20),
        ("colours", None, "colours", 30, 3, None),
        ("colourz", None, "colourz", 30, 3, None),
        ("colourx", "colours", "colours", 3, 3, 30),
        ("colouré", None, "colouré", 4, 3, None),
        ("oclours", None, "oclours", 2, 0, None),
    ]
    texts = [f"{word.title()}, " * n for word, n in word_counts.items()]
    assert_same_rows(build_variant_groups(spark, texts), expected)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_long_chains_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    rules = VariantRules(min_length=3, min_count=1, dominance=2)
    texts = [f"{'z' * (3 + step)} " * 2**step for step in range(7)]
    texts += [
        " ".join("".join(rng.choices("aAbÉé", k=rng.randint(2, 5))) for _ in range(900))
    ]
    assert_same_rows(
        build_variant_groups(spark, texts, rules, cell_letters=300),
        expected_groups(texts, rules),
    )


def test_handles_edge_case_texts(spark):
    long_word = "ab" * 150_000
    texts = [
        None,
        "",
        " \n",
        f"{long_word}c " * 20,
        f"{long_word} 7{long_word}",
        *["Änderung änderung x1y"] * 2,
    ]
    assert_same_rows(build_variant_groups(spark, texts), expected_groups(texts))
    assert len(expected_groups(texts)) == 4


@pytest.mark.parametrize("texts", [[], [None, "too few words"]])
def test_empty_vocabulary_yields_no_rows(spark, texts):
    result = build_variant_groups(spark, texts)
    assert (
        result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result.isEmpty()
    )
