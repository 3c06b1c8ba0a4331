"""Tests spaced-seed matching against a brute-force search over all documents, items and offsets."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    create_df_with_conflicting_columns,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from tillwatch.distributed import joins
from tillwatch.llm import queries
from tillwatch.llm.decontamination import (
    RESULT_COLUMNS,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps(document, item):
    window = min(len(item), 16)
    min_matches = window - window * 3 // 16 if window >= 8 else window
    for offset in range(-len(item), len(document)):
        aligned_tokens = enumerate(item, offset)
        matches = [
            0 <= pos < len(document) and document[pos] == token
            for pos, token in aligned_tokens
        ]
        if (
            max(sum(matches[start : start + window]) for start in range(len(item)))
            >= min_matches
        ):
            return True
    return False


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, -1])
def test_find_overlaps_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    items = [words(rng, length) for length in (7, 8, 10, 11, 15, 16, 20, 30)]
    documents = []
    for _ in range(300):
        passage = rng.choice(items)[rng.choice((0, 0, 1, 3)) :]
        for pos in rng.sample(range(len(passage)), rng.randint(0, 4)):
            passage[pos] = "changed"
        documents.append(
            words(rng, rng.choice((0, 9))) + passage + words(rng, rng.choice((0, 9)))
        )
    expected = {
        (doc_id, item_id)
        for doc_id, document in enumerate(documents)
        for item_id, item in enumerate(items)
        if overlaps(document, item)
    }
    documents_df = create_df_with_conflicting_columns(
        spark, enumerate(map(" ".join, documents))
    )
    overlaps_df = find_overlaps(
        documents_df,
        create_df_with_conflicting_columns(
            spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
        ),
    )
    assert 100 < len(expected) < 200
    assert_same_rows(overlaps_df.select("document.id", "item_id"), expected)
    assert_native_plan(overlaps_df)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text("item", 20)
    other_item = generate_text("other", 20)
    reformatted_item = item.upper().replace(" ", ".\n")
    rows = [
        *[(1, f"Zero, one: {reformatted_item}!")] * 2,
        (1, "the same id, but clean"),
        (None, f"{other_item} {item} {item}"),
        (2, f"{generate_text('long', 50_000)} {other_item}"),
        (3, None),
        (4, ""),
    ]
    documents_df = create_df_with_conflicting_columns(spark, rows, also=RESULT_COLUMNS)
    benchmark_df = create_df_with_conflicting_columns(
        spark,
        [(7, item), (5, item), (6, other_item), (None, None), (8, "")],
        ITEMS_SCHEMA,
    )
    flagged = flag_contaminated(documents_df, benchmark_df).collect()
    assert_conflicting_columns_preserved(flagged)
    clean_result = (False, 0, None, None, None, None)
    expected = [
        *[(1, True, 2, 5, 20, 2, 21)] * 2,
        (None, True, 3, 5, 20, 20, 39),
        (2, True, 1, 6, 20, 50_000, 50_019),
        *((doc_id, *clean_result) for doc_id in (1, 3, 4)),
    ]
    assert_same_rows([(row.doc_id, *row[-7:-1]) for row in flagged], expected)
    empty_benchmark_result_df = flag_contaminated(documents_df, benchmark_df.limit(0))
    assert {row[-7:-1] for row in empty_benchmark_result_df.collect()} == {clean_result}
    assert flag_contaminated(documents_df.limit(0), benchmark_df).collect() == []


def test_matches_short_items_and_items_without_spaces(spark):
    question = "What is the capital of Australia? Canberra"
    cjk_question = (
        "一列火车以每小时六十公里的速度行驶，三个小时以后它离出发的车站有多远？"
    )
    benchmark_df = create_df_with_conflicting_columns(
        spark, enumerate([question, cjk_question, "Yes", "the capital"]), ITEMS_SCHEMA
    )
    expected = {
        question: (True, 1, 0, 2),
        f"A quiz. {question.upper()}, yes!": (True, 1, 0, 3),
        "What is the capital of Austria? Vienna": (False, 0, None, 1),
        "Yes, yes.": (False, 0, None, 1),
        "Yes.": (True, 1, 2, 1),
        f"请回答{cjk_question.replace('六', '八')}谢谢": (True, 1, 1, 0),
        "火车站离这里有多远？": (False, 0, None, 0),
    }
    documents_df = create_df_with_conflicting_columns(
        spark, enumerate(expected), also=["length", "seed"]
    )
    rows = flag_contaminated(documents_df, benchmark_df).collect()
    actual = {
        r.text: (r.contaminated, r.n_items, r.item_id, r.n_short_items) for r in rows
    }
    assert actual == expected
    clean_texts = {
        row.text for row in drop_contaminated(documents_df, benchmark_df).collect()
    }
    assert clean_texts == {text for text, result in expected.items() if not result[0]}


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="the masks miss"):
        OverlapRule(masks=("11111",))


def test_query_flags_documents_containing_benchmark_items(spark, small):
    def collect_normalized_texts(name):
        return [
            (row[0], " ".join(row.text.split()))
            for row in read_normalized_table(name).collect()
        ]

    def read_normalized_table(name):
        normalize_expr = (
            "lower(regexp_replace(text, '[^\\\\p{L}\\\\p{N}]', ' ')) AS text"
        )
        df = queries.read_table(spark, small, name)
        return df.selectExpr(df.columns[0], normalize_expr)

    items = [item for _, item in collect_normalized_texts("benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text in collect_normalized_texts("documents")
        if any(i in text for i in items)
    }
    flagged = queries.benchmark_overlaps(spark, small).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
