"""Test each pipeline stage on its own input, with injected bad records. The toxic term is made up."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from pathlib import Path

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
    generate_text,
)
from tillwatch.sources.workspace import shared_folder, create_small_dataframe, written

BENCHMARK_TEXT = generate_text("item", 25)


def write_corpus(spark, corpus_dir, rows, labels):
    conflicting_columns = [
        "score",
        "predicted",
        "kept",
        "contaminated",
        "size",
        "copies",
        "shard",
    ]
    documents = create_df_with_conflicting_columns(
        spark, rows, f"{DOCUMENTS_SCHEMA}, source string", conflicting_columns
    )
    tables = {
        "documents": documents,
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return documents


def test_each_stage_removes_only_expected_records(spark, tmp_path):
    clean = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(90)]
    edge_cases = [
        (100, None, None),
        (101, "", "a"),
        (None, generate_text("no id", 3000), "a"),
    ]
    toxic = [
        (n, f"{generate_text(n, 30)}. You snarfwit! {generate_text(-n, 9)}", "a")
        for n in range(200, 230)
    ]
    duplicates = [
        (300, clean[0][1].upper(), "b"),
        (301, f"{clean[1][1]} more", None),
        clean[2],
    ]
    contaminated = [(400, f"{generate_text('leak', 60_000)} {BENCHMARK_TEXT}", "c")]
    labels = (
        [(n, 0) for n in range(90)] + [(n, 1) for n in range(200, 225)] + [(None, None)]
    )
    docs = write_corpus(
        spark, tmp_path, clean + edge_cases + toxic + duplicates + contaminated, labels
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.CURATION_STAGES:
        input_columns = docs.columns
        docs = written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == input_columns or name == "sharding"
        stage_outputs.append(docs.collect())
        assert_conflicting_columns_preserved(stage_outputs[-1])
    *filtered, mixed, sharded = (
        Counter(row[:3] for row in rows) for rows in stage_outputs
    )
    assert filtered == [
        Counter(clean + edge_cases + remaining)
        for remaining in (duplicates + contaminated, contaminated, [])
    ]

    # Weights of 5, 2 and 1 split the 18,000-word budget into 11,250, 4,500 and 2,250.
    word_counts = Counter()
    for _, text, source in mixed.elements():
        word_counts[source] += len((text or "").split())
    assert (
        abs(word_counts["a"] - 11_250) <= 1500
        and word_counts["b"] == 4500
        and abs(word_counts["c"] - 2250) <= 50
    )
    assert (
        mixed.keys() <= filtered[-1].keys()
        and max(mixed.values()) == 2
        and sharded == mixed
    )
    shard_sizes = Counter(row.shard for row in stage_outputs[-1])
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    ordered_texts = [
        row.text
        for row in sorted(stage_outputs[-1], key=lambda row: (row.shard, row.slot))
    ]
    assert (
        sum(previous == current for previous, current in pairwise(ordered_texts)) <= 2
    )


def test_empty_corpus_yields_no_shards_and_retains_only_final_table(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    shared_dir = Path(shared_folder(spark))
    existing_markers = set(shared_dir.glob("*/_SUCCESS"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["shard", "slot"] and result.collect() == []
    (new_marker,) = set(shared_dir.glob("*/_SUCCESS")) ^ existing_markers
    assert (
        new_marker.parent.name.startswith("sharding")
        and (tmp_path / "documents.parquet").exists()
    )
