"""Test sharding against a sequential implementation of consistent hashing with bounded loads."""

from __future__ import annotations

import bisect
import itertools
import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, spark_conf
from tillwatch.llm import queries
from tillwatch.llm.sharding import OUTPUT_COLUMNS, Ring, assign_shards


def expected_shard_slots(ring, positions):
    """Return the (shard, slot) for each hash ring position, assigned in input order."""
    capacities = ring.capacities(len(positions))
    loads = Counter()
    assignments = []
    for position in positions:
        start = bisect.bisect(ring.points, (position, ring.shards))
        clockwise_shards = (
            ring.points[i % len(ring.points)][1] for i in itertools.count(start)
        )
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        assignments.append((shard, loads[shard]))
        loads[shard] += 1
    return assignments


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    "ring", [Ring(8), Ring(5, virtual_nodes=2, slack=0.1)], ids=str
)
def test_assigns_rows_to_first_clockwise_shard_with_capacity(spark, ring):
    hashed_df = spark.range(3001).selectExpr("id AS doc_id", "xxhash64(id) AS position")
    sharded_df = assign_shards(hashed_df, ring)
    rows = sorted(sharded_df.collect(), key=lambda row: row.position)
    assert [(row.shard, row.slot) for row in rows] == expected_shard_slots(
        ring, [row.position for row in rows]
    )
    assert_native_plan(sharded_df)


def test_adding_shard_reassigns_near_minimal_number_of_rows():
    rng = random.Random(0)
    positions = sorted(rng.randrange(-(2**63), 2**63) for _ in range(9000))
    before = expected_shard_slots(Ring(8), positions)
    after = expected_shard_slots(Ring(9), positions)
    assert 1000 <= sum(old[0] != new[0] for old, new in zip(before, after)) < 1500


def test_hot_key_is_distributed_across_shards_and_tasks(spark):
    skewed_key_expr = "if(id % 3 = 0, NULL, id) AS key"
    skewed_df = spark.range(0, 30_000, 1, 4).selectExpr("id AS doc_id", skewed_key_expr)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_conf(spark, shuffle_conf):
        sharded_df = assign_shards(skewed_df, Ring(8), "key")
        actual = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_balanced_and_contiguous(actual, 8)
    assert max(Counter(row.task for row in actual).values()) < 30_000 / 8
    assert_same_rows(
        assign_shards(skewed_df.coalesce(1), Ring(8), "key"),
        [row[:-1] for row in actual],
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    documents = create_df_with_conflicting_columns(
        spark,
        [(1, "a"), (1, "a"), (None, None), (None, ""), (2, "b")],
        also=OUTPUT_COLUMNS,
    )
    actual = assign_shards(documents, Ring(8)).collect()
    assert len(actual) == 5 and len(actual[0]) == len(documents.columns)
    assert_balanced_and_contiguous(actual, 8)
    assert_conflicting_columns_preserved(actual)
    assert assign_shards(documents.limit(0), Ring(8)).collect() == []


def test_query_reports_bytes_and_checksums(spark, tmp_path):
    texts = [None, "", "é" * 500_000, "same", "same"]
    create_df_with_conflicting_columns(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.document_shards(spark, str(tmp_path)).collect())
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(b) + 1, zlib.crc32(b), "rows") for b in encoded
    ]
    assert_balanced_and_contiguous(rows, 8)
