"""Distributed primitives return exact results and spread hot keys across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute
from tests.support import get_executed_plan, spark_conf
from tillwatch.distributed import groups, joins
from tillwatch.distributed.ordering import with_running_totals, top_n_per_group
from tillwatch.distributed.quantiles import exact_quantiles
from tillwatch.functions import centroids
from tillwatch.functions.numeric import bucket_index

# Makes a few megabytes behave like a table that is far too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield skewed data: keys 1 and null each hold a third of the rows; most values are 0 or null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 2 + id % 1000 END AS key"
    value_expr = "CASE WHEN id % 10 < 5 THEN 0D WHEN id % 10 < 9 THEN hash(id) % 9000 / 7 END AS value"
    with spark_conf(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 150_000, 1, 16).selectExpr("id", key_expr, value_expr)


def largest_task_share(df, column):
    sizes = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_group_statistics_are_exact_and_avoid_skew(skewed, monkeypatch, can_broadcast):
    if not can_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result = groups.with_group_statistics(
        skewed, ["key"], ["id"], {"mean": F.avg("value")}, {"percentile": "value"}
    )
    pdf = result.toPandas()
    assert len(pdf) == pdf.id.nunique() == 150_000
    np.testing.assert_allclose(pdf.percentile, pdf.groupby("key").value.rank(pct=True))
    np.testing.assert_allclose(
        pdf["mean"], pdf.groupby("key").value.transform("mean"), atol=1e-9
    )
    assert largest_task_share(result, F.col("percentile") + F.col("mean")) < 0.08


def test_join_summary_splits_skewed_partition(skewed):
    means = skewed.groupBy("key").agg(F.avg("value").alias("mean"))
    joined = joins.join_summary(skewed, means, "key").where(
        "id + coalesce(mean, 0) < 0"
    )
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_is_salted_without_aqe(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    # The lookup has two rows for the hot key, null keys that never match, and many missing keys.
    lookup = spark.range(802).selectExpr("nullif(id % 800, 0) AS key", "id AS entry")
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("id", "key", "entry"))
    with spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        unsalted = skewed.join(lookup, "key", how)
        salted = joins.join_lookup(skewed, lookup, "key", ["id"], how)
        assert salted.columns == unsalted.columns
        assert (
            salted.agg(*checksum_aggs).first() == unsalted.agg(*checksum_aggs).first()
        )
        assert (
            largest_task_share(salted, "entry")
            < 0.2
            < largest_task_share(unsalted, "entry")
        )
        assert joins.join_lookup(skewed.limit(0), lookup, "key", ["id"], how).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "nullif(id % 7, 0) AS part")
    bloom_filter = joins.KeyBloomFilter(df.where("id % 4 = 0"))
    passing, failing = (
        fn(df).toPandas() for fn in (bloom_filter.passing, bloom_filter.failing)
    )
    assert len(passing) + len(failing) == 200_000
    assert (passing.id % 4 == 0).sum() == 50_000 and len(passing) < 50_100


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "3, Partial" in get_executed_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_sum_and_avoid_skew(skewed, keys):
    order = [F.desc("value"), "id"]
    totals = with_running_totals(skewed.fillna(0), keys, order, ["id"])
    window = Window.partitionBy(*keys)
    matches_window = (
        F.sum("id").over(window.orderBy(*order)) == F.col("running_id")
    ) & (F.sum("id").over(window) == F.col("total_id"))
    assert (
        totals.select(matches_window.alias("agrees")).where("agrees").count() == 150_000
    )
    assert largest_task_share(totals, "running_id") < 0.2


@pytest.mark.parametrize("size", [1, 2, 18, 1001, 60_002])
def test_quantiles_are_exact_with_minimum_bracket_size(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.normal(size=size),
        "tied": rng.choice([0.0, 0.0, 0.25, 1.0], size),
        "crowded": np.where(rng.random(size) < 0.3, 0.0, 0.5 + rng.random(size) * 1e-9),
        "gapped": np.where(np.arange(size) <= size // 4, 1.0, 9.0),
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn(
        "blank", F.lit(None).cast("double")
    )
    probabilities = [0, 0.25, 0.75, 1]
    actual = exact_quantiles(
        df.repartition(7), df.columns, probabilities, max_bracket_values=1
    )
    assert actual.pop("blank") == [None] * 4
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=1e-15
        )


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8])
def test_bucket_index(spark, cut_count):
    boundaries = [2.0 * index for index in range(cut_count)]
    rows = (
        spark.range(-1, 17)
        .select("id", bucket_index(F.col("id"), boundaries))
        .collect()
    )
    for value, bucket in rows:
        assert bucket == sum(b < value for b in boundaries) + sum(
            b <= value for b in boundaries
        )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0.0, 0.1, 0.2, 1.0])] * 3), min_size=1, max_size=40
    )
)
def test_small_store_clusters_are_nonempty_converged_and_order_independent(points):
    values = np.array(points)
    hashes = np.random.default_rng(0).integers(centroids.HASH_RANGE, size=len(values))
    params = {
        "count": 5,
        "seed": 42,
        "starts": 10,
        "tolerance": 0.0,
        "max_iterations": 300,
    }
    labels, risks = centroids.cluster_rows(values, hashes, **params)
    assert set(labels) == set(range(min(5, len(set(points)))))
    assert brute.evaluate_clustering(brute.standardize(values), labels)[1] == 0
    np.testing.assert_allclose(risks, brute.cluster_risks(values, labels), atol=1e-9)
    reversed_labels, _ = centroids.cluster_rows(values[::-1], hashes[::-1], **params)
    assert list(reversed_labels) == list(labels[::-1])
