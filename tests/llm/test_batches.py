"""Tests that Python workers receive untruncated texts in size-limited Arrow batches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from tests.support import spark_conf
from tillwatch.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    prepare_workers,
    small_batches,
)


def collect_batch_sizes(spark, n_rows, text_bytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = spark.range(0, n_rows, 1, 1).selectExpr(
        f"rpad(id, {text_bytes}, 'x') AS text"
    )
    prepare_workers(spark)
    return [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]


def test_limits_batch_size_for_long_texts(spark):
    sizes = collect_batch_sizes(spark, 200, 100_000)
    assert sum(sizes) == 200 * 100_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_text_exceeding_batch_limit_is_not_split(spark):
    assert collect_batch_sizes(spark, 2, 3 * BATCH_BYTES) == [3 * BATCH_BYTES] * 2


def test_small_batches_restores_session_config_on_exit(spark):
    session = spark.newSession()
    with small_batches(session):
        assert session.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
    assert session.conf.get(BATCH_BYTES_SETTING, None) is None
    session.conf.set(BATCH_BYTES_SETTING, "1024")
    with small_batches(session):
        pass
    assert session.conf.get(BATCH_BYTES_SETTING) == "1024"


def test_respects_explicitly_configured_batch_size(spark):
    with spark_conf(spark, {BATCH_BYTES_SETTING: 32 << 20}):
        assert collect_batch_sizes(spark, 200, 100_000) == [200 * 100_000]
