"""Byte-exact round-trip tests for WARC files and the content-addressed archive."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_matches_reference_sql,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, spark_conf
from tillwatch.distributed import joins
from tillwatch.llm import archive, definitions, queries, warc
from tillwatch.llm.archive import Archive

PAGES_SCHEMA = "page_id bigint, url string, html string"
ALL_BYTES_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"


def record(warc_type: bytes, block: bytes, extra_headers: bytes = b"") -> bytes:
    """Build a synthetic WARC record with a third-party crawler's header formatting."""
    header = b"WARC/1.0\r\nwarc-type:  %s\r\n%sCONTENT-LENGTH: %d\r\n" % (
        warc_type,
        extra_headers,
        len(block),
    )
    return header + b"\r\n" + block + b"\r\n\r\n"


def read_gzip_parts(directory) -> bytes:
    return b"".join(
        gzip.decompress(part.read_bytes()) for part in directory.glob("part-*")
    )


def test_third_party_files_round_trip_with_deduplicated_payloads(spark, tmp_path):
    extra_headers = b"Content-Type: application/http\r\nX-Odd: \xff\r\n folded\r\n"
    records = [
        record(b"warcinfo", b""),
        *(
            record(
                b"response",
                b"HTTP/1.1 20%d\r\n\r\n" % n + ALL_BYTES_PAYLOAD,
                extra_headers,
            )
            for n in (0, 3, 3)
        ),
        record(b"revisit", b"HTTP/1.1 304\r\n\r\n", extra_headers),
        record(b"resource", ALL_BYTES_PAYLOAD),
        record(b"resource", ALL_BYTES_PAYLOAD * 9000),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:4]))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[4:]))
    )
    for name, buckets in (("plain.warc", 3), ("members.warc.gz", None)):
        store = Archive(spark, f"{tmp_path}/it's stored", buckets)
        store.add(warc.read_warc(spark, f"{tmp_path}/{name}"))
    digests = [
        hashlib.sha256(p).digest()
        for p in (b"", ALL_BYTES_PAYLOAD, ALL_BYTES_PAYLOAD * 9000)
    ]
    assert sorted(row.digest for row in store.payloads().collect()) == sorted(digests)

    warc.write_warc(store.records(), f"{tmp_path}/out")
    remaining = read_gzip_parts(tmp_path / "out")
    for original in records:
        assert original in remaining
        remaining = remaining.replace(original, b"", 1)
    assert not remaining and store.buckets == 3


def test_files_respect_size_limit_and_support_reads_by_offset(spark, tmp_path):
    rng = random.Random(0)
    blocks = [rng.randbytes(rng.randrange(4000)) for _ in range(300)] + [
        bytes(17 << 20)
    ]
    rows = [next(warc.parse_records(record(b"resource", block))) for block in blocks]
    warc.write_warc(
        create_df_with_conflicting_columns(spark, rows, warc.RECORD_SCHEMA),
        f"{tmp_path}/out",
        200_000,
    )
    sizes = [part.stat().st_size for part in tmp_path.glob("out/part-*.warc.gz")]
    assert len(sizes) > 3 and max(sizes) <= 200_000

    fetched = []
    for entry in warc.index_warc(spark, f"{tmp_path}/out").collect():
        file_bytes = Path(entry.path.removeprefix("file:")).read_bytes()
        fetched.append(gzip.decompress(file_bytes[entry.offset :][: entry.length]))
        assert fetched[-1].startswith(entry.header)
    assert sorted(fetched) == sorted(record(b"resource", block) for block in blocks)


def test_indexing_rejects_whole_file_gzip(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"resource", b"a") * 2)
    )
    with pytest.raises(
        PySparkException, match="whole.warc.gz: its records are not gzipped one"
    ):
        warc.index_warc(spark, str(tmp_path)).collect()


def test_export_cleans_up_on_failure_and_rejects_existing_directory(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "X'00' AS header", "binary(raise_error('lost')) AS payload"
    )
    with pytest.raises(Exception, match="lost"):
        warc.write_warc(failing_df, f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        warc.write_warc(failing_df, str(tmp_path))


def test_payload_join_spreads_hot_key_across_tasks_and_uses_bucketed_scan(
    spark, tmp_path
):
    payload_expr = "binary(string(if(id % 2 = 0, 0, id))) AS payload"
    records_df = spark.range(0, 8000, 1, 2).selectExpr(
        "binary(string(id)) AS header", payload_expr
    )
    store = Archive(spark, str(tmp_path))
    store.add(records_df)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_conf(spark, large_table_conf):
        rebuilt_df = store.records().withColumn("task", F.spark_partition_id())
        assert "Bucketed: true" in get_executed_plan(rebuilt_df)
        rows = rebuilt_df.collect()
    assert len({row.task for row in rows if row.payload == b"0"}) > 1
    assert_same_rows([row[:2] for row in rows], records_df)


def test_batch_writes_are_idempotent_and_header_plan_excludes_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    pages_df = create_df_with_conflicting_columns(
        spark, [(n, None, f"{max(n, 40) // 2}" * 600) for n in range(60)], PAGES_SCHEMA
    )
    headers_df, payloads_df = warc.build_headers_and_payloads(
        pages_df, queries.UNKNOWN_CAPTURE_TIME
    )
    assert "payload#" not in get_executed_plan(headers_df)
    store = Archive(spark, str(tmp_path), buckets=2)
    for _ in range(2):
        store.add_apart(headers_df, payloads_df, batch="crawl 2024/01")
    assert_same_rows(
        store.records(), warc.build_page_records(pages_df, queries.UNKNOWN_CAPTURE_TIME)
    )
    assert store.payloads().count() == 10


def test_stores_nulls_as_empty_bytes_and_detects_corruption(spark, tmp_path):
    store = Archive(spark, str(tmp_path), buckets=1)
    store.add(
        create_df_with_conflicting_columns(
            spark, [(None, None)], warc.RECORD_SCHEMA, also=["digest", "witness"]
        )
    )
    assert store.records().collect() == [(b"", b"")]
    # Simulate corruption by overwriting the stored payload.
    (part,) = tmp_path.glob("payloads-1/part-*")
    part.with_name(f".{part.name}.crc").unlink()
    pq.write_table(
        pq.read_table(part).set_column(2, "payload", pa.array([b"forged"])), part
    )
    with pytest.raises(PySparkException, match="lost or altered"):
        store.records().collect()


def test_rejects_digest_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_digest", lambda: F.substring("payload", 1, 1))
    records_df = create_df_with_conflicting_columns(
        spark, [(b"", b"ab"), (b"", b"ac")], warc.RECORD_SCHEMA
    )
    with pytest.raises(PySparkException, match="different payloads have the digest"):
        Archive(spark, str(tmp_path)).add(records_df)


@pytest.mark.parametrize(
    "content", [b"junk", record(b"resource", b"a")[:-5], b"WARC/1.1\r\n\r\n"]
)
def test_parser_rejects_malformed_files(content):
    with pytest.raises(ValueError):
        list(warc.parse_records(content))


def test_revisits_reference_original_response_and_omit_payload(spark, tmp_path):
    html = "é" * 500
    rows = [(1, "http://a.example/ü x\r\nPage-ID: 9", html), (None, "", None)]
    rows += [(2, None, html)] * 2
    records_df = warc.build_page_records(
        create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA),
        queries.UNKNOWN_CAPTURE_TIME,
    )
    warc.write_warc(records_df, f"{tmp_path}/out")
    result_df = warc.read_warc(spark, f"{tmp_path}/out")
    fields = map(warc.field, ("Page-ID", "warc-type", "WARC-Target-URI"))
    expected = [
        ("1", "revisit", "http://a.example/ü%20x%0D%0APage-ID:%209", 0),
        *[("2", "response", "about:blank", 1000)] * 2,
        (None, "response", "about:blank", 0),
    ]
    assert_same_rows(result_df.select(*fields, F.length("payload")), expected)
    (original_id,) = re.findall(
        rb"WARC-Refers-To: (<urn:uuid:.{36}>)", read_gzip_parts(tmp_path / "out")
    )
    assert b"WARC-Record-ID: " + original_id in read_gzip_parts(tmp_path / "out")


@pytest.mark.parametrize("copies", [0, 3])
def test_query_matches_reference_sql(spark, tmp_path, copies):
    htmls = [None, "", "x" * 999, "é" * 500, "<p>\r\n\r\n" * 100_000] * copies
    htmls += ["y" * (1000 + i) for i in range(copies)]
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages = [{"page_id": i - 2, "html": html} for i, html in enumerate(htmls)]
    pq.write_table(pa.Table.from_pylist(pages, schema), tmp_path / "pages.parquet")
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_reference_sql(
        result_df, str(tmp_path), "pages", definitions.ARCHIVED_PAGES_SQL
    )
