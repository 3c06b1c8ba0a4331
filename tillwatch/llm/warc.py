"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

A record has two binary columns. ``header`` holds its exact bytes up to the payload: the WARC fields
and, for a web response, the HTTP headers. ``payload`` holds the rest. A revisit record refers to an
earlier payload, so only its header is stored in a file, though its row may include the payload.
"""

from __future__ import annotations

import io
import itertools
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_lookup
from tillwatch.llm.batches import small_batches
from tillwatch.session import ship_package
from tillwatch.sources import files
from tillwatch.sources.workspace import materialize, written

RECORD_SCHEMA = "header binary, payload binary"

_RECORD_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 2 << 20
_READ_BYTES = 16 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_NOT_PADDING = re.compile(rb"[^\0]")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def field(name: str) -> Column:
    """Extract a WARC field from ``header``, or null if missing. HTTP headers are not searched."""
    fields = F.substring_index(
        F.decode("header", "ISO-8859-1"), _RECORD_TERMINATOR.decode(), 1
    )
    value = F.regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(
        F.make_valid_utf8(F.encode(value, "ISO-8859-1").cast("string")), F.lit("")
    )


def record_bytes() -> Column:
    """Serialize a record to its WARC bytes, excluding the two trailing line breaks."""
    is_revisit = field("WARC-Type") == "revisit"
    return F.when(is_revisit, F.col("header")).otherwise(F.concat("header", "payload"))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build a record for each row of ``page_id``, ``url`` and ``html``, encoding the HTML as UTF-8.

    Among identical payloads of at least ``min_revisit_bytes``, the page that sorts last by ID and
    URL becomes the response and the others become revisits of it. The ``Page-ID`` field holds the
    ID, if present. Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``,
    and whitespace in a URL is percent-encoded. Duplicate rows produce identical records. Payloads
    are never truncated, other columns are ignored, and empty input produces no records.
    """
    records = _with_headers(_build_captures(pages), captured_at, min_revisit_bytes)
    return records.select("header", "payload")


def build_headers_and_payloads(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`build_page_records`, but return (``header``, ``digest``) and ``payload`` separately.

    The join that finds revisits uses only narrow rows, however many payloads are duplicated.
    """
    captures = _build_captures(pages)
    metadata_df = written(captures.drop("payload"), "captures")
    headers = _with_headers(metadata_df, captured_at, min_revisit_bytes)
    return headers.select("header", F.unhex("digest").alias("digest")), captures.select(
        "payload"
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for char in "\t\n\r ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    return captures.withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
    )


def _with_headers(
    captures: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = captures.withColumn(
        "record_id", _record_id(F.lit(date), "page_id", "uri", "digest")
    )
    last_page = F.max(F.struct("page_id", "uri", "record_id"))
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(last_page.alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .select("digest", "original")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    joined_df = join_lookup(captures, materialize(originals), "digest", ["record_id"])
    return joined_df.withColumn("header", header.cast("binary"))


def _record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = F.sha2(F.concat_ws(" ", *key_columns), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def write_warc(
    records: DataFrame, output_dir: str, max_file_bytes: int = 128 << 20
) -> None:
    """Write records as ``part-*.warc.gz`` files to a new directory, visible only once complete.

    Each record is gzipped separately, so it can be read from its offset; see :func:`index_warc`.
    A file stays within ``max_file_bytes`` unless a single compressed record in it exceeds 2 MB or
    that limit. Spark's text writer passes bytes through unchanged, so the output uses its commit
    protocol and works on any file system it supports.
    """
    spark = records.sparkSession
    chunk_bytes = min(max_file_bytes, _CHUNK_BYTES)
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record
            for batch in batches
            for record in batch["record"].drop_null().to_pylist()
        )
        for chunk in _chunk_members(
            (_gzip_compress(record + _RECORD_TERMINATOR) for record in raw_records),
            chunk_bytes,
        ):
            # The writer appends a NUL byte to each row. Gzip members already end in one if their
            # uncompressed size is under 16 MB.
            nul_terminated = chunk + _gzip_compress(b"") if chunk[-1] else chunk
            yield pa.record_batch({"piece": [nul_terminated[:-1]]})

    chunks = records.select(record_bytes().alias("record")).mapInArrow(
        compress_partition, "piece binary"
    )
    writer = chunks.select(F.col("piece").cast("string")).write
    writer = writer.option("maxRecordsPerFile", max_file_bytes // chunk_bytes)
    with small_batches(spark), files.scratch_folder(
        spark, files.parent(spark, output_dir)
    ) as staging_dir:
        writer.text(staging_dir, compression="none", lineSep="\0")
        for index, name in enumerate(sorted(files.list_data_files(spark, staging_dir))):
            files.rename(
                spark, f"{staging_dir}/{name}", f"{staging_dir}/part-{index:05}.warc.gz"
            )
        files.rename(spark, staging_dir, output_dir)


def _gzip_compress(content: bytes) -> bytes:
    return zlib.compress(content, zlib.Z_BEST_SPEED, _GZIP_WBITS)


def _chunk_members(members: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into chunks of up to ``chunk_bytes``; yield oversized ones alone."""
    chunk = bytearray()
    for member in members:
        if chunk and len(chunk) + len(member) > chunk_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += member
    if chunk:
        yield bytes(chunk)


def read_warc(spark: SparkSession, input_path: str) -> DataFrame:
    """Read records from WARC files that are uncompressed, gzipped whole or gzipped per record.

    A task loads one raw file, which Spark limits to 2 GB, and decompresses it incrementally. A
    corrupt file fails the job with an error naming the file, so no record is silently dropped.
    """
    return _scan(
        spark,
        input_path,
        lambda _, content: _batch_records(parse_records(content)),
        RECORD_SCHEMA,
    )


def index_warc(spark: SparkSession, input_path: str) -> DataFrame:
    """Return each record's ``header`` and its gzip member's ``path``, ``offset`` and ``length``.

    Each member is itself a valid WARC file, so one range read fetches the record. A file that is
    not gzipped per record fails the job with an error naming the file.
    """

    def index_file(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        entries = []
        for member in filter(
            None, (byte_range for _, byte_range in _decompress_members(content))
        ):
            records = list(itertools.islice(parse_records(content[member]), 2))
            if len(records) > 1:
                raise ValueError("its records are not gzipped one by one")
            location = {
                "path": path,
                "offset": member.start,
                "length": member.stop - member.start,
            }
            entries += [{**location, "header": header} for header, _ in records]
        yield from pa.Table.from_pylist(entries).to_batches()

    return _scan(
        spark,
        input_path,
        index_file,
        "path string, offset long, length long, header binary",
    )


def _decompress_members(content: bytes) -> Iterator[tuple[bytes, slice | None]]:
    """Yield decompressed chunks, pairing each member's last chunk with its byte range in the file."""
    offset = 0
    while member := _NOT_PADDING.search(content, offset):
        offset = member.start()
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not (chunk := content[offset : offset + _READ_BYTES]):
                raise EOFError("the last gzip member is cut short")
            decompressed = decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)
            yield decompressed, (
                slice(member.start(), offset) if decompressor.eof else None
            )


class _GzipMemberReader(io.RawIOBase):
    """A stream over :func:`_decompress_members`. ``GzipFile`` would copy large buffers per member."""

    def __init__(self, content: bytes) -> None:
        self._parts = (chunk for chunk, _ in _decompress_members(content) if chunk)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _scan(
    spark: SparkSession,
    input_path: str,
    read_file: Callable[[str, bytes], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from read_file(path.as_py(), content.as_py())
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(f"damaged WARC file {path}: {error}") from error

    ship_package(spark)
    files_df = (
        spark.read.format("binaryFile").load(input_path).select("path", "content")
    )
    return files_df.mapInArrow(read_partition, schema)


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    headers, payloads, size = [], [], 0
    for header, payload in records:
        if size >= _BATCH_BYTES:
            yield pa.record_batch({"header": headers, "payload": payloads})
            headers, payloads, size = [], [], 0
        headers.append(header)
        payloads.append(payload)
        size += len(header) + len(payload)
    if headers:
        yield pa.record_batch({"header": headers, "payload": payloads})


def parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in a WARC file."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(_GzipMemberReader(content), 4 * _READ_BYTES)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with WARC/")
        lines, fields = [version], {}
        while lines[-1].strip():
            lines.append(stream.readline())
            name, _, value = lines[-1].lower().partition(b":")
            fields.setdefault(name, value.strip())
        length = int(fields.get(b"content-length", b"missing"))
        block = stream.read(length)
        if (
            len(block) != length
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError("a record does not end where its Content-Length says")
        start = _payload_offset(fields, block)
        yield b"".join(lines) + block[:start], block[start:]


def _payload_offset(fields: dict[bytes, bytes], block: bytes) -> int:
    if fields.get(b"warc-type") == b"revisit":
        return len(block)
    if (
        fields.get(b"content-type", b"").startswith(b"application/http")
        and _RECORD_TERMINATOR in block
    ):
        return block.index(_RECORD_TERMINATOR) + len(_RECORD_TERMINATOR)
    return 0
