"""Till export ingestion, checked against a character-by-character reference parser."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_records
from tillwatch import Inputs
from tillwatch.jobs import ingest
from tillwatch.plans.loading import queries
from tillwatch.sources.schemas import EXPORT_LINES, SALE_LINES, TILL_COLUMNS
from tillwatch.sources.stored_table import StoredTable

OPTIONAL_COLUMNS = {"store_id", "pos_terminal_id", "refund_amount", "till_note"}


def split_line(text):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def parse_value(text, dtype):
    if text in (None, "", "NA", "N/A", "NaN", "null", "NULL"):
        return None
    if dtype == "string":
        return text
    if dtype == "timestamp_ntz":
        timestamp = datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        if str(timestamp) != text.replace("T", " "):
            raise ValueError(text)
        return timestamp
    if dtype == "int":
        text = {"True": "1", "False": "0"}.get(text, text.removesuffix(".0"))
    if not all(
        part.isascii() and part.isdigit() for part in text.removeprefix("-").split(".")
    ):
        raise ValueError(text)
    if dtype == "double":
        return float(text)
    limit = 2 ** (31 if dtype == "int" else 63)
    if not -limit <= int(text) < limit:
        raise ValueError(text)
    return int(text)


def validate_line(header, text):
    if not set(TILL_COLUMNS) - OPTIONAL_COLUMNS <= set(header or ()):
        return "header", None
    fields = split_line(text)
    if fields is None or len(fields) != len(header):
        return "shape", None
    raw_record = dict(reversed(list(zip(header, fields, strict=True))))
    try:
        values = [
            parse_value(raw_record.get(name), dtype)
            for name, dtype in TILL_COLUMNS.items()
        ]
    except ValueError:
        return "value", None
    return ("value", None) if values[0] is None else ("ok", values)


def parse_export_lines(folder):
    lines = sorted(tuple(line.values()) for line in read_records(folder, EXPORT_LINES))
    headers = {
        file_name: split_line(text)
        for file_name, line_no, text in lines
        if line_no == 1
    }
    for file_name, line_no, text in lines:
        if line_no > 1 and text:
            status, values = validate_line(headers.get(file_name), text)
            yield file_name, line_no, status, *(values or [None] * len(TILL_COLUMNS))


def test_ingest_parses_or_rejects_every_line(spark, folder):
    expected = list(parse_export_lines(folder))
    assert {line[2] for line in expected} == {"ok", "header", "shape", "value"}
    assert_same_rows(queries.export_csv_ingest(spark, folder), expected)


def test_ledger_merge_keeps_latest_record_per_transaction(spark, folder):
    lines = sorted(
        read_records(folder, SALE_LINES), key=lambda line: line["received_at"]
    )
    existing = {
        line["transaction_id"]: [line[name] for name in TILL_COLUMNS] for line in lines
    }
    ledger = {
        transaction_id: (*values, "kept") for transaction_id, values in existing.items()
    }
    for _, _, status, *values in parse_export_lines(folder):
        if status == "ok":
            ledger[values[0]] = (
                *values,
                "updated" if values[0] in existing else "inserted",
            )
    assert {row[-1] for row in ledger.values()} == {"kept", "updated", "inserted"}
    assert_same_rows(queries.transaction_ledger_merge(spark, folder), ledger.values())


def test_quarantine_preserves_raw_text(spark, odd, tmp_path):
    loaded = ingest.load_exports(
        Inputs.in_folder(spark, odd).export_lines, str(tmp_path)
    )
    lines = read_records(odd, EXPORT_LINES)
    texts = {(line["file_name"], line["line_no"]): line["line_text"] for line in lines}
    expected = [
        (*row[:2], texts[row[:2]], row[2])
        for row in parse_export_lines(odd)
        if row[2] != "ok"
    ]
    assert_same_rows(loaded.quarantine, expected)


def test_load_is_idempotent_across_reruns_and_interruptions(
    spark, odd, tmp_path, monkeypatch
):
    lines = Inputs.in_folder(spark, odd).export_lines
    folder = str(tmp_path / "stepwise")
    ingest.load_exports(lines.filter(F.col("file_name") < "m"), folder)

    original_commit = StoredTable.commit

    def fail_quarantine_commit(table, df, version=None):
        if table.folder.endswith("quarantine"):
            raise InterruptedError
        original_commit(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "commit", fail_quarantine_commit)
        ingest.load_exports(lines, folder)
    ingest.load_exports(lines, folder)
    incremental_load = ingest.load_exports(lines, folder)
    full_load = ingest.load_exports(lines, str(tmp_path / "at_once"))
    assert_same_rows(incremental_load.accepted, full_load.accepted)
    assert_same_rows(incremental_load.quarantine, full_load.quarantine)
