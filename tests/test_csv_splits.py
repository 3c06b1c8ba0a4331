"""Split CSV reads return the same rows as Python's csv reader, regardless of split size."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    max_codegen_method_size,
    get_physical_plan,
    read_records,
    run_sql,
    sale,
    spark_conf,
)
from tillwatch import InputError, Inputs, Source, build_session
from tillwatch.cli import main
from tillwatch.jobs.csv_load import load_csv_inputs, load_sale_lines
from tillwatch.jobs.feature_build import build_employee_features
from tillwatch.plans.catalogue import load_sql
from tillwatch.session import JIT_METHOD_BYTES, METHOD_BYTES_SETTING
from tillwatch.sources import sinks
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.csv_splits import SplitScan
from tillwatch.sources.schemas import SALE_LINES
from tillwatch.sources.workspace import SHARED_FOLDER_SETTING

HEADER = ["transaction_id", "till_note", "payment_type"]

# Synthetic note fragments, some of which look like the header or complete records.
CSV_FRAGMENTS = [
    *'"\n\r, \\#;é値😀x',
    '""',
    '"\n"',
    "\r\n",
    "\n\n",
    "\n7,a,b\n",
    f"\n{','.join(HEADER)}\n",
]


def to_csv_text(records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(records)
    return buffer.getvalue()


def stored(folder, text: str, name: str = "lines.csv") -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def generate_edge_case_records(count: int) -> list[list]:
    rng = random.Random(count)

    def generate_note():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 2, 8]))) or None

    return [
        [str(record_id), generate_note(), generate_note()] for record_id in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "split_bytes", "dialect"),
    [
        (6, 3, {}),
        (150, 211, {}),
        (150, 1000, {"lineterminator": "\r\n"}),
        (150, 1000, {"quoting": csv.QUOTE_ALL}),
        (150, 1000, {"delimiter": "|"}),
        (150, None, {"delimiter": "\t"}),
    ],
)
def test_split_scan_reads_each_record_exactly_once(
    spark, tmp_path, count, split_bytes, dialect
):
    records = generate_edge_case_records(count) + generate_edge_case_records(2) * 2
    path = stored(tmp_path, to_csv_text([HEADER, *records], **dialect))
    scan = SplitScan(
        spark, path, "lines", {"sep": dialect.get("delimiter", ",")}, split_bytes
    )
    assert scan.is_regular and scan.names == HEADER
    assert_same_rows(scan.rows(), records)


def test_reads_fields_spanning_multiple_splits(spark, tmp_path):
    records = [
        ["1", "2,plain,line\n" * 3000, "a"],
        ["2", "値" * 30_000, '"'],
        ["3", None, "b"],
    ]
    path = stored(tmp_path, to_csv_text([HEADER, *records]).removesuffix("\n"))
    assert_same_rows(read_csv(spark, path, "lines", {}, split_bytes=5000), records)


def test_reads_in_parallel_and_shuffles_only_multiline_records(spark, tmp_path):
    single_line = [
        [str(record_id), 'a "quoted", note', "Card"] for record_id in range(3000)
    ]
    for records, shuffles in (
        (single_line, 0),
        ([*single_line, ["-1", "two\nlines", "Cash"]], 1),
    ):
        path = stored(tmp_path, to_csv_text([HEADER, *records]), f"{shuffles}.csv")
        df = read_csv(spark, path, "lines", {}, split_bytes=8000)
        assert get_physical_plan(df).count("Exchange hashpartitioning") == shuffles
        assert "Python" not in get_physical_plan(
            df
        ) and "Arrow" not in get_physical_plan(df)
        with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 777}):
            task_counts = (
                df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
            )
            sizes = [size for _, size in task_counts.collect()]
        assert sum(sizes) == len(records) and len(sizes) > 10 and max(sizes) < 300


@pytest.mark.parametrize(
    "note", ["plain", '"a ""quoted"", note"', '12" pizza', 'pizza 12"']
)
def test_reads_single_line_records_without_join_or_shuffle(spark, tmp_path, note):
    # Synthetic edge cases: a duplicate, blank lines, an all-null row, a short row, a second header.
    text = f"a,b,c\r\n1,{note},x\r\n1,{note},x\n\n  \n,,\n2\na,b,c"
    stored(tmp_path / "till=1", text)
    stored(tmp_path / "till=2", "a,b,c\n3,y,z\n")
    stored(tmp_path / "till=2", "", "empty.csv")
    df = read_csv(spark, str(tmp_path), "lines", {}, split_bytes=16)
    plan = get_physical_plan(df)
    duplicates = [("1", *next(csv.reader([note])), "x", 1)] * 2
    others = [
        (None, None, None, 1),
        ("2", None, None, 1),
        ("a", "b", "c", 1),
        ("3", "y", "z", 2),
    ]
    assert_same_rows(df, duplicates + others)
    assert df.sparkSession is spark
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "explode" not in plan
    )


def test_reads_compressed_empty_and_partitioned_files(spark, tmp_path):
    records = generate_edge_case_records(30)
    stored(
        tmp_path / "till=1",
        "\N{BYTE ORDER MARK}" + to_csv_text([HEADER, *records[:20]]),
    )
    stored(tmp_path / "till=1", "", "empty.csv")
    stored(tmp_path / "till=2", to_csv_text([HEADER]))
    compressed = gzip.compress(to_csv_text([HEADER, *records[20:]]).encode())
    (tmp_path / "till=2" / "more.csv.gz").write_bytes(compressed)
    expected = [(*record, 1 + index // 20) for index, record in enumerate(records)]
    assert_same_rows(
        read_csv(spark, str(tmp_path), "lines", {}, split_bytes=150), expected
    )


@pytest.mark.parametrize(
    ("note", "is_traced"), [('12" pizza', False), ('pizza 12"', True)]
)
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, note, is_traced):
    path = stored(
        tmp_path, f'a,b,c\n1,{note},x\n2,"two\nlines",y\n3,{note},z\n4,{note},z\n'
    )
    expected = [
        ("1", note, "x"),
        ("2", "two\nlines", "y"),
        ("3", note, "z"),
        ("4", note, "z"),
    ]
    assert_same_rows(read_csv(spark, path, "lines", {}, split_bytes=16), expected)
    scan = SplitScan(spark, path, "lines", {}, 16)
    assert scan.is_regular and scan.is_traced == is_traced


@pytest.mark.parametrize(("count", "split_bytes"), [(12, 7), (400, 301), (400, 2000)])
def test_reads_files_with_bare_quotes_in_parallel(spark, tmp_path, count, split_bytes):
    rng, expected = random.Random(split_bytes), []
    unquoted = ['pizza 12"', '3" by 4"', 'a""', '12" pizza', "plain"]
    for name in ("first.csv", "second.csv"):
        text = to_csv_text([HEADER])
        for record_id, *notes in generate_edge_case_records(count):
            quoted = ('"' + (note or "\n").replace('"', '""') + '"' for note in notes)
            text += (
                ",".join(
                    [
                        record_id,
                        *(rng.choice([q, rng.choice(unquoted)]) for q in quoted),
                    ]
                )
                + "\n"
            )
        stored(tmp_path, text, name)
        expected += list(csv.reader(io.StringIO(text, newline="")))[1:]

    scan = SplitScan(spark, str(tmp_path), "lines", {}, split_bytes)
    assert scan.is_regular and scan.is_traced and len(expected) == 2 * count
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = scan.rows().withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < count


# Synthetic malformed records, each in the middle or at the end of a file.
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ("8,too,many,fields\n9,a,b\n", "do not match"),
        ('8,"too\nmany",fields,\n9,a,b\n', "do not match"),
        ('8,"never closed,b\n9,a,b\n', "never closed"),
        ('8,"never closed,b\n9,"a",b\n10,"closed by chance,b\n', "never closed"),
        ('8,pizza 12",b\n9,a,"never closed\n10,a,b\n', "never closed"),
        ('8,pizza 12",b\n9,"never closed,b\n10,"a",b\n11,a,b\n', "never closed"),
        ('8,pizza 12",b\n9,too,many,fields\n', "do not match"),
    ],
)
def test_malformed_csv_fails_with_file_name_and_no_output(
    spark, tmp_path, damage, complaint
):
    path = stored(
        tmp_path,
        to_csv_text([HEADER, *generate_edge_case_records(20)]) + damage,
        "damaged.csv",
    )
    with pytest.raises(
        (InputError, PySparkException), match=f"{complaint}.*damaged.csv"
    ):
        load_sale_lines(spark, Source(path, split_bytes=200), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_parses_quoted_and_unquoted_null_markers(spark, tmp_path):
    path = stored(
        tmp_path, 'till_note,refund_flag\n"NA",""\nNULL,"N/A"\n NA ,"1"\nNone,null\n'
    )
    path_args = [
        "--input",
        f"{SALE_LINES.name}={path}",
        "--output",
        str(tmp_path / "table"),
    ]
    assert main(["load-sale-lines", *path_args]) == 0
    expected = [(None, None), (None, None), (" NA ", 1), ("None", None)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), expected)


def test_header_only_file_loads_as_empty_typed_table(spark, tmp_path):
    path = stored(tmp_path, to_csv_text([SALE_LINES.types]))
    df = load_sale_lines(spark, path, str(tmp_path / "table"))
    assert df.dtypes == list(SALE_LINES.types.items()) and df.isEmpty()


def test_load_casts_stay_within_jit_method_size_limit(spark, tmp_path, monkeypatch):
    # Synthetic sale lines: a duplicate, a multiline note and an all-null record.
    lines = [sale(1), sale(1), sale(2, till_note="two\nlines"), {}]
    records = [[line.get(name) for name in SALE_LINES.types] for line in lines]
    path = stored(tmp_path, to_csv_text([SALE_LINES.types, *records]))
    original_save, method_sizes = sinks.save, []

    def measure_and_save(df, *args):
        method_sizes.append(max_codegen_method_size(df))
        original_save(df, *args)

    monkeypatch.setattr(sinks, "save", measure_and_save)
    assert_same_rows(load_sale_lines(spark, path, str(tmp_path / "table")), records)
    load_csv_inputs(spark, {SALE_LINES.name: path}, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / f"{SALE_LINES.name}.parquet")), records
    )
    assert len(method_sizes) == 2 and max(method_sizes) <= JIT_METHOD_BYTES


def test_load_restores_method_size_limit(spark, tmp_path):
    # Synthetic malformed input: the second file's record has an extra field.
    valid_path = stored(tmp_path, "a\n1\n")
    malformed_path = stored(tmp_path, "a\n1,2\n", "damaged.csv")
    with spark_conf(spark, {METHOD_BYTES_SETTING: 20_000}):
        load_sale_lines(spark, valid_path, str(tmp_path / "table"))
        assert spark.conf.get(METHOD_BYTES_SETTING) == "20000"
    with pytest.raises(PySparkException):
        load_sale_lines(spark, malformed_path, str(tmp_path / "table"))
    assert spark.conf.get(METHOD_BYTES_SETTING, None) is None


def test_reads_after_session_is_reconfigured(spark, tmp_path):
    records = generate_edge_case_records(20)
    original_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    path = stored(tmp_path, to_csv_text([HEADER, *records]))
    reconfigured = build_session(conf={SHARED_FOLDER_SETTING: str(tmp_path / "shared")})
    try:
        assert_same_rows(
            read_csv(reconfigured, path, "lines", {}, split_bytes=200), records
        )
    finally:
        build_session(conf={SHARED_FOLDER_SETTING: original_folder})


def test_feature_build_reads_single_file_in_parallel(spark, odd, tmp_path):
    records = read_records(odd, SALE_LINES)
    for record, (_, note, _) in zip(
        records[::9], generate_edge_case_records(len(records))
    ):
        record["till_note"] = note
    path = stored(
        tmp_path,
        to_csv_text([SALE_LINES.types, *(record.values() for record in records)]),
    )
    source = Source(path, split_bytes=40_000)
    inputs = Inputs(
        spark, Inputs.in_folder(spark, odd).sources | {SALE_LINES.name: source}
    )
    features_df = build_employee_features(inputs, str(tmp_path / "features"))
    assert_same_rows(features_df, run_sql(odd, load_sql("employee_feature_build")))
    assert inputs.sale_lines.select(F.spark_partition_id()).distinct().count() > 5
