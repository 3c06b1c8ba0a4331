"""Test table readers, type casting, sinks, and checkpoint and scratch locations."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from tillwatch import InputError, Inputs, Source
from tillwatch.sources import sinks, workspace
from tillwatch.sources.readers import read_table
from tillwatch.sources.schemas import ARCHIVE, EMPLOYEES, LABELS, SALE_LINES
from tillwatch.sources.workspace import create_small_dataframe


def write_csv_file(folder, text, name="input.csv"):
    (folder / name).write_text(text, encoding="utf-8")
    return str(folder / name)


def test_csv_columns_are_cast_by_name(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "void_flag,till.no,item_price,transaction_timestamp,employee_id\n"
        'True,"a, ""b""",1e2,2024-03-10 02:30:00,9007199254740993\n'
        "0.0,NA,NaN,2024-01-05T20:00:00,7.0\n"
        "null,x,,NaT,N/A\n",
    )
    df = read_table(spark, path, SALE_LINES)
    assert (
        list(dict(df.dtypes).values())
        == "int string double timestamp_ntz bigint".split()
    )
    expected = [
        (1, 'a, "b"', 100, datetime(2024, 3, 10, 2, 30), 9007199254740993),
        (0, None, None, datetime(2024, 1, 5, 20), 7),
        (None, "x", None, None, None),
    ]
    assert_same_rows(df, expected)


def test_string_ids_and_custom_timestamp_formats_are_opt_in(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "employee_id,transaction_timestamp\nE-007,05/01/2024 20:15\n"
    )
    with pytest.raises(PySparkException, match="pos_transactions.employee_id .* E-007"):
        read_table(spark, path, SALE_LINES).collect()
    source = Source(path, timestamp_format="dd/MM/yyyy HH:mm", text_ids=True)
    expected = [("E-007", datetime(2024, 1, 5, 20, 15))]
    assert_same_rows(read_table(spark, source, SALE_LINES), expected)


def test_csv_preserves_quoted_newlines_and_pads_short_records_with_nulls(
    spark, tmp_path
):
    path = write_csv_file(
        tmp_path, 'employee_id,remarks,store_id\n1,"a,\nb",5\n2,"c,\n,d"\n\n3\n'
    )
    expected = [(1, "a,\nb", 5), (2, "c,\n,d", None), (3, None, None)]
    assert_same_rows(read_table(spark, path, EMPLOYEES), expected)
    with pytest.raises(PySparkException, match="employee_master has a record"):
        read_table(spark, Source(path, one_line_records=True), EMPLOYEES).count()


@pytest.mark.parametrize("one_line_records", [False, True])
@pytest.mark.parametrize("record", ["2,0,04,x", "2,0,,", "2,0,,x"])
def test_extra_fields_raise_regardless_of_column_pruning(
    spark, tmp_path, record, one_line_records
):
    path = write_csv_file(tmp_path, f"employee_id,store_id,remarks\n1,5,\n{record}\n")
    df = read_table(spark, Source(path, one_line_records=one_line_records), EMPLOYEES)
    for action in (df.count, df.filter("employee_id = 1").select("store_id").collect):
        with pytest.raises(
            PySparkException, match=f"employee_master has a record.*{record}"
        ):
            action()


def test_rejects_csv_files_with_different_column_orders(spark, tmp_path):
    write_csv_file(tmp_path, "employee_id,store_id\n1,10\n", "a.csv")
    write_csv_file(tmp_path, "store_id,employee_id\n20,2\n", "b.csv")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), EMPLOYEES).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_detects_file_format_of_directory(spark, odd, tmp_path, file_format):
    archive_df = Inputs.in_folder(spark, odd).archive
    archive_df.write.save(str(tmp_path / "table"), file_format, header=True)
    reloaded_df = read_table(spark, tmp_path / "table", ARCHIVE)
    assert_same_rows(reloaded_df.select(archive_df.columns), archive_df)


def test_catalog_tables_are_cast_to_schema(spark):
    df = create_small_dataframe(
        spark, [(1, 1.0), (2, float("nan"))], "employee_id int, ground_truth double"
    )
    df.createOrReplaceTempView("cases")
    assert_same_rows(read_table(spark, "table:cases", LABELS), [(1, 1), (2, None)])


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    inputs = Inputs(
        spark, {EMPLOYEES.name: write_csv_file(tmp_path, "employee_id\n1\n")}
    )
    with pytest.raises(InputError, match="employee_master.*store_id"):
        inputs.read(EMPLOYEES)
    for incomplete_inputs in (inputs, Inputs.in_folder(spark, str(tmp_path))):
        assert not incomplete_inputs.has(LABELS)
        with pytest.raises(InputError, match="employee_archive is missing"):
            incomplete_inputs.read(ARCHIVE)


@pytest.mark.parametrize(
    "write", [sinks.write_csv, sinks.write_json, sinks.write_parquet]
)
def test_write_round_trips_and_replaces_previous_output(spark, tmp_path, write):
    texts = [None, "", " x ", 'a,"b"\\', "one\r\ntwo\n", "NA", "#1", "値" * 20_000]
    df = create_small_dataframe(
        spark, [(text, 0.1 + 0.2) for text in texts], "text string, x double"
    )
    write(df.unionAll(df).repartition(3), str(tmp_path))
    previous_parts = {part.name for part in tmp_path.glob("part-*")}
    assert_same_rows(write(df, str(tmp_path)), df, tolerance=0)
    assert {
        part.name for part in tmp_path.glob(f"{sinks.SUPERSEDED}/*/part-*")
    } == previous_parts


def test_failed_write_preserves_previous_output(spark, tmp_path):
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS id"
    )
    previous_df = sinks.write_csv(spark.range(3), str(tmp_path / "used"))
    paths_before = sorted(tmp_path.rglob("*"))
    for name in ("used", "new"):
        with pytest.raises(PySparkException, match="stopped"):
            sinks.write_csv(failing_df, str(tmp_path / name))
    assert {path for path in tmp_path.rglob("*") if "_staged" not in str(path)} == set(
        paths_before
    )
    assert_same_rows(previous_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.parquet", "_notes/keep.txt"])
def test_write_never_overwrites_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    for location in (str(tmp_path), write_csv_file(tmp_path, "keep me", name)):
        with pytest.raises(sinks.OccupiedOutputError):
            sinks.write_csv(spark.range(1), location)
    assert (tmp_path / name).read_text() == "keep me"


def test_rejects_output_path_that_overlaps_an_input(spark, tmp_path):
    input_path = str(tmp_path / "out" / "cases")
    sinks.write_parquet(
        create_small_dataframe(spark, [(1, 1, None)], LABELS.ddl), input_path
    )
    inputs = Inputs(spark, {LABELS.name: input_path})
    assert inputs.labels.count() == 1 and inputs.apart(f"{input_path}-2")
    for location in (input_path, f"file://{input_path}/inner", str(tmp_path / "out")):
        with pytest.raises(sinks.OccupiedOutputError, match="overlaps"):
            inputs.apart(location)


def test_checkpoints_use_configured_directory(spark):
    configured_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.new_scratch_path(spark, "test").startswith(configured_dir)
    assert workspace.materialize(spark.range(3)).count() == 3
    assert configured_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
