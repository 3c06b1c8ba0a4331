"""Test StoredTable and the merge and incremental refresh jobs that update it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_RECEIPT_REFUND,
    assert_matches_sql,
    assert_same_rows,
    frame,
    get_physical_plan,
    sale,
    spark_conf,
)
from tillwatch import InputError, Inputs
from tillwatch.jobs import merges, refresh
from tillwatch.operators.features import employee_features
from tillwatch.plans.catalogue import load_sql
from tillwatch.sources import files
from tillwatch.sources.schemas import SALE_LINES
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.workspace import create_small_dataframe


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "value int, key int")


def test_commits_upsert_rows_by_key(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["key"])
    for rows in ([(10, 1), (20, 2), (30, 3)], [(None, 2), (40, 4)], [], [(41, 4)]):
        table.commit(pairs(*rows))
    assert_same_rows(table.read(), [(10, 1), (None, 2), (30, 3), (41, 4)])
    assert_same_rows(
        table.read_part(lambda df: df.filter("key > 2")), [(30, 3), (41, 4)]
    )


def test_versions_sort_numerically_and_are_committed_once(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["key"])
    for value, version in ((1, 9), (2, 10), (3, 10), (4, 9)):
        table.commit(pairs((value, 1)), version)
    assert_same_rows(StoredTable(spark, str(tmp_path), ["key"]).read(), [(2, 1)])


def test_read_ignores_incomplete_commit(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.commit(pairs((1, 1)))
    table.commit(pairs((2, 2)))
    (marker,) = tmp_path.glob("*=1/*/_SUCCESS")
    marker.unlink()
    assert_same_rows(table.read(), [(1, 1)])
    table.commit(pairs((3, 3)), 1)
    assert_same_rows(table.read(), [(1, 1), (3, 3)])


def test_compaction_preserves_rows_and_returns_superseded_commits(
    spark, tmp_path, pairs
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    table = StoredTable(spark, str(tmp_path), ["key"], sum_by_key)
    table.commit(pairs((1, 1), (2, 2)))
    table.commit(pairs((10, 1)))
    assert len(table.compact()) == 2
    table.commit(pairs((100, 1)))
    assert_same_rows(table.read(), [(111, 1), (2, 2)])


def test_writer_lists_files_once_and_compacts_incrementally(
    spark, tmp_path, pairs, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), ["key"], ordered_by="key")
    table.commit(pairs((0, 0)))
    with monkeypatch.context() as patch:
        patch.delattr(files, "matching")
        for value in range(1, 18):
            table.commit(pairs((value, value % 10)))
    reopened = StoredTable(spark, str(tmp_path), ["key"])
    assert len({path.rpartition("/")[0] for path in reopened.read().inputFiles()}) == 4
    assert_same_rows(reopened.read(), [(value, value % 10) for value in range(8, 18)])
    assert_same_rows(reopened.read_commit(3), [(3, 3)])


def test_reading_before_any_commit_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "new")).read()


@pytest.mark.parametrize(
    "merge", [merges.merge_exports_into_ledger, merges.extend_archive]
)
def test_merge_is_idempotent_and_recovers_from_incomplete_commit(
    spark, odd, tmp_path, merge
):
    inputs = Inputs.in_folder(spark, odd)
    first_result = merge(inputs, str(tmp_path)).toArrow()
    (marker,) = tmp_path.glob("*=1/*/_SUCCESS")
    marker.unlink()
    assert_same_rows(merge(inputs, str(tmp_path)), first_result)
    assert_same_rows(merge(inputs, str(tmp_path)), first_result)


def test_merge_scans_initial_rows_for_matching_keys_only_once(
    spark, tmp_path, pairs, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), ["key"])
    original_commit, plans = table.commit, []

    def capture_plan_and_commit(df, version=None):
        plans.append(get_physical_plan(df))
        original_commit(df, version)

    monkeypatch.setattr(table, "commit", capture_plan_and_commit)
    # Plan as for a large table: disable automatic broadcast joins and allow runtime Bloom filters.
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with spark_conf(spark, large_table_conf):
        merged_df = merges.merge_into(
            table, pairs((10, 1), (20, 2)), pairs((21, 2), (30, 3))
        )
        read_plan = get_physical_plan(merged_df)
    assert plans[-1].count("FileScan") == 1 and plans[-1].count("SortMergeJoin") == 1
    scans = [line for line in read_plan.splitlines() if "FileScan" in line]
    initial_row_scans = [scan for scan in scans if "commit_version=0" in scan]
    assert len(initial_row_scans) == 2 and all(
        "value:int" in scan for scan in initial_row_scans
    )
    assert_same_rows(
        merged_df, [(10, 1, "kept"), (21, 2, "updated"), (30, 3, "inserted")]
    )


def test_merge_handles_null_keys_duplicates_and_empty_input(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["key"])
    initial_df = pairs((0, None), (10, 1), (10, 1), (20, 2), (20, 2))
    expected = [
        (1, None, "inserted"),
        (10, 1, "kept"),
        (10, 1, "kept"),
        (None, 2, "updated"),
    ]
    assert_same_rows(
        merges.merge_into(table, initial_df, pairs((1, None), (None, 2))), expected
    )
    assert_same_rows(merges.merge_into(table, initial_df, pairs()), expected)


def test_merge_replaces_inserted_rows_before_and_after_compaction(
    spark, tmp_path, pairs
):
    table = StoredTable(spark, str(tmp_path), ["key"])
    initial_df = pairs((10, 1), (20, 2))
    merges.merge_into(table, initial_df, pairs((21, 2), (30, 3)))
    merged_df = merges.merge_into(table, initial_df, pairs((31, 3)))
    assert_same_rows(
        merged_df, [(10, 1, "kept"), (21, 2, "updated"), (31, 3, "inserted")]
    )
    table.compact()
    merged_df = merges.merge_into(table, initial_df, pairs((22, 2), (32, 3)))
    assert_same_rows(
        merged_df, [(10, 1, "kept"), (22, 2, "updated"), (32, 3, "inserted")]
    )


def test_upserted_rows_populate_every_archive_column(spark, odd, tmp_path):
    inputs = Inputs.in_folder(spark, odd)
    upserted_df = merges.extend_archive(inputs, str(tmp_path)).filter(
        "merge_action != 'kept'"
    )
    features_df = employee_features(inputs.sale_lines, inputs.employees, inputs.stores)
    assert_same_rows(
        upserted_df.drop("merge_action"), features_df.select(*inputs.archive.columns)
    )


def test_refresh_resumes_after_last_completed_batch(spark, odd, tmp_path):
    lines_df = Inputs.in_folder(spark, odd).sale_lines
    refresh.refresh_features(
        lines_df.filter("received_at < '2024-01-01'"), str(tmp_path)
    )
    partial_month_df = lines_df.filter(
        "received_at <= TIMESTAMP_NTZ '2024-03-10 02:30:00'"
    )
    refresh.refresh_features(partial_month_df, str(tmp_path))
    refresh.refresh_features(lines_df, str(tmp_path))
    commits = sorted(tmp_path.glob("*/*/_SUCCESS"))
    result_df = refresh.refresh_features(lines_df, str(tmp_path))
    assert sorted(tmp_path.glob("*/*/_SUCCESS")) == commits
    assert_matches_sql(result_df, odd, load_sql("incremental_feature_refresh"))


def test_refresh_counts_tied_and_late_lines_once_even_after_interruption(
    spark, tmp_path
):
    tied_lines = [sale(n, "2024-01-31", received="2024-02-01 08:00") for n in range(3)]
    late_line = sale(3, "2024-01-02", refund_flag=None)
    lines_df = frame(spark, SALE_LINES, [*tied_lines, late_line])

    def refresh_counts(predicate):
        features_df = refresh.refresh_features(
            lines_df.filter(predicate), str(tmp_path)
        )
        return features_df.select(
            "transaction_count", "refund_count", "last_batch"
        ).collect()

    assert refresh_counts("transaction_id < 2") == [(2, 0, "2024-02")]
    assert refresh_counts("true") == [(4, None, "2024-02")]
    max(tmp_path.glob("progress/*/*/_SUCCESS")).unlink()
    assert (
        refresh_counts("true")
        == refresh_counts("transaction_id < 3")
        == [(4, None, "2024-02")]
    )
    with pytest.raises(InputError, match="lost lines received in 2024-02"):
        refresh_counts("transaction_id < 2")


def test_refresh_rejects_in_place_price_update(spark, tmp_path):
    refresh.refresh_features(frame(spark, SALE_LINES, [sale(1)]), str(tmp_path))
    corrected_df = frame(spark, SALE_LINES, [sale(1, final_price=99.0)])
    with pytest.raises(InputError, match="altered lines received in 2024-01"):
        refresh.refresh_features(corrected_df, str(tmp_path))


def test_late_line_rewrites_only_its_month_and_affected_rolling_sums(spark, tmp_path):
    on_time_lines = [sale(month, f"2024-0{month}-05") for month in range(1, 7)]
    unrelated_line = sale(7, "2024-02-05", employee_id=2)
    late_line = sale(8, "2024-02-09", received="2024-07-01", **NO_RECEIPT_REFUND)
    refresh.refresh_features(
        frame(spark, SALE_LINES, [*on_time_lines, unrelated_line, late_line]),
        str(tmp_path),
    )
    table = StoredTable(spark, str(tmp_path))
    rewritten_df = table.read_commit(table.latest_version())
    assert_same_rows(
        rewritten_df.select(
            "year_month", "refund_count", "rolling90_refund_count", "last_batch"
        ),
        [
            ("2024-02", 1, 1, "2024-07"),
            ("2024-03", 0, 1, "2024-03"),
            ("2024-04", 0, 1, "2024-04"),
        ],
    )
