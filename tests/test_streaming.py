"""Streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    sale,
    spark_conf,
)
from tillwatch import Inputs
from tillwatch.cli import main
from tillwatch.operators.clustering import with_clusters
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.streams import queries
from tillwatch.sources import files
from tillwatch.sources.schemas import ARCHIVE, SALE_LINES
from tillwatch.sources.stored_table import StoredTable
from tillwatch.streaming import alerts, clusters, totals
from tillwatch.streaming.launch import STREAM_JOBS

# Jobs that stream sale lines, keyed by the name of the query that defines their result.
JOBS = {
    "stream_" + name.replace("-", "_"): job
    for name, job in STREAM_JOBS.items()
    if job.streamed is SALE_LINES
}


def write_to_inbox(inbox: Path, table) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"delivery-{len(list(inbox.iterdir()))}.parquet")


def crash_after_first_commit(monkeypatch, run_job) -> None:
    """Crash a job after it commits a micro-batch but before Spark checkpoints the commit."""
    original_commit = StoredTable.commit

    def commit_and_crash(table, df, version=None):
        original_commit(table, df, version)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "commit", commit_and_crash)
        run_job()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_after_out_of_order_data_crash_and_compaction(
    spark, odd, tmp_path, monkeypatch, name
):
    inbox = tmp_path / "inbox"
    lines = pq.read_table(f"{odd}/{SALE_LINES.name}.parquet")
    inputs = Inputs(
        spark, Inputs.in_folder(spark, odd).sources | {SALE_LINES.name: inbox}
    )

    def create_job():
        has_state_ttl = issubclass(JOBS[name], totals.ExpiringTotals)
        options = {"state_span": "2 seconds"} if has_state_ttl else {}
        return JOBS[name](inputs, str(tmp_path / "job"), files_per_batch=1, **options)

    def catch_up():
        return create_job().catch_up()

    write_to_inbox(inbox, lines[:1000])
    catch_up()
    write_to_inbox(inbox, lines[1000:2000])
    crash_after_first_commit(monkeypatch, catch_up)
    create_job().compact()
    write_to_inbox(inbox, lines[2000:-2])
    write_to_inbox(inbox, lines[-2:])
    assert_matches_sql(catch_up(), odd, load_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "stream_repeat_refund_alerts",
        "stream_terminal_spikes",
        "stream_void_resale_pairs",
    ],
)
def test_alerts_match_sql_for_batches_in_arrival_order(spark, odd, tmp_path, name):
    inbox = tmp_path / "inbox"
    lines = pq.read_table(f"{odd}/{SALE_LINES.name}.parquet").sort_by("received_at")
    for batch in (lines[:900], lines[:0], lines[900:1800], lines[1800:]):
        write_to_inbox(inbox, batch)
    inputs = Inputs(spark, {SALE_LINES.name: inbox})
    job = JOBS[name](inputs, str(tmp_path / "job"), files_per_batch=1)
    assert_matches_sql(job.catch_up(), odd, load_sql(name))


def test_batch_cost_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    def make_timestamp(day, minute=0):
        return str(datetime(2024, 1, 1, 12, minute) + timedelta(days=day))

    days, inbox = range(50), tmp_path / "inbox"
    for day in days:
        sales = [
            sale(100 * day + terminal, make_timestamp(day, 1), pos_terminal_id=terminal)
            for terminal in range(40)
        ]
        late_void = sale(
            -1 - day,
            make_timestamp(day // 2),
            make_timestamp(day),
            pos_terminal_id=7,
            void_flag=1,
        )
        write_to_inbox(inbox, to_arrow_table(SALE_LINES, [*sales, late_void]))

    filter_calls, listing_calls = [], []
    original_passing = alerts.KeyBloomFilter.passing
    original_matching = files.matching

    def spy_passing(key_filter, df):
        filter_calls.append((df.inputFiles(), original_passing(key_filter, df)))
        return filter_calls[-1][1]

    def spy_matching(*args):
        listing_calls.append(args)
        return original_matching(*args)

    inputs = Inputs(spark, {SALE_LINES.name: inbox})
    job = alerts.VoidResalePairs(inputs, str(tmp_path / "job"), files_per_batch=1)
    with monkeypatch.context() as patch:
        patch.setattr(alerts.KeyBloomFilter, "passing", spy_passing)
        patch.setattr(files, "matching", spy_matching)
        job.start(availableNow=True)[0].awaitTermination()
    assert len(filter_calls) == 49 and len(listing_calls) == 2
    assert (
        max(len({Path(path).parent for path in paths}) for paths, _ in filter_calls)
        <= 14
    )
    assert max(df.count() for _, df in filter_calls[::12]) <= 3
    assert_same_rows(
        job.result(), [(-1 - day, 100 * (day // 2) + 7, 7) for day in days]
    )


def test_monthly_state_stays_bounded_without_dropping_late_lines(spark, tmp_path):
    def make_date(month):
        return f"{2020 + month // 12}-{month % 12 + 1:02}-05"

    months = range(50)
    employee_ids = range(10)
    inbox = tmp_path / "inbox"
    for month in months:
        on_time_lines = [
            sale(100 * month + n, make_date(month), employee_id=n) for n in employee_ids
        ]
        late_line = sale(
            -1 - month, make_date(0), make_date(month), employee_id=0, refund_flag=1
        )
        write_to_inbox(inbox, to_arrow_table(SALE_LINES, [*on_time_lines, late_line]))
    inputs = Inputs(spark, {SALE_LINES.name: inbox})
    job = totals.MonthlyMeasures(
        inputs, str(tmp_path / "job"), files_per_batch=1, state_span="10 milliseconds"
    )
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 1}):
        (query,) = job.start(availableNow=True)
        query.awaitTermination()

    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert len(states) >= 50 and max(state.numRowsTotal for state in states) <= 3 * 11
    assert not any(state.numRowsDroppedByWatermark for state in states)
    expected = [
        (n, make_date(month)[:7], 1, 0)
        for month in months
        for n in employee_ids
        if month or n
    ]
    counts_df = job.result().select(
        "employee_id", "year_month", "transaction_count", "refund_count"
    )
    assert_same_rows(counts_df, [(0, "2020-01", 51, 50), *expected])


@pytest.mark.parametrize("name", ["stream_live_peer_scores", "stream_pattern_alerts"])
def test_handles_redelivered_lines_after_state_expires(spark, tiny, tmp_path, name):
    lines = pq.read_table(f"{tiny}/{SALE_LINES.name}.parquet").sort_by(
        "transaction_timestamp"
    )
    batch_size = len(lines) // 5 + 1
    batches = [
        *(lines[i : i + batch_size] for i in range(0, len(lines), batch_size)),
        lines[:batch_size],
    ]
    inbox = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    for batch in batches:
        write_to_inbox(inbox, batch)
    tables_dir.mkdir()
    for table_path in Path(tiny).glob("*.parquet"):
        if table_path.stem != SALE_LINES.name:
            (tables_dir / table_path.name).symlink_to(table_path)
    pq.write_table(pa.concat_tables(batches), tables_dir / f"{SALE_LINES.name}.parquet")

    inputs = Inputs(
        spark, Inputs.in_folder(spark, tiny).sources | {SALE_LINES.name: inbox}
    )
    has_state_ttl = issubclass(JOBS[name], totals.ExpiringTotals)
    options = {"state_span": "10 milliseconds"} if has_state_ttl else {}
    job = JOBS[name](inputs, str(tmp_path / "job"), files_per_batch=1, **options)
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 1}):
        (query,) = job.start(availableNow=True)
        query.awaitTermination()

    states = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    assert bool(states) == has_state_ttl
    for i, state in enumerate(states):
        recent_states = states[max(i - 2, 0) : i + 1]
        assert state.numRowsTotal <= sum(
            metrics.numRowsUpdated for metrics in recent_states
        )
    assert not job.result().isEmpty()
    assert_matches_sql(job.result(), str(tables_dir), load_sql(name))


def test_cli_catches_up_and_compacts(spark, odd, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    lines = pq.read_table(f"{odd}/{SALE_LINES.name}.parquet")
    path_args = [
        "--input",
        f"{SALE_LINES.name}={inbox}",
        "--output",
        str(tmp_path / "job"),
    ]
    for batch in (lines[:1000], lines[1000:]):
        write_to_inbox(inbox, batch)
        assert main(["stream", "till-sessions", *path_args, "--compact"]) == 0
    assert capsys.readouterr().out.count("no longer read") == 2
    job = STREAM_JOBS["till-sessions"](Inputs(spark, {}), str(tmp_path / "job"))
    assert_matches_sql(job.result(), odd, load_sql("stream_till_sessions"))


def test_daily_close_quarantines_late_and_incomplete_lines(spark, odd, tmp_path):
    job = totals.StoreDailyClose(Inputs.in_folder(spark, odd), str(tmp_path))
    job.catch_up()
    expected_sql = """
        SELECT transaction_id,
               CASE WHEN store_id IS NULL THEN 'no_store'
                    WHEN transaction_timestamp IS NULL THEN 'no_time'
                    WHEN received_at >= transaction_timestamp::DATE + INTERVAL 30 HOUR THEN 'late'
               END AS reason
        FROM pos_transactions
        WHERE reason IS NOT NULL
    """
    quarantined_df = job.set_aside.read().select("transaction_id", "reason")
    assert_same_rows(quarantined_df, run_sql(odd, expected_sql))


def test_cluster_updates_apply_exponential_decay(spark, folder):
    archive = brute.read_archive_pdf(folder).replace({"year_month": {"2022-13": "NaT"}})
    result_pdf = queries.stream_cluster_updates(spark, folder).toPandas()
    steps = [step.sort_values("cluster") for _, step in result_pdf.groupby("step")]
    assert [step.year_month.iloc[0] for step in steps] == sorted(
        set(archive.year_month)
    )
    assert (
        steps[0].new_rows.sum()
        == (archive.year_month == archive.year_month.min()).sum()
    )
    for previous, current in zip(steps, steps[1:]):
        month = current.year_month.iloc[0]
        rates_to_date = brute.rates(archive[archive.year_month <= month])
        new_rates, centroids = brute.rates(
            archive[archive.year_month == month]
        ), brute.rates(previous)
        scaled = (
            brute.standardize(values, by=rates_to_date)
            for values in (new_rates, centroids)
        )
        membership = brute.squared_distances(*scaled).argmin(1) == np.arange(5)[:, None]
        decayed_weights = (1.0 if month == "NaT" else 0.9) * previous.weight.to_numpy()
        weights = decayed_weights + membership.sum(1)
        new_centroids = (
            decayed_weights[:, None] * centroids + membership @ new_rates
        ) / weights[:, None]
        assert list(current.new_rows) == list(membership.sum(1))
        np.testing.assert_allclose(current.weight, weights)
        np.testing.assert_allclose(brute.rates(current), new_centroids, atol=1e-9)
        risks = brute.cluster_risks(new_centroids, range(5))
        np.testing.assert_allclose(current.cluster_risk, risks, atol=1e-9)


def test_weight_decay_continues_after_rows_with_invalid_month(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = clusters.ClusterUpdates(
        Inputs(spark, {ARCHIVE.name: inbox}), str(tmp_path / "job")
    )
    for months in (["2023-12", "NaT", "junk"], ["2024-01", "2024-02"]):
        write_to_inbox(
            inbox,
            to_arrow_table(
                ARCHIVE, [{"employee_id": 1, "year_month": m} for m in months]
            ),
        )
        steps_df = job.catch_up().select("step", "year_month", "weight")
    expected = [
        (1, "2023-12", 1),
        (2, "NaT", 3),
        (3, "2024-01", 3.7),
        (4, "2024-02", 4.33),
    ]
    assert_same_rows(steps_df, expected)


def test_cluster_updates_resume_and_fill_unused_clusters(
    spark, odd, tmp_path, monkeypatch
):
    archive = pq.read_table(f"{odd}/{ARCHIVE.name}.parquet")
    monthly_batches = [
        archive.filter(pc.field("year_month") == f"2023-0{n}") for n in (1, 2, 3)
    ]
    inbox = tmp_path / "inbox"

    def run_job(name):
        job = clusters.ClusterUpdates(
            Inputs(spark, {ARCHIVE.name: inbox}), str(tmp_path / name)
        )
        job.catch_up()
        return job

    write_to_inbox(inbox, monthly_batches[0][:2])
    assert run_job("stepwise").result().count() == 2
    write_to_inbox(inbox, monthly_batches[1])
    crash_after_first_commit(monkeypatch, lambda: run_job("stepwise"))
    write_to_inbox(inbox, monthly_batches[2])
    incremental_job = run_job("stepwise")
    assert_same_rows(incremental_job.result(), run_job("at_once").result())
    clustered_df = with_clusters(
        Inputs.in_folder(spark, odd).archive, incremental_job.model()
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(5))
