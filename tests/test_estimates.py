"""Approximate and sampled results stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tests.support import assert_same_rows, frame, read_records, run_sql
from tillwatch import Inputs
from tillwatch.operators import losses, peers
from tillwatch.plans.catalogue import all_queries, load_sql
from tillwatch.settings import PEER_METRICS
from tillwatch.sources.schemas import ARCHIVE, SALE_LINES

QUERIES = all_queries()


def refunds_by_store(folder):
    refunds = (
        line for line in read_records(folder, SALE_LINES) if line["refund_flag"] == 1
    )
    return brute.group_by(refunds, lambda line: line["store_id"])


def test_chain_percentiles(spark, folder):
    result = QUERIES["approx_chain_percentiles"](spark, folder)
    pdf = brute.beside(brute.read_archive_pdf(folder), result)
    for metric in ("refund_rate", "avg_discount_pct", "late_night_txn_pct"):
        estimate = pdf[f"{metric}_percentile"]
        np.testing.assert_allclose(estimate, pdf[metric].rank(pct=True), atol=0.005)
        assert estimate.dropna().between(0, 1).all()
        assert estimate.groupby(pdf[metric]).nunique().max() == 1
        assert estimate.groupby(pdf[metric]).first().is_monotonic_increasing


@pytest.mark.parametrize("values", [[0.3], [1.0, 2.0, 2.0, 5.0, None], [None]])
def test_chain_percentiles_on_small_inputs(spark, values):
    records = [
        {"employee_id": index, "cash_rate": value} for index, value in enumerate(values)
    ]
    result = peers.approximate_chain_percentiles(
        frame(spark, ARCHIVE, records), ["cash_rate"]
    )
    estimate = (
        result.orderBy("employee_id").toPandas().cash_rate_percentile.astype(float)
    )
    np.testing.assert_allclose(
        estimate, pd.Series(values, dtype=float).rank(pct=True), atol=0.005
    )


def test_quartile_fences(spark, folder):
    archive = brute.read_archive_pdf(folder)
    rows = QUERIES["approx_quartile_fences"](spark, folder).collect()
    assert [row.metric for row in rows] == list(PEER_METRICS)
    for row in rows:
        values = archive[row.metric].dropna()
        assert row.value_count == len(values)
        assert brute.is_within_rank_error(values, row.q1, 0.25, 0.001)
        assert brute.is_within_rank_error(values, row.q3, 0.75, 0.001)
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_refund_quantiles(spark, folder):
    amounts = {
        store: non_null
        for store, lines in refunds_by_store(folder).items()
        if (
            non_null := [
                line["refund_amount"]
                for line in lines
                if line["refund_amount"] is not None
            ]
        )
    }
    rows = QUERIES["approx_refund_amount_quantiles"](spark, folder).collect()
    assert {r.store_id: r.refund_count for r in rows} == {
        s: len(a) for s, a in amounts.items()
    }
    for row in rows:
        for percent in (50, 90, 99):
            estimate = row[f"p{percent}"]
            assert brute.is_within_rank_error(
                amounts[row.store_id], estimate, percent / 100, 0.005
            )


def test_column_profile(spark, folder):
    lines = read_records(folder, SALE_LINES)
    rows = QUERIES["approx_column_profile"](spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(SALE_LINES.types)
    for row in rows:
        values = [line[row.column_name] for line in lines]
        assert (row.row_count, row.missing_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.03, abs=1
        )


def test_pattern_reach(spark, folder):
    matches = run_sql(folder, load_sql("pattern_matches")).to_pylist()
    keyed_employee_ids = (
        ((match["pattern"], *group_key), match["employee_id"])
        for match in matches
        if None
        not in (match["employee_id"], match["store_id"], match["transaction_timestamp"])
        for group_key in (
            ("store_month", match["store_id"], match["year_month"]),
            ("store", match["store_id"], None),
            ("month", None, match["year_month"]),
            ("chain", None, None),
        )
    )
    expected = brute.group_by(keyed_employee_ids, lambda pair: pair[0])
    rows = QUERIES["approx_pattern_reach"](spark, folder).collect()
    assert {row[:4]: row.match_count for row in rows} == {
        k: len(v) for k, v in expected.items()
    }
    for row in rows:
        assert row.employee_estimate == pytest.approx(
            len(set(expected[row[:4]])), rel=0.03, abs=1
        )


def test_audit_sample_covers_all_stores_and_is_unbiased(spark, folder):
    candidates = {
        store: sorted({line["transaction_id"] for line in lines})
        for store, lines in refunds_by_store(folder).items()
        if store is not None
    }
    sample = brute.group_by(
        QUERIES["refund_audit_sample"](spark, folder).collect(), lambda r: r[0]
    )
    assert sample.keys() == candidates.keys()
    relative_ranks = []
    for store, rows in sample.items():
        ids = candidates[store]
        assert (
            len({row.transaction_id for row in rows}) == len(rows) == min(20, len(ids))
        )
        assert {row[2:] for row in rows} == {(len(ids), len(ids) / len(rows))}
        relative_ranks += [
            (ids.index(row.transaction_id) + 0.5) / len(ids) for row in rows
        ]
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.2 / np.sqrt(len(relative_ranks))
    )


def test_audit_sample_ignores_row_order_and_duplicates(spark, odd):
    lines = Inputs.in_folder(spark, odd).sale_lines
    shuffled_with_duplicates = lines.unionAll(
        lines.where("transaction_id < 900")
    ).repartition(5)
    assert_same_rows(
        losses.sample_refunds(shuffled_with_duplicates), losses.sample_refunds(lines)
    )


@pytest.mark.parametrize(("tables", "slack"), [("medium", 0.1), ("odd", 0.25)])
def test_confidence_intervals_match_reference_bootstrap(spark, request, tables, slack):
    folder = request.getfixturevalue(tables)
    scores = run_sql(folder, load_sql("labelled_scores")).to_pandas()
    flagged = scores.score >= 70
    positive = scores.positive
    outcomes = [
        flagged & positive,
        flagged & ~positive,
        ~flagged & positive,
        ~flagged & ~positive,
    ]
    counts = pd.concat(outcomes, axis=1).groupby(scores.employee_id).sum().to_numpy()
    uniform_probs = np.full(len(counts), 1 / len(counts))
    resample_weights = np.random.default_rng(3).multinomial(
        len(counts), uniform_probs, 4000
    )
    tp, fp, fn, tn = (np.vstack([np.ones(len(counts)), resample_weights]) @ counts).T
    ratio_terms = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "fpr": (fp, fp + tn),
    }
    rows = QUERIES["detection_confidence_intervals"](spark, folder).collect()
    assert [row.measure for row in rows] == list(ratio_terms)
    for row in rows:
        numerator, denominator = ratio_terms[row.measure]
        values = numerator / np.maximum(denominator, 1)
        low, high = np.percentile(values[1:], [2.5, 97.5])
        assert row.estimate == pytest.approx(values[0])
        assert row[2:] == pytest.approx((low, high), abs=slack * (high - low))
