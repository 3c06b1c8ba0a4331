"""Test edge cases of the sale line queries against hand-computed results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    NO_RECEIPT_REFUND,
    assert_same_rows,
    tuples_to_records,
    read_records,
    sale,
    write_tables,
)
from tillwatch.plans.catalogue import all_queries
from tillwatch.sources import schemas

QUERIES = all_queries()
DISCOUNTED_CASH = {"payment_type": "Cash", "discount_amount": 4.0}
NAN = float("nan")

at = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes sale lines and other tables as tuples of leading columns."""

    def run_query(name, lines=(), **tables):
        folder = write_tables(
            tmp_path, {schemas.SALE_LINES.name: lines, **tuples_to_records(tables)}
        )
        return QUERIES[name](spark, folder)

    return run_query


def test_transaction_flags_at_threshold_boundaries(run):
    lines = [
        sale(
            1,
            "2024-01-31 19:59:59",
            item_price=100.0,
            payment_type="Cash",
            discount_amount=30.0,
        ),
        sale(
            2,
            "2024-01-31 20:00",
            item_price=0.5,
            payment_type="Cash",
            discount_amount=0.31,
        ),
        sale(
            3,
            "2024-02-01",
            item_price=101,
            payment_type="cash",
            refund_flag=None,
            quantity=NAN,
        ),
        sale(4, None, **NO_RECEIPT_REFUND),
    ]
    expected = [
        (1, "2024-01", 0.3, 0, 0, 1, 0, 0, 0),
        (2, "2024-01", 0.31, 1, 0, 1, 1, 0, 0),
        (3, "2024-02", None, 0, 1, 0, 0, 0, 1),
        (4, "NaT", 0, 0, 0, 0, 0, 1, 0),
    ]
    assert_same_rows(
        run("transaction_flags", lines).drop("received_at", "employee_id"), expected
    )


def test_rolling_rates_span_three_active_months_and_skip_null_counts(run):
    lines = [
        sale(1, "2023-12-01", refund_flag=1, void_flag=None),
        sale(2, "2024-01-01", refund_flag=1),
        sale(3, "2024-01-02", refund_flag=None, void_flag=1),
        sale(4, "2024-09-01"),
        sale(5, None),
    ]
    expected = [
        (1, "2023-12", 1, "2023-12", 1, 1, None, 0),
        (1, "2024-01", 2, "2023-12", 3, 1, 1 / 2, 0),
        (1, "2024-09", 3, "2023-12", 4, 1 / 2, 1 / 3, 0),
        (1, "NaT", 3, "2024-01", 4, 0, 1 / 4, 0),
    ]
    assert_same_rows(run("employee_rolling_rates", lines), expected)


def test_trailing_window_includes_day_29_and_excludes_day_30(run):
    refund = sale(1, "2023-12-31 23:59", **NO_RECEIPT_REFUND)
    lines = [refund, sale(2, "2024-01-29"), sale(3, "2024-01-30")]
    expected = [
        (1, date(2023, 12, 31), 1, 1, 0, 0, 1, 1),
        (1, date(2024, 1, 29), 2, 0.5, 0, 0, 1, 2),
        (1, date(2024, 1, 30), 2, 0, 0, 0, 0, 2),
    ]
    assert_same_rows(run("employee_trailing_30_days", lines), expected)


def test_exposure_rollup_distinguishes_unknown_stores_from_subtotals(run):
    lines = [
        sale(1, refund_amount=7.0, **NO_RECEIPT_REFUND),
        sale(2, store_id=None, void_flag=1, discount_amount=2.0),
        sale(3, store_id=99, final_price=NAN, refund_flag=1, refund_amount=3.0),
    ]
    result_df = run("loss_exposure_rollup", lines, store_master=[(10, "Quay", "North")])
    expected = [
        ("store", "North", 10, 1, 10, 0, 7, 7, 0),
        ("store", None, None, 1, 10, 2, 0, 0, 10),
        ("store", None, 99, 1, 0, 0, 3, 0, 0),
        ("region", "North", None, 1, 10, 0, 7, 7, 0),
        ("region", None, None, 2, 10, 2, 3, 0, 10),
        ("chain", None, None, 3, 20, 2, 10, 7, 10),
    ]
    assert_same_rows(result_df.drop("year_month"), expected)


def test_file_audit_compares_exact_column_names_and_full_contents(run):
    drifted_header = ",".join(schemas.TILL_COLUMNS).replace(
        "quantity", " quantity,Zone,Zone"
    )
    file_lines = [drifted_header, "1", "", "1"]
    files = {"b": file_lines, "B": file_lines, "c": [drifted_header, "1", "1", ""]}
    rows = [
        (name, n, text)
        for name, body in files.items()
        for n, text in enumerate(body, 1)
    ]
    common_fields = (18, "quantity", " quantity,Zone", 2)
    expected = [
        ("B", *common_fields, None),
        ("b", *common_fields, "B"),
        ("c", *common_fields, None),
    ]
    assert_same_rows(run("export_file_audit", till_export_lines=rows), expected)


def test_dropped_line_audit_reports_first_matching_reason(run):
    lines = [
        sale(n, employee_id=employee) for n, employee in enumerate([None, 1, 2, 3, 3])
    ]
    lines.append(sale(9, None, employee_id=4, final_price=NAN))
    master_tables = {
        "employee_master": [(1, 0), (2, None), (3, 10)],
        "store_master": [(0,)],
    }
    time_range = [at("2024-01-05 12:00")] * 2
    expected = [
        ("null_employee", None, 1, 10, *time_range),
        ("null_store", 2, 1, 10, *time_range),
        ("unknown_store", 3, 2, 20, *time_range),
        ("unknown_employee", 4, 1, 0, None, None),
    ]
    assert_same_rows(run("dropped_line_audit", lines, **master_tables), expected)


def test_redelivery_impact_reports_corrected_and_duplicate_lines(run):
    lines = [
        sale(1, refund_flag=1),
        sale(1, received="2024-02-01", employee_id=2),
        *[sale(2, employee_id=3, void_flag=1)] * 2,
        sale(3, employee_id=3),
    ]
    expected = [(1, "2024-01", 1, 0, 1, 0, 0, 0), (3, "2024-01", 3, 2, 0, 0, 2, 1)]
    assert_same_rows(run("redelivery_impact", lines), expected)


def test_employee_outside_top_five_is_excluded_but_counts_in_share_total(run):
    lines = [
        sale(n, employee_id=e, **NO_RECEIPT_REFUND)
        for n, e in enumerate([6, 5, 4, 3, 2, 1, None])
    ]
    lines.append(sale(9, employee_id=6, **NO_RECEIPT_REFUND, **DISCOUNTED_CASH))
    expected = [
        (10, "high_discount_cash", 1, 6, 1, 1),
        (10, "refund_no_receipt", 1, 6, 2, 2 / 7),
        *(
            (10, "refund_no_receipt", employee + 1, employee, 1, 1 / 7)
            for employee in range(1, 5)
        ),
    ]
    assert_same_rows(run("top_pattern_employees", lines), expected)


def test_burst_window_is_exactly_sixty_minutes_and_ignores_superseded_refunds(run):
    times = [
        "2023-12-31 23:30",
        "2023-12-31 23:30",
        "2024-01-01 00:30",
        "2024-01-01 00:30:01",
    ]
    lines = [
        sale(n, time, refund_amount=n + 1.0, **NO_RECEIPT_REFUND)
        for n, time in enumerate(times)
    ]
    refund_and_correction = [
        sale(9, "2024-01-01", **NO_RECEIPT_REFUND),
        sale(9, "2024-01-01", received="2024-01-02"),
    ]
    expected = [(2, 1, at(times[2]), 3, at(times[0]), 6)]
    assert_same_rows(run("refund_bursts", lines + refund_and_correction), expected)


def test_detects_shared_login_across_time_bucket_boundary(run):
    times_by_employee = {
        1: ("04:59", "05:01"),
        2: ("02:00", "07:00"),
        3: ("02:00", "07:01"),
    }
    lines = [
        sale(
            2 * employee + n,
            f"2024-01-05 12:{time}",
            employee_id=employee,
            pos_terminal_id=n,
        )
        for employee, times in times_by_employee.items()
        for n, time in enumerate(times)
    ]
    lines[1]["store_id"] = 11
    expected = [
        (1, "2024-01", 2, 1, 1, at("2024-01-05 12:05:01")),
        (2, "2024-01", 2, 1, 0, at("2024-01-05 12:07")),
    ]
    assert_same_rows(run("shared_logins", lines), expected)


def test_shared_logins_match_brute_force_reference(spark, medium):
    events_by_employee = defaultdict(list)
    expected = set()
    for line in read_records(medium, schemas.SALE_LINES):
        event = line["transaction_timestamp"], line["pos_terminal_id"]
        if None not in (line["employee_id"], *event):
            events_by_employee[line["employee_id"]].append(event)
    for employee, events in events_by_employee.items():
        last_used = {}
        for time, terminal in sorted(events):
            last_used[terminal] = time
            if (
                sum(
                    time - used_at <= timedelta(minutes=5)
                    for used_at in last_used.values()
                )
                > 1
            ):
                expected.add((employee, f"{time:%Y-%m}"))
    result_df = QUERIES["shared_logins"](spark, medium).select(
        "employee_id", "year_month"
    )
    assert_same_rows(result_df, expected)


def test_away_rates_require_a_line_outside_the_home_store(run):
    lines = [
        sale(1, refund_flag=1),
        sale(2),
        sale(3, store_id=11, void_flag=1),
        sale(4, employee_id=2),
        sale(5, employee_id=3),
    ]
    result_df = run(
        "away_store_rates", lines, employee_master=[(1, 10), (2, 10), (3, 12)]
    )
    expected = [
        (1, 10, 2, 0.5, 0, 0, 1, 0, 1, 0),
        (3, 12, 0, None, None, None, 1, 0, 0, 0),
    ]
    assert_same_rows(result_df, expected)


def test_refund_match_requires_strictly_earlier_sale_of_same_item(run):
    later_refund = {"at": "2024-01-06", "refund_flag": 1}
    other_store = {"store_id": 11}
    cases = [
        (sale(1), 7, None, None),
        (sale(2), 8, None, None),
        (sale(10, **later_refund), 7, None, None),
        (sale(11, **later_refund, **other_store), 7, 1, None),
        (sale(12, **later_refund, **other_store), 7, None, "no_sale"),
        (sale(13, refund_flag=1), 7, None, "no_sale"),
        (sale(14, **later_refund), 8, None, "no_sale"),
        (sale(15, **later_refund), 7, 404, "unknown_original"),
        (sale(16, **later_refund), 8, 1, "wrong_original"),
        (sale(17, **later_refund), 8, 2, "wrong_original"),
        (sale(18, **later_refund), None, 1, "incomplete"),
        (sale(19, **later_refund, store_id=None), 7, None, "incomplete"),
    ]
    lines = [line for line, *_ in cases] + [sale(2, received="2024-01-09", void_flag=1)]
    items = [
        (line["transaction_id"], item, original_id)
        for line, item, original_id, _ in cases
    ]
    result_df = run("unmatched_refunds", lines, sale_line_items=items)
    expected = [
        (line["transaction_id"], reason) for line, *_, reason in cases if reason
    ]
    assert_same_rows(result_df.select("transaction_id", "reason"), expected)


def test_over_refund_must_exceed_price_by_more_than_half_a_cent(run):
    refunds = [(1, 5, 6.0), (1, 4, 4.01), (1, None, NAN), (1, None, 0.0)]
    refunds += [(2, 4, 10.004), (3, 4, 9.0)]
    lines = [sale(1), sale(2), sale(3, final_price=None)]
    for refund_id, (_, employee, amount) in enumerate(refunds, 10):
        lines += [
            sale(refund_id, employee_id=employee, refund_flag=1, refund_amount=amount)
        ] * 2
    items = [
        (refund_id, None, original_id)
        for refund_id, (original_id, *_) in enumerate(refunds, 10)
    ]
    result_df = run("over_refunded_sales", lines, sale_line_items=items)
    assert_same_rows(result_df, [(1, 10, 10, 4, 2, 4, 10.01, 0.01)])
