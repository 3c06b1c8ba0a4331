"""Features and patterns on small inputs, checked against hand-calculated values."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import NO_RECEIPT_REFUND, assert_same_rows, frame, run_sql, sale
from tillwatch import InputError
from tillwatch.functions.text import equals_normalized
from tillwatch.operators import features, patterns
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.patterns.queries import discount_rule_comparison
from tillwatch.settings import FeatureRules
from tillwatch.sources.schemas import EMPLOYEES, SALE_LINES, STORES


def make_price_fields(price, discount, payment, quantity=1.0):
    amounts = {"item_price": price, "quantity": quantity, "discount_amount": discount}
    return amounts | {
        "final_price": price * quantity - discount,
        "payment_type": payment,
    }


def sale_lines(spark, **february_overrides):
    records = [
        sale(
            1,
            "2024-01-05 19:59:59",
            refund_flag=1,
            **make_price_fields(100.0, 30.0, "Cash"),
        ),
        sale(
            2,
            "2024-01-05 20:00",
            override_flag=1,
            **NO_RECEIPT_REFUND,
            **make_price_fields(200.0, 100.0, "Cash"),
        ),
        sale(
            3, "2024-01-06 00:30", void_flag=1, **make_price_fields(0.5, 0.25, "Cash")
        ),
        sale(
            4,
            "2024-01-07 12:00",
            receipt_provided=0,
            **make_price_fields(10.0, 10.0, "cash", 2.0),
        ),
        sale(5, "2024-02-01 10:00") | february_overrides,
        sale(6, "2024-06-01 10:00", **make_price_fields(10.0, 5.0, "Cash")),
        sale(7, "2024-07-01 10:00", **NO_RECEIPT_REFUND),
        sale(8, "2024-01-01 10:00", employee_id=99),
    ]
    return frame(spark, SALE_LINES, records)


@pytest.fixture
def masters(spark):
    employees = frame(
        spark, EMPLOYEES, [{"employee_id": 1, "store_id": 10, "remarks": "staff"}]
    )
    return employees, frame(spark, STORES, [{"store_id": 10, "remarks": "store"}])


def collect_by_month(df):
    return {row.year_month: row for row in df.orderBy("year_month").collect()}


def test_measures_rates_and_rolling_sums(spark, masters):
    months = collect_by_month(features.employee_features(sale_lines(spark), *masters))
    expected = {
        "transaction_count": 4,
        "refund_count": 2,
        "cash_count": 3,
        "high_discount_cash_count": 1,
        "late_night_count": 1,
        "sum_discount_pct": 1.55,
        "total_discount": 140.25,
        "avg_discount_pct": 0.3875,
        "avg_transaction_value": 45.0625,
        "no_receipt_refund_rate": 0.5,
        "high_risk_sku_refund_ratio": 0.5,
    }
    assert {name: months["2024-01"][name] for name in expected} == pytest.approx(
        expected
    )
    assert [row.rolling90_transaction_count for row in months.values()] == [4, 5, 6, 3]


def test_null_flag_propagates_to_monthly_count_but_not_rolling_sum(spark, masters):
    lines = sale_lines(spark, refund_flag=None)
    february = collect_by_month(features.employee_features(lines, *masters))["2024-02"]
    assert february.refund_count is february.high_risk_sku_refund_ratio is None
    assert (february.no_receipt_refund_rate, february.rolling90_refund_count) == (0, 2)


def test_feature_rules_are_configurable(spark, masters):
    rules = FeatureRules(late_night_hour=12, cash_label="cash", rolling_months=2)
    months = collect_by_month(
        features.employee_features(sale_lines(spark), *masters, rules)
    )
    assert (months["2024-01"].late_night_count, months["2024-01"].cash_count) == (3, 1)
    assert [row.rolling90_transaction_count for row in months.values()] == [4, 5, 2, 2]


def test_preserves_master_columns_with_conflicting_or_dotted_names(spark, masters):
    employees = masters[0].withColumns(
        {"cash_rate": F.lit("own"), "badge.no": F.lit(5)}
    )
    stores = masters[1].withColumn("void_rate", F.lit("limit"))
    row = collect_by_month(
        features.employee_features(sale_lines(spark), employees, stores)
    )["2024-01"]
    assert (row.remarks_x, row.remarks_y, row["badge.no"]) == ("staff", "store", 5)
    assert (row.cash_rate_x, row.cash_rate_y) == (0.75, "own")
    assert (row.void_rate_x, row.void_rate_y) == (0.25, "limit")


def test_missing_column_error_includes_column_name(spark, masters):
    with pytest.raises(InputError, match="pos_transactions.*quantity"):
        features.employee_features(sale_lines(spark).drop("quantity"), *masters)


def test_all_time_pattern_counts(spark):
    lines = sale_lines(spark)
    assert_same_rows(patterns.high_discount_cash_counts(lines), [(1, 1)])
    assert_same_rows(patterns.refund_no_receipt_counts(lines), [(1, 2)])
    rules = FeatureRules(high_discount_share=0.5, net_rule_cash_label="Cash")
    assert_same_rows(patterns.high_discount_cash_counts(lines, rules), [(1, 2)])


def test_pattern_counts_are_empty_when_predicate_column_is_missing(spark):
    lines = sale_lines(spark)
    assert patterns.high_discount_cash_counts(lines.drop("final_price")).isEmpty()
    assert patterns.refund_no_receipt_counts(lines.drop("receipt_provided")).isEmpty()


@pytest.mark.parametrize(
    ("february", "ranked"),
    [
        ({}, [("refund_no_receipt_count", 1), ("high_discount_cash_count", 0)]),
        (
            {"transaction_timestamp": None},
            [("high_discount_cash_count", 0), ("refund_no_receipt_count", 0)],
        ),
    ],
)
def test_report_ranks_latest_counts_and_treats_null_month_as_latest(
    spark, masters, february, ranked
):
    df = features.employee_features(sale_lines(spark, **february), *masters)
    report = patterns.store_pattern_report(
        patterns.latest_pattern_counts(df), masters[0]
    )
    assert report.select(F.map_entries("top_patterns")).first()[0] == ranked


def is_cash(text):
    return unicodedata.normalize("NFKC", text).lower().strip(" ") == "cash"


def test_equals_normalized_follows_unicode_nfkc(spark):
    texts = [
        "Cash",
        "Ｃａｓｈ　",
        "𝐜𝐚𝐬𝐡",
        "ⅭªſH",
        " cash",
        "cash\t",
        "cásh",
        "сash",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = df.select("text", equals_normalized(F.col("text"), "Cash"))
    assert_same_rows(actual, [(text, is_cash(text)) for text in texts])
    assert df.select(equals_normalized(F.lit("oﬃce"), "office")).first()[0]


def test_discount_rule_comparison(spark, folder):
    lines = run_sql(folder, load_sql("sale_lines")).to_pylist()
    cash_lines = (line for line in lines if is_cash(line["payment_type"] or ""))
    expected = []
    for key, group in brute.group_by(
        cash_lines, lambda x: (x["store_id"], x["payment_type"])
    ).items():
        gross, net = (
            [(x[f"{basis}_share"] or 0) > 0.3 for x in group]
            for basis in ("gross", "net")
        )
        counted_by = {"Cash": "features", "cash": "detector"}.get(key[1], "neither")
        both = map(min, gross, net)
        expected.append((*key, counted_by, len(group), sum(gross), sum(net), sum(both)))
    assert_same_rows(discount_rule_comparison(spark, folder), expected)
