"""Every query with a SQL definition returns the same rows as running that SQL in DuckDB."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillwatch.plans.catalogue import all_queries, has_sql, load_sql

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for name in sorted(filter(has_sql, QUERIES))
    for dataset in ("small", "odd", "empty")
    # These jobs reject empty input.
    if dataset != "empty" or name not in ("terminal_risk_scores", "peer_outlier_run")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return a future per selected case. Cases run concurrently, as each uses only one core."""

    def check_query(name, folder):
        result_df = QUERIES[name](spark, folder)
        assert_matches_sql(result_df, folder, load_sql(name))
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (name, dataset): pool.submit(
                check_query, name, request.getfixturevalue(dataset)
            )
            for name, dataset in cases
        }


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "peer_comparisons",
        "baseline_risk_scores",
        "role_region_percentiles",
        "refund_rate_outliers",
        "terminal_peer_outliers",
    ],
)
def test_query_matches_sql_when_skewed_groups_are_split(spark, odd, hot_groups, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, load_sql(name))
