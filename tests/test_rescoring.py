"""Incremental rescoring of affected stores matches a full recompute over all sale lines."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tests.support import assert_same_rows, frame, sale
from tillwatch import InputError
from tillwatch.jobs.rescoring import METRIC_COLUMNS, FIRST_RUN, StoreScores
from tillwatch.operators.features import employee_features
from tillwatch.operators.scoring import baseline_scores
from tillwatch.sources.schemas import EMPLOYEES, SALE_LINES, STORES

# Store 40 is closed, and employee 9 is unknown.
HOME_STORES = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30, 6: 40}


def history() -> list[dict]:
    rng = random.Random(5)
    return [
        sale(
            transaction_id,
            f"2024-0{rng.randint(1, 3)}-05 {rng.choice([12, 21])}:00",
            employee_id=rng.choice([*HOME_STORES, 9, None]),
            **{
                f"{name}_flag": int(rng.random() < 0.2)
                for name in ("refund", "void", "override")
            },
        )
        for transaction_id in range(300)
    ]


# Recorded in store 20 by an employee of store 10, for a month that has already been scored.
LATE_ARRIVING_SALE = sale(
    900, "2024-01-09", received="2024-05-02", employee_id=1, store_id=20, refund_flag=1
)


class RescoringHarness:
    """Provides master data and stored scores, reopened at each step to simulate a restart."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.homes = dict(HOME_STORES)

    @property
    def stored(self) -> StoreScores:
        return StoreScores(self.spark, str(self.folder))

    def tables(self, lines):
        employees = [
            {"employee_id": n, "store_id": store} for n, store in self.homes.items()
        ]
        stores = [{"store_id": store} for store in (10, 20, 30)]
        inputs = ((SALE_LINES, lines), (EMPLOYEES, employees), (STORES, stores))
        return [frame(self.spark, spec, records) for spec, records in inputs]

    def apply(self, batch, lines):
        self.stored.apply(batch, *self.tables(lines))

    def commits(self):
        return sorted(self.folder.glob("*/*/*/_SUCCESS"))

    def assert_equals_a_full_run(self, lines, last_batches):
        full_df = baseline_scores(
            employee_features(*self.tables(lines)), percentiles=["refund_rate"]
        )
        rows = self.stored.read().collect()
        expected = full_df.select(
            "employee_id", "year_month", "store_id", *METRIC_COLUMNS
        )
        assert_same_rows([row[:-1] for row in rows], expected)
        assert {(row.store_id, row.rescored_batch) for row in rows} == set(
            last_batches.items()
        )


@pytest.fixture
def chain(spark, tmp_path) -> RescoringHarness:
    harness = RescoringHarness(spark, tmp_path)
    harness.apply(FIRST_RUN, history())
    return harness


def test_late_line_fully_rescores_only_the_affected_store(chain):
    chain.apply("2024-05", [LATE_ARRIVING_SALE])
    chain.assert_equals_a_full_run(
        [*history(), LATE_ARRIVING_SALE], {10: "2024-05", 20: None, 30: None}
    )
    rewritten_df = chain.stored.scores.read_commit(1).dropna(subset="year_month")
    expected = [(n, f"2024-0{month}") for n in (1, 2) for month in (1, 2, 3)]
    assert_same_rows(rewritten_df.select("employee_id", "year_month"), expected)

    commits = chain.commits()
    chain.stored.catch_up(
        *chain.tables([*history(), LATE_ARRIVING_SALE]), date(2024, 5, 1)
    )
    assert chain.commits() == commits


@pytest.mark.parametrize("unfinished", [["scores"], ["scores", "homes"]], ids="+".join)
def test_next_batch_completes_interrupted_batch(chain, unfinished):
    chain.apply("2024-05", [LATE_ARRIVING_SALE])
    for table in unfinished:
        next(chain.folder.glob(f"{table}/*=1/*/_SUCCESS")).unlink()
    assert chain.stored.read().filter("rescored_batch IS NOT NULL").isEmpty()
    undated_sale = sale(901, None, received="2024-06-01", employee_id=3, void_flag=None)
    chain.apply("2024-06", [undated_sale])
    last_batches = {10: "2024-05", 20: "2024-06", 30: None}
    chain.assert_equals_a_full_run(
        [*history(), LATE_ARRIVING_SALE, undated_sale], last_batches
    )


def test_reapplied_batch_accepts_corrections_but_rejects_missing_lines(chain):
    original, corrected = (sale(900, "2024-05-02", employee_id=n) for n in (1, 3))
    chain.apply("2024-05", [original])
    chain.apply("2024-05", [corrected])
    with pytest.raises(InputError, match="lost lines of the batch '2024-05'"):
        chain.apply("2024-05", [])
    last_batches = {10: "2024-05", 20: "2024-05", 30: None}
    chain.assert_equals_a_full_run([*history(), corrected], last_batches)


def test_rescores_stores_that_gain_or_lose_employees(chain):
    chain.homes |= {5: 20, 9: 20}
    chain.apply("2024-05", [LATE_ARRIVING_SALE])
    chain.assert_equals_a_full_run(
        [*history(), LATE_ARRIVING_SALE], {10: "2024-05", 20: "2024-05"}
    )
