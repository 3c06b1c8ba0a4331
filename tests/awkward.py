"""Edge-case test data for a small retail chain. All names, notes and defects are synthetic.

The data is skewed: one store, one employee and one terminal each have about a third of the rows.
It includes nulls and NaNs throughout, duplicates, corrections, unknown and negative IDs, invalid
months, fractional seconds, and sales in the daylight saving gap of the test session's time zone.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import sale
from tillwatch.settings import (
    EXCEPTION_RATES,
    LATE_NIGHT_METRIC,
    PATTERN_COUNTS,
    PEER_METRICS,
)
from tillwatch.sources import schemas

EMPLOYEE_IDS = range(-3, 57)
FRAUD_EMPLOYEE_IDS = (-2, 1, 7, 13, 19, 25, 30, 36, 44)
MONTHS = [f"{year}-{month:02d}" for year in (2022, 2023) for month in range(1, 13)][
    5:19
]
HEADER = ",".join(schemas.TILL_COLUMNS)

_LONELY_STORE = 7
_CONSTANT_STORE = 8
_BLANK_STORE = 9
_EDGE_CASE_STRINGS = (
    None,
    "",
    " padded ",
    'say "hi", then\\go',
    "two\nlines",
    "NA",
    "値札なし",
)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        schemas.SALE_LINES.name: _generate_sale_lines(rng),
        schemas.EXPORT_LINES.name: _generate_export_lines(rng),
        schemas.EMPLOYEES.name: _generate_employees(rng),
        schemas.STORES.name: _generate_stores(rng),
        schemas.ARCHIVE.name: _generate_archive(rng),
        schemas.TERMINAL_FEED.name: _generate_terminal_feed(rng),
        schemas.LABELS.name: _generate_labels(rng),
        schemas.PROFILES.name: profiles(),
        schemas.SALE_ITEMS.name: _generate_sale_items(rng),
        schemas.FRAUD_PERIODS.name: _generate_fraud_periods(rng),
    }


def _corrupt_record(
    rng: random.Random,
    record: dict,
    protected_columns: tuple[str, ...],
    probability: float,
) -> dict:
    def corrupt_value(value):
        return float("nan") if isinstance(value, float) and rng.random() < 0.5 else None

    return {
        k: (
            v
            if k in protected_columns or rng.random() > probability
            else corrupt_value(v)
        )
        for k, v in record.items()
    }


def _get_home_store_id(employee_id: int) -> int | None:
    return (1, 1, 1, 0, 2, 3, 99, None, 2)[employee_id % 9]


def _generate_sale_lines(rng: random.Random) -> list[dict]:
    days = (
        "2023-11-05",
        "2023-12-31",
        "2024-01-30",
        "2024-02-29",
        "2024-03-10",
        "2024-07-01",
    )
    lines = []
    for i in range(2500):
        employee_id = 1 if rng.random() < 1 / 3 else rng.choice([*EMPLOYEE_IDS, 777])
        since_midnight = timedelta(
            hours=rng.choice((0, 1, 2, 19, 23, 24)),
            minutes=rng.randrange(0, 90, 5),
            microseconds=rng.choice((0, 0, 0, 1, -1)),
        )
        event_time = datetime.fromisoformat(rng.choice(days)) + since_midnight
        price = rng.choice((0.5, 10.0, 100.0, 120.0))
        quantity = rng.choice((1.0, 1.0, 2.5, 0.0, -1.0))
        discount = price * rng.choice((0.0, 0.0, 0.25, 0.3, 0.5))
        line = sale(
            i - 10,
            str(event_time),
            str(event_time + timedelta(hours=rng.choice((0, 0, 0, -1, 6, 7, 30, 900)))),
            employee_id=employee_id,
            store_id=rng.choice((0, 1, 1, 2, 99)),
            pos_terminal_id=(
                100 if employee_id == 1 else 100 + (employee_id + rng.randrange(2)) // 2
            ),
            item_price=price,
            quantity=quantity,
            discount_amount=discount,
            final_price=price * quantity - discount,
            refund_amount=round(rng.uniform(0, 90), 2),
            payment_type=rng.choice(
                ("Card", "Cash", "Cash", "cash", "CASH ", "Ｃａｓｈ　", "")
            ),
            refund_flag=rng.choice((0, 0, 0, 1, 1, 2)),
            void_flag=int(rng.random() < 0.15),
            override_flag=int(rng.random() < 0.1),
            receipt_provided=rng.randrange(2),
            till_note=rng.choice(_EDGE_CASE_STRINGS),
        )
        line = _corrupt_record(rng, line, ("transaction_id", "received_at"), 0.015)
        lines += [line] * rng.choice((1, 1, 1, 1, 1, 2))
        if rng.random() < 0.1:
            late_arrival = {
                "received_at": line["received_at"] + timedelta(days=rng.randint(1, 45))
            }
            correction = rng.choice(
                ({}, {"refund_flag": 0}, {"void_flag": 1}, {"employee_id": 2})
            )
            time_correction = rng.choice(
                ({}, {"transaction_timestamp": event_time - timedelta(minutes=20)})
            )
            lines.append(line | late_arrival | correction | time_correction)
    rng.shuffle(lines)
    return lines


def _generate_export_lines(rng: random.Random) -> list[dict]:
    valid_values = {
        "bigint": ("5", "-7", '"12"', "007", "9223372036854775807", "NA", ""),
        "double": ("1.50", "-3", '"2.25"', "0", "NaN", '"N/A"'),
        "int": ("0", "1", "1.0", "True", "False", "-2", "null", '""'),
        "timestamp_ntz": ("2024-03-10 02:30:00", "2024-02-29T23:59:59", "NULL"),
        "string": (
            "Cash",
            " Cash ",
            '"a, ""b"""',
            "none",
            '"' + 'long, ""x"" ' * 2000 + '"',
            "",
        ),
    }
    invalid_values = {
        "bigint": ("TEMP", "9223372036854775808", " 5", "5.0", "５"),
        "double": ('"12,50"', "1e3", "$4", "Infinity", "1.5d", "nan", "1.5 "),
        "int": ("Y", "1.5", "true", "2147483648", "1.00"),
        "timestamp_ntz": (
            "2023-02-29 10:00:00",
            "2024-06-01 24:00:00",
            "2024-06-01",
            "06/01/24 1:5",
        ),
        "string": ('"open', 'mid"dle', '"a"b'),
    }
    columns = list(schemas.TILL_COLUMNS)
    headers = {
        "usual": columns,
        "shuffled": rng.sample(columns, len(columns)),
        "extra": ["version", *columns, "Zone", "version", "quantity"],
        "lean": [name for name in columns if name not in ("store_id", "till_note")],
        "lacking": [name for name in columns if name != "void_flag"],
        "spaced": [" " + columns[0], *columns[1:]],
        "ünï": columns,
    }

    def generate_field(name: str) -> str:
        data_type = schemas.TILL_COLUMNS.get(name, "string")
        if name == "transaction_id" and rng.random() < 0.9:
            return str(rng.randrange(2400, 2600))
        return rng.choice(
            (invalid_values if rng.random() < 0.03 else valid_values)[data_type]
        )

    files = {}
    for name, header in headers.items():
        body = [
            ",".join(map(generate_field, header))
            for _ in range(200 if name == "usual" else 50)
        ]
        files[name] = [
            ",".join(header),
            *body,
            "",
            body[0],
            body[1] + ",x",
            body[2][:9],
            HEADER,
        ]
    files |= {
        "Copy": files["lean"],
        "again": files["lean"],
        "bare": [HEADER],
        "blank": ["", "1,2"],
    }
    files["swapped"] = [files["lean"][0], *reversed(files["lean"][1:])]
    rows = [
        (f, n, text)
        for f, lines in files.items()
        for n, text in enumerate(lines, start=1)
    ]
    rows.append(("headless", 2, files["usual"][1]))
    return [dict(zip(schemas.EXPORT_LINES.types, row, strict=True)) for row in rows]


def _generate_employees(rng: random.Random) -> list[dict]:
    return [
        {
            "employee_id": employee_id,
            "store_id": _get_home_store_id(employee_id),
            "employee_name": rng.choice((f"Employee {employee_id}", None)),
            "job_role": rng.choice(
                ("Cashier", "CASHIER ", " cashier", "GÉRANT", "gérant", None)
            ),
            "hire_date": rng.choice((date(2020, 2, 29), None)),
            "remarks": rng.choice(_EDGE_CASE_STRINGS),
        }
        for employee_id in EMPLOYEE_IDS
        if employee_id != 20
    ]


def _generate_stores(rng: random.Random) -> list[dict]:
    regions = {0: "North", 1: "NORTH ", 2: "South", 3: None, _LONELY_STORE: "South"}
    return [
        {
            "store_id": store_id,
            "store_region": region,
            "remarks": rng.choice(_EDGE_CASE_STRINGS),
        }
        for store_id, region in regions.items()
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    def generate_employee_month(
        employee_id: int, month: str, store_id: int | None
    ) -> dict:
        transaction_count = rng.randint(5, 60)
        probability = 0.3 if employee_id in FRAUD_EMPLOYEE_IDS else 0.04
        return {
            "employee_id": employee_id,
            "year_month": month,
            "store_id": store_id,
            "transaction_count": transaction_count,
            **{
                metric: sum(
                    rng.random() < probability for _ in range(transaction_count)
                )
                / transaction_count
                for metric in (*PEER_METRICS, LATE_NIGHT_METRIC)
            },
            "avg_discount_pct": rng.random() * probability,
            **{name: rng.choice((0, 1, 2, 5)) for name in PATTERN_COUNTS},
        }

    keys = ("employee_id", "year_month")
    rows = [
        _corrupt_record(
            rng,
            generate_employee_month(
                e, month, rng.choice([_get_home_store_id(e) or 0] * 9 + [3])
            ),
            keys,
            0.02,
        )
        for e in EMPLOYEE_IDS
        for month in (*MONTHS, "NaT", "2022-13")
        if rng.random() < 0.9
    ]
    rows.append(generate_employee_month(60, MONTHS[0], _LONELY_STORE))
    for month in MONTHS:
        rows.append(
            generate_employee_month(61, month, _CONSTANT_STORE)
            | dict.fromkeys(EXCEPTION_RATES, 0.1)
        )
        rows.append(
            generate_employee_month(62, month, _CONSTANT_STORE) | {"refund_rate": 0.1}
        )
        null_metrics = dict.fromkeys(("void_rate", *PATTERN_COUNTS))
        rows.append(generate_employee_month(63, month, _BLANK_STORE) | null_metrics)
    rng.shuffle(rows)
    return rows


def _generate_terminal_feed(rng: random.Random) -> list[dict]:
    def generate_report(terminal_id: int, month: str) -> dict:
        rates = {
            name: rng.choice((0.0, 0.01, -1.0, rng.random() ** 8))
            for name in EXCEPTION_RATES
        }
        keys = {
            "pos_terminal_id": terminal_id,
            "store_id": terminal_id % 4,
            "year_month": month,
        }
        ratio = {"high_risk_employee_ratio": rng.choice((0.0, 0.0, 0.01, 0.5))}
        return _corrupt_record(rng, keys | rates | ratio, (), 0.03)

    rows = [
        generate_report(t, m)
        for t in range(12)
        for m in MONTHS
        for _ in range(rng.choice((1, 1, 2)))
    ]
    return rows + rows[:20]


def _generate_labels(rng: random.Random) -> list[dict]:
    fraud_types = ("false_refunds", "void_skimming", "VOID_SKIMMING ")
    rows = [
        (employee_id, 1, rng.choice(fraud_types)) for employee_id in FRAUD_EMPLOYEE_IDS
    ]
    rows += [
        rows[0],
        (1, 1, "combined"),
        (7, 0, None),
        (8, 0, "combined"),
        (9, None, None),
    ]
    rows += [(13, 1, None), (None, 1, "combined"), (4242, 1, "stock_theft")]
    return [dict(zip(schemas.LABELS.types, row, strict=True)) for row in rows]


def _generate_sale_items(rng: random.Random) -> list[dict]:
    def sample_original_id() -> int | None:
        return rng.choice((None, rng.randrange(5), rng.randrange(-10, 2600)))

    transaction_ids = (i for i in range(-10, 2520) if rng.random() < 0.97)
    rows = [
        (n, rng.choice((7, 7, 8, rng.randrange(500), None)), sample_original_id())
        for n in transaction_ids
    ]
    return [dict(zip(schemas.SALE_ITEMS.types, row, strict=True)) for row in rows]


def _generate_fraud_periods(rng: random.Random) -> list[dict]:
    def sample_date() -> date | None:
        return rng.choice(
            [None] + [date(2022, 1, 1) + timedelta(days=rng.randrange(700))] * 5
        )

    rows = [
        (e, sample_date(), sample_date())
        for e in (*FRAUD_EMPLOYEE_IDS[1:], 8, 4242, None)
        for _ in range(3)
    ]
    return [
        dict(zip(schemas.FRAUD_PERIODS.types, row, strict=True))
        for row in rows + rows[:5]
    ]


def profiles() -> list[dict]:
    rows = [
        ("standard", 0.3, 0.2, 0.2, 0.2, 0.1, 70.0, 85.0, 0.75, 0.1),
        ('it\'s "peers"', 0.4, 0.3, 0.3, 0.0, 0.0, 45.0, 72.0, 0.5, 0.02),
        ("beyond_reach", 0.6, 0.5, 0.5, 0.2, -0.3, 70.0, 85.0, 0.99, 0.001),
    ]
    return [dict(zip(schemas.PROFILES.types, row, strict=True)) for row in rows]
