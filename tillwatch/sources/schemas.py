"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTION_RATES,
    LATE_NIGHT_METRIC,
    PATTERN_COUNTS,
    PEER_METRICS,
)

# Opaque identifiers: these are not cast when a typed source stores them as strings.
ID_COLUMNS = (
    "transaction_id",
    "employee_id",
    "store_id",
    "pos_terminal_id",
    "item_code",
    "original_transaction_id",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, the Spark SQL type of each known column, and its required columns."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """All known columns as a DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


# Sale line columns recorded by a till, in the usual export file order.
TILL_COLUMNS = {
    "transaction_id": "bigint",
    "employee_id": "bigint",
    "store_id": "bigint",
    "pos_terminal_id": "bigint",
    "transaction_timestamp": "timestamp_ntz",
    "item_price": "double",
    "quantity": "double",
    "discount_amount": "double",
    "final_price": "double",
    "refund_amount": "double",
    "payment_type": "string",
    "refund_flag": "int",
    "void_flag": "int",
    "override_flag": "int",
    "receipt_provided": "int",
    "till_note": "string",
}

# Sale line columns used to build the monthly features.
FEATURE_INPUT_COLUMNS = tuple(
    name
    for name in TILL_COLUMNS
    if name
    not in (
        "transaction_id",
        "store_id",
        "pos_terminal_id",
        "refund_amount",
        "till_note",
    )
)

SALE_LINES = TableSpec(
    "pos_transactions", {**TILL_COLUMNS, "received_at": "timestamp_ntz"}
)

SALE_ITEMS = TableSpec(
    "sale_line_items",
    {
        "transaction_id": "bigint",
        "item_code": "bigint",
        "original_transaction_id": "bigint",
    },
    required=("transaction_id", "item_code", "original_transaction_id"),
)

EXPORT_LINES = TableSpec(
    "till_export_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    required=("file_name", "line_no", "line_text"),
)

EMPLOYEES = TableSpec(
    "employee_master",
    {
        "employee_id": "bigint",
        "store_id": "bigint",
        "employee_name": "string",
        "job_role": "string",
        "hire_date": "date",
        "remarks": "string",
    },
    required=("employee_id", "store_id"),
)

STORES = TableSpec(
    "store_master",
    {
        "store_id": "bigint",
        "store_name": "string",
        "store_region": "string",
        "store_format": "string",
        "remarks": "string",
    },
    required=("store_id",),
)

ARCHIVE = TableSpec(
    "employee_archive",
    {
        "employee_id": "bigint",
        "year_month": "string",
        "store_id": "bigint",
        "transaction_count": "bigint",
        **dict.fromkeys((*PEER_METRICS, LATE_NIGHT_METRIC), "double"),
        **dict.fromkeys(PATTERN_COUNTS, "bigint"),
    },
    required=EMPLOYEE_MONTH,
)

TERMINAL_FEED = TableSpec(
    "features_pos_monthly",
    {
        "pos_terminal_id": "bigint",
        "store_id": "bigint",
        "year_month": "string",
        **dict.fromkeys((*EXCEPTION_RATES, "high_risk_employee_ratio"), "double"),
    },
)

LABELS = TableSpec(
    "anomaly_employees",
    {"employee_id": "bigint", "ground_truth": "int", "fraud_type": "string"},
)

FRAUD_PERIODS = TableSpec(
    "fraud_periods",
    {"employee_id": "bigint", "first_month": "date", "last_month": "date"},
    required=("employee_id", "first_month", "last_month"),
)

_PROFILE_NUMERIC_COLUMNS = (
    "refund_weight",
    "void_weight",
    "override_weight",
    "cluster_weight",
    "time_weight",
    "moderate_edge",
    "high_edge",
    "target_recall",
    "target_fpr",
)

PROFILES = TableSpec(
    "scoring_profiles",
    {"profile_name": "string", **dict.fromkeys(_PROFILE_NUMERIC_COLUMNS, "double")},
    required=("profile_name", *_PROFILE_NUMERIC_COLUMNS),
)

ALL_TABLES = (
    SALE_LINES,
    SALE_ITEMS,
    EXPORT_LINES,
    EMPLOYEES,
    STORES,
    ARCHIVE,
    TERMINAL_FEED,
    LABELS,
    FRAUD_PERIODS,
    PROFILES,
)


def get_table_spec(name: str) -> TableSpec:
    """Return the named table's spec. Unknown tables use the column types of all known tables."""
    all_types = {
        column: dtype for spec in ALL_TABLES for column, dtype in spec.types.items()
    }
    return {spec.name: spec for spec in ALL_TABLES}.get(
        name, TableSpec(name, all_types)
    )
