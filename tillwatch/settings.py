"""Configurable settings and their default values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

# Primary key of the monthly employee features.
EMPLOYEE_MONTH = ("employee_id", "year_month")

# POS exception types. Each has a `_flag` column on sale lines and a monthly `_count` and `_rate`.
EXCEPTIONS = ("refund", "void", "override")
EXCEPTION_RATES = tuple(f"{name}_rate" for name in EXCEPTIONS)

# Monthly behaviour metrics, and the metrics used for peer comparison within a store.
BEHAVIOUR_METRICS = (*EXCEPTION_RATES, "avg_discount_pct", "cash_rate")
PEER_METRICS = (*BEHAVIOUR_METRICS, "no_receipt_refund_rate")
LATE_NIGHT_METRIC = "late_night_txn_pct"

# Suspicious patterns on a sale line. Each has a monthly `_count` column.
PATTERNS = ("high_discount_cash", "refund_no_receipt")
PATTERN_COUNTS = tuple(f"{name}_count" for name in PATTERNS)


@dataclass(frozen=True)
class FeatureRules:
    """Rules for flagging sale lines, and the rolling window size in months worked."""

    late_night_hour: int = 20
    high_value_price: float = 100.0
    high_discount_share: float = 0.3
    cash_label: str = "Cash"
    net_rule_cash_label: str = "cash"
    rolling_months: int = 3

    def __post_init__(self) -> None:
        if self.rolling_months < 1:
            raise ValueError("rolling_months must be at least 1")


@dataclass(frozen=True)
class OutlierRules:
    """Thresholds for the three outlier rules: z-score, IQR fences and top percentile."""

    z_limit: float = 2.5
    fence_multiplier: float = 1.5
    top_percentile: float = 0.95


@dataclass(frozen=True)
class ClusterOptions:
    """Options for fitting behaviour clusters.

    ``method`` is one of ``best_start`` (refine the best of ``starts`` initializations),
    ``auditable`` (a deterministic procedure) or ``mllib`` (the best of ``starts`` MLlib fits).

    A fit converges when no centroid's squared shift exceeds ``tolerance`` times the mean squared
    distance of its members. The first three ``features`` determine a cluster's risk.
    """

    method: str = "best_start"
    count: int = 5
    features: tuple[str, ...] = BEHAVIOUR_METRICS
    seed: int = 42
    starts: int = 10
    tolerance: float = 2.5e-5
    max_iterations: int = 300

    def __post_init__(self) -> None:
        if self.method not in ("best_start", "auditable", "mllib"):
            raise ValueError(f"unknown cluster method: {self.method}")
        if min(self.count, self.starts, self.max_iterations) < 1:
            raise ValueError("count, starts and max_iterations must be at least 1")


@dataclass(frozen=True)
class Weights:
    """Component weights for the employee score. They do not need to sum to 1."""

    refund: float = 0.3
    void: float = 0.2
    override: float = 0.2
    cluster: float = 0.2
    time: float = 0.1


@dataclass(frozen=True)
class TerminalWeights:
    """Terminal feature weights and the scale factor applied to their weighted sum.

    With the default scale, rates summing to just 5% reach 100 points and fall outside the risk
    bands. A scale of 1 keeps every score between 0 and 100.
    """

    refund_rate: float = 20.0
    void_rate: float = 20.0
    override_rate: float = 20.0
    high_risk_employee_ratio: float = 40.0
    scale: float = 100.0


@dataclass(frozen=True)
class Bands:
    """Lower score thresholds of the Moderate and High risk bands."""

    moderate: float = 70.0
    high: float = 85.0


@dataclass(frozen=True)
class Targets:
    """Minimum recall and maximum false-positive rate for an alert threshold."""

    recall: float = 0.75
    fpr: float = 0.10


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration."""

    features: FeatureRules = FeatureRules()
    outliers: OutlierRules = OutlierRules()
    clusters: ClusterOptions = ClusterOptions()
    weights: Weights = Weights()
    bands: Bands = Bands()
    terminal_weights: TerminalWeights = TerminalWeights()
    terminal_bands: Bands = Bands()
    targets: Targets = Targets()

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Apply ``{"section": {"name": value}}`` overrides to defaults, rejecting unknown keys."""
        defaults = cls()
        _reject_unknown_keys(overrides, defaults, "settings section")
        sections = {}
        for section, values in overrides.items():
            section_defaults = getattr(defaults, section)
            _reject_unknown_keys(values, section_defaults, f"setting in {section}")
            frozen_values = {
                k: tuple(v) if isinstance(v, list) else v for k, v in values.items()
            }
            sections[section] = replace(section_defaults, **frozen_values)
        return replace(defaults, **sections)


def _reject_unknown_keys(
    overrides: Mapping[str, Any], defaults: Any, label: str
) -> None:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(defaults)})
    if unknown_keys:
        raise ValueError(f"unknown {label}: {', '.join(unknown_keys)}")
