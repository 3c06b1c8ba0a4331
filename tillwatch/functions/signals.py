"""Risk signal expressions for individual line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import clip_lower
from tillwatch.settings import EXCEPTIONS, FeatureRules


def is_exception(name: str) -> Column:
    """Check whether the named exception flag (refund, void or override) is exactly 1."""
    return F.col(f"{name}_flag") == 1


def is_sale() -> Column:
    """Check whether the refund and void flags are both 0. A null flag does not count as 0."""
    return (F.col("refund_flag") == 0) & (F.col("void_flag") == 0)


def exception_counts() -> list[Column]:
    """Count flagged lines as ``refund_count``, ``void_count`` and ``override_count``."""
    return [
        F.count_if(is_exception(name)).alias(f"{name}_count") for name in EXCEPTIONS
    ]


def gross_discount_share() -> Column:
    """Return the discount divided by the gross price, with that price clipped to at least 1."""
    return F.col("discount_amount") / clip_lower(
        F.col("item_price") * F.col("quantity"), 1.0
    )


def net_discount_share() -> Column:
    """Return the discount divided by the final price, with that price clipped to at least 1."""
    return F.col("discount_amount") / clip_lower(F.col("final_price"), 1.0)


def is_late_night(rules: FeatureRules) -> Column:
    """Check whether the transaction occurred between the late-night hour and midnight."""
    return F.hour("transaction_timestamp") >= rules.late_night_hour


def is_high_value(rules: FeatureRules) -> Column:
    """Check whether the unit price exceeds the high-value threshold for theft risk."""
    return F.col("item_price") > rules.high_value_price


def is_cash(rules: FeatureRules) -> Column:
    """Check whether the payment type exactly matches the cash label."""
    return F.col("payment_type") == rules.cash_label


def is_high_value_refund(rules: FeatureRules) -> Column:
    """Check for a possible high-value refund: any refund flag other than 0, including null."""
    return is_high_value(rules) & ~F.col("refund_flag").eqNullSafe(0)


def is_high_discount_cash(rules: FeatureRules) -> Column:
    """Check whether the line is a cash sale with a high discount relative to the gross price."""
    return is_cash(rules) & (gross_discount_share() > rules.high_discount_share)


def is_net_high_discount_cash(rules: FeatureRules) -> Column:
    """Apply the stricter high-discount rule, which uses the net price and its own cash label."""
    paid_in_cash = F.col("payment_type") == rules.net_rule_cash_label
    return paid_in_cash & (net_discount_share() > rules.high_discount_share)


def is_refund_no_receipt() -> Column:
    """Check whether the line is a refund without a receipt."""
    return is_exception("refund") & (F.col("receipt_provided") == 0)


def pattern_conditions(rules: FeatureRules) -> dict[str, Column]:
    """Return the condition for each suspicious pattern, keyed by name."""
    return {
        "high_discount_cash": is_high_discount_cash(rules),
        "refund_no_receipt": is_refund_no_receipt(),
    }


def pattern_names(rules: FeatureRules) -> Column:
    """Return an array with one element per pattern: its name if the line matches, else null."""
    return F.array(
        *(F.when(cond, name) for name, cond in pattern_conditions(rules).items())
    )


def is_suspicious(rules: FeatureRules) -> Column:
    """Check whether the line matches any suspicious pattern."""
    return is_high_discount_cash(rules) | is_refund_no_receipt()
