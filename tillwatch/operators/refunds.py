"""Reconcile refunds against their original sales, using only the latest version of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter, join_summary
from tillwatch.functions.numeric import sum_or_zero
from tillwatch.functions.signals import is_exception, is_sale
from tillwatch.operators.deliveries import (
    get_latest_lines,
    deduplicate_lines,
    drop_superseded,
)
from tillwatch.sources.workspace import materialize

_ID = "transaction_id"
_ORIGINAL = "original_transaction_id"
_AT = "transaction_timestamp"


def unmatched_refunds(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return refunds with no earlier sale of the same item, each with a ``reason``.

    A refund that references an original transaction can only match that line, in any store. Other
    refunds can match any sale in the same store, so only the item's first sale there is checked.
    """
    context_cols = ["employee_id", "store_id", "pos_terminal_id", _AT]
    refund_cols = ["refund_amount", "receipt_provided"]
    refunds = _current_refunds(lines, items, [*context_cols, *refund_cols])

    originals = _join_items(
        materialize(_find_original_lines(refunds, lines, _AT)), items
    ).select(
        F.col(_ID).alias(_ORIGINAL),
        F.when(is_sale(), F.col(_AT)).alias("sold_at"),
        F.col("item_code").alias("sold_item"),
        F.lit(True).alias("is_known"),
    )
    join_keys = ["store_id", "item_code"]
    unlinked_refunds = refunds.filter(F.isnull(_ORIGINAL))
    candidate_items = KeyBloomFilter(unlinked_refunds.select("item_code")).passing(
        items.select(_ID, "item_code")
    )
    sales = deduplicate_lines(lines).filter(is_sale()).join(candidate_items, _ID)
    first_sales = (
        KeyBloomFilter(unlinked_refunds.select(*join_keys))
        .passing(sales)
        .groupBy(*join_keys)
        .agg(F.min(_AT).alias("sold_at"), F.col("item_code").alias("sold_item"))
    )
    linked_with_sales = join_summary(
        refunds.filter(F.isnotnull(_ORIGINAL)), originals, _ORIGINAL
    )
    unlinked_with_sales = join_summary(unlinked_refunds, first_sales, join_keys)

    is_matched = (F.col("sold_item") == F.col("item_code")) & (
        F.col("sold_at") < F.col(_AT)
    )
    is_untraceable = F.isnull("store_id") & F.isnull(_ORIGINAL)
    reason = (
        F.when(F.isnull("item_code") | F.isnull(_AT) | is_untraceable, "incomplete")
        .when(F.isnull(_ORIGINAL), "no_sale")
        .when(F.isnull("is_known"), "unknown_original")
        .otherwise("wrong_original")
    )
    return (
        linked_with_sales.unionByName(unlinked_with_sales, allowMissingColumns=True)
        .filter(~is_matched.eqNullSafe(True))
        .select(
            _ID,
            *context_cols,
            "item_code",
            _ORIGINAL,
            *refund_cols,
            reason.alias("reason"),
        )
    )


def over_refunded_sales(
    lines: DataFrame, items: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return sales refunded for more than was paid, each with its top employee by refund count."""
    refunds = _current_refunds(lines, items, ["employee_id", "refund_amount"])
    employee = F.col("employee_id")
    top_employee = F.min(
        F.when(employee.isNotNull(), F.struct(-F.col("refunds"), employee))
    )
    refund_totals = (
        refunds.dropna(subset=_ORIGINAL)
        .groupBy(F.col(_ORIGINAL).alias(_ID), employee)
        .agg(F.count("*").alias("refunds"), F.sum("refund_amount").alias("amount"))
        .groupBy(_ID)
        .agg(
            F.sum("refunds").alias("refund_count"),
            F.count(employee).alias("refunding_employees"),
            top_employee["employee_id"].alias("top_employee_id"),
            sum_or_zero("amount").alias("refunded_amount"),
        )
    )
    return (
        _find_original_lines(refunds, lines, "store_id", "final_price")
        .filter(is_sale())
        .select(_ID, "store_id", "final_price")
        .join(refund_totals, _ID)
        .withColumn("excess_amount", F.col("refunded_amount") - F.col("final_price"))
        .filter(F.col("excess_amount") > tolerance)
    )


def _current_refunds(
    lines: DataFrame, items: DataFrame, columns: list[str]
) -> DataFrame:
    candidates = lines.filter(is_exception("refund")).select(
        _ID, "received_at", *columns
    )
    return materialize(
        _join_items(materialize(drop_superseded(candidates, lines)), items)
    )


def _join_items(line_subset: DataFrame, items: DataFrame) -> DataFrame:
    candidate_items = KeyBloomFilter.sized_for(line_subset.select(_ID)).passing(items)
    return line_subset.join(
        candidate_items.select(_ID, "item_code", _ORIGINAL), _ID, "left"
    )


def _find_original_lines(
    refunds: DataFrame, lines: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest lines referenced by the refunds, plus any Bloom filter false positives."""
    candidates = KeyBloomFilter.sized_for(
        refunds.select(F.col(_ORIGINAL).alias(_ID)).dropna()
    ).passing(lines)
    return get_latest_lines(candidates).select(
        _ID, "refund_flag", "void_flag", *columns
    )
