"""Loss exposure from refunds, voids and discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.ordering import with_running_totals, top_n_per_group
from tillwatch.distributed.quantiles import few_partials
from tillwatch.functions import signals
from tillwatch.functions.numeric import sum_or_zero
from tillwatch.operators.deliveries import get_latest_lines
from tillwatch.operators.features import aggregate_by_month
from tillwatch.settings import FeatureRules
from tillwatch.sources.workspace import materialize


def loss_exposure(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly sales, discounts, refunds and voids to store, region and chain level."""
    refund_amount = F.col("refund_amount")
    measures = {
        "line_count": F.lit(1),
        "total_final_price": F.col("final_price"),
        "total_discount": F.col("discount_amount"),
        "refunded_amount": F.when(signals.is_exception("refund"), refund_amount),
        "no_receipt_amount": F.when(signals.is_refund_no_receipt(), refund_amount),
        "voided_amount": F.when(signals.is_exception("void"), F.col("final_price")),
    }
    store_totals = aggregate_by_month(
        lines,
        ["store_id"],
        *(sum_or_zero(value).alias(name) for name, value in measures.items()),
    )
    keys = ["year_month", "store_region", "store_id"]
    rollup_level = (
        F.when(F.grouping("store_region") == 1, "chain")
        .when(F.grouping("store_id") == 1, "region")
        .otherwise("store")
    )
    return (
        store_totals.join(stores.select("store_id", "store_region"), "store_id", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rollup_level", *keys, *measures)
    )


def item_losses(
    lines: DataFrame, items: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Rank items by refunded amount and compute their cumulative share of all refunds.

    Only the latest delivery of each line is counted, and lines with no matching item form one
    group. Deduplication and the item join share a single shuffle by sale line. Running totals use
    integer cents, so the shares do not depend on summation order.
    """
    is_refund = signals.is_exception("refund")
    count_conditions = {
        "line_count": F.lit(True),
        "high_value_count": signals.is_high_value(rules),
        "refund_count": is_refund,
        "no_receipt_count": signals.is_refund_no_receipt(),
    }
    totals = materialize(
        get_latest_lines(lines)
        .join(items.select("transaction_id", "item_code"), "transaction_id", "left")
        .groupBy("item_code")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count_distinct(F.when(is_refund, F.col("employee_id"))).alias(
                "refunding_employees"
            ),
            F.round(sum_or_zero(F.when(is_refund, F.col("refund_amount"))), 2).alias(
                "amount"
            ),
        )
    )
    cents = F.round(F.col("amount") * 100).cast("long")
    totals_with_cents = totals.withColumns({"cents": cents, "items": F.lit(1)})
    order_by = [F.desc("cents"), F.asc_nulls_last("item_code")]
    return with_running_totals(
        totals_with_cents, [], order_by, ["cents", "items"]
    ).select(
        *totals.columns[:-1],
        F.col("amount").alias("refunded_amount"),
        F.col("running_items").alias("loss_rank"),
        F.try_divide("running_cents", "total_cents").alias("cumulative_share"),
    )


def refund_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate refund amount percentiles per store, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "refund_amount", [p / 100 for p in percentiles], accuracy
    )
    return (
        lines.filter(signals.is_exception("refund") & F.isnotnull("refund_amount"))
        .transform(few_partials)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("refund_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def sample_refunds(lines: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Sample up to ``size`` distinct refunds per store and add their sampling weights.

    Selecting the smallest hashes gives each refund in a store the same inclusion probability,
    regardless of duplicate deliveries, and makes the sample independent of row order.
    """
    keys = ["store_id", "transaction_id"]
    candidates = (
        lines.filter(signals.is_exception("refund")).select(*keys).dropna().distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *keys)
    sampled = top_n_per_group(
        candidates, ["store_id"], [sample_hash, "transaction_id"], size
    )
    count = F.count("*")
    weights = candidates.groupBy("store_id").agg(
        count.alias("candidate_count"),
        (count / F.least(count, F.lit(size))).alias("sample_weight"),
    )
    return sampled.join(weights, "store_id")
