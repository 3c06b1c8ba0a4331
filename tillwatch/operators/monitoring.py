"""Investigation reports and score drift monitoring for scored employee-months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.joins import KeyBloomFilter, join_summary
from tillwatch.distributed.ordering import top_n_per_group
from tillwatch.functions import signals
from tillwatch.functions.calendar import month_number
from tillwatch.functions.numeric import share, sum_or_zero
from tillwatch.operators.deliveries import drop_superseded
from tillwatch.operators.features import aggregate_by_month
from tillwatch.operators.scoring import (
    MAX_SCORE,
    UNSCORED,
    baseline_scores,
    terminal_score,
)
from tillwatch.settings import (
    EMPLOYEE_MONTH,
    EXCEPTIONS,
    Bands,
    FeatureRules,
    TerminalWeights,
)
from tillwatch.sources.workspace import materialize

_STORE_MONTH_KEY = ["store_id", "year_month"]


def _band() -> Column:
    return F.coalesce("risk_flag", F.lit(UNSCORED))


def high_risk_employees(scored: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Return employees with at least one month in the High band, and their ``peak_score``."""
    high_risk = scored.filter(F.col("risk_score") >= bands.high)
    return high_risk.groupBy("employee_id").agg(F.max("risk_score").alias("peak_score"))


def case_lines(
    lines: DataFrame, suspects: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Join suspects to their non-superseded suspicious lines, one row per line and pattern."""
    evidence = ["store_id", "pos_terminal_id", "transaction_timestamp", "till_note"]
    columns = ["employee_id", signals.pattern_names(rules).alias("patterns"), *evidence]
    suspects = materialize(suspects)
    suspicious = lines.filter(signals.is_suspicious(rules))
    candidates = KeyBloomFilter(suspects.select("employee_id")).passing(suspicious)
    latest = drop_superseded(
        candidates.select("transaction_id", "received_at", *columns), lines
    )
    return (
        join_summary(latest, suspects, "employee_id", "inner")
        .select(
            "transaction_id",
            F.explode("patterns").alias("pattern"),
            *suspects.columns,
            *evidence,
        )
        .filter(F.isnotnull("pattern"))
    )


def store_watchlist(
    scored: DataFrame, employees: DataFrame, top: int = 5, bands: Bands = Bands()
) -> DataFrame:
    """Return each store's ``top`` employees by months at Moderate or above, then by peak score."""
    summary = (
        scored.filter(F.isnotnull("store_id"))
        .groupBy("store_id", "employee_id")
        .agg(
            F.count_if(F.col("risk_score") >= bands.moderate).alias("flagged_months"),
            F.max("risk_score").alias("peak_score"),
            F.max(F.struct("risk_score", "year_month"))["year_month"].alias(
                "peak_month"
            ),
        )
    )
    order_by = [F.desc("flagged_months"), F.desc("peak_score"), "employee_id"]
    return (
        top_n_per_group(summary, ["store_id"], order_by, top, "watch_rank")
        .join(employees.select("employee_id", "employee_name"), "employee_id", "left")
        .select(
            "store_id",
            "watch_rank",
            "employee_id",
            "employee_name",
            *summary.columns[2:],
        )
    )


def store_risk_summary(
    scored: DataFrame, feed: DataFrame, bands: Bands = Bands()
) -> DataFrame:
    """Summarize employee and terminal risk for every store-month present in either input."""
    score = F.col("risk_score")
    employee_risk = (
        scored.dropna(subset=_STORE_MONTH_KEY)
        .groupBy(*_STORE_MONTH_KEY)
        .agg(
            F.count("*").alias("employee_count"),
            F.count_if((score >= bands.moderate) & (score < bands.high)).alias(
                "moderate_count"
            ),
            F.count_if(score >= bands.high).alias("high_count"),
            F.avg(score).alias("mean_employee_score"),
        )
    )
    terminal_risk = (
        feed.dropna(subset=_STORE_MONTH_KEY)
        .groupBy(*_STORE_MONTH_KEY)
        .agg(
            F.count_distinct("pos_terminal_id").alias("terminal_count"),
            F.max(terminal_score(feed.columns)).alias("max_terminal_score"),
        )
    )
    count_cols = ["employee_count", "moderate_count", "high_count", "terminal_count"]
    return employee_risk.join(terminal_risk, _STORE_MONTH_KEY, "full").fillna(
        0, subset=count_cols
    )


def terminal_staff_risk(lines: DataFrame, suspects: DataFrame) -> DataFrame:
    """Score terminal-months from 0 to 100 by exception rates and share of suspect employees."""
    usage_counts = aggregate_by_month(
        lines.dropna(subset=["pos_terminal_id", "transaction_timestamp"]),
        ["pos_terminal_id", "employee_id"],
        F.count("*").alias("lines"),
        *signals.exception_counts(),
    )
    suspect_flags = suspects.select("employee_id", F.lit(True).alias("suspect"))
    output_cols = [
        "pos_terminal_id",
        "year_month",
        "employee_count",
        "high_risk_employee_ratio",
    ]
    features = (
        join_summary(usage_counts, suspect_flags, "employee_id")
        .groupBy("pos_terminal_id", "year_month")
        .agg(
            F.count("employee_id").alias("employee_count"),
            share(F.count("suspect"), F.count("employee_id")).alias(
                "high_risk_employee_ratio"
            ),
            *(
                (F.sum(f"{n}_count") / F.sum("lines")).alias(f"{n}_rate")
                for n in EXCEPTIONS
            ),
        )
    )
    score = terminal_score(features.columns, TerminalWeights(scale=1.0))
    return features.select(*output_cols, score.alias("risk_score"))


def band_transitions(scored: DataFrame) -> DataFrame:
    """Compute counts and shares of risk band transitions between consecutive calendar months."""
    by_employee = Window.partitionBy("employee_id").orderBy("month")
    transitions = (
        scored.withColumns({"month": month_number("year_month"), "band": _band()})
        .select(
            F.lag("band").over(by_employee).alias("from_band"),
            F.col("band").alias("to_band"),
            (F.col("month") - F.lag("month").over(by_employee)).alias("gap"),
        )
        .filter(F.col("gap") == 1)
        .groupBy("from_band", "to_band")
        .agg(F.count("*").alias("move_count"))
    )
    from_band_total = F.sum("move_count").over(Window.partitionBy("from_band"))
    return transitions.withColumn("share", F.col("move_count") / from_band_total)


def score_restatement(features: DataFrame, first_new_month: str) -> DataFrame:
    """Return older employee-months whose band changes when peer groups include the new months."""

    def score(df: DataFrame, prefix: str) -> DataFrame:
        return baseline_scores(df).select(
            *EMPLOYEE_MONTH,
            "store_id",
            F.col("risk_score").alias(f"{prefix}_score"),
            _band().alias(f"{prefix}_band"),
        )

    is_older = F.col("year_month") < first_new_month
    before = score(features.filter(is_older), "old")
    after = score(features, "new").filter(is_older)
    return (
        before.join(after.drop("store_id"), list(EMPLOYEE_MONTH))
        .filter(F.col("old_band") != F.col("new_band"))
        .select(
            *EMPLOYEE_MONTH,
            "store_id",
            "old_score",
            "new_score",
            "old_band",
            "new_band",
        )
    )


def score_drift(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each month's scores against all months.

    A pseudocount of 0.5 is added to every bin to keep the logarithm finite for empty bins.
    """
    bin_cols = [f"bin_{index}" for index in range(num_bins)]
    binned = scored.withColumn(
        "bin", F.floor(F.col("risk_score") / (MAX_SCORE / num_bins))
    )
    histograms = materialize(
        binned.groupBy("year_month").agg(
            F.count("*").alias("row_count"),
            F.avg("risk_score").alias("mean_score"),
            *(
                F.count_if(F.col("bin") == index).alias(name)
                for index, name in enumerate(bin_cols)
            ),
        )
    )
    total_rows, *bin_totals = histograms.agg(
        *map(sum_or_zero, ["row_count", *bin_cols])
    ).first()
    psi_terms = []
    for name, count in zip(bin_cols, bin_totals, strict=True):
        actual = (F.col(name) + 0.5) / (F.col("row_count") + num_bins / 2)
        expected = (count + 0.5) / (total_rows + num_bins / 2)
        psi_terms.append((actual - expected) * F.log(actual / expected))
    return histograms.withColumn("stability_index", sum(psi_terms)).drop(*bin_cols)
