"""Classification metrics for how well risk scores identify confirmed offenders.

Inputs are scored rows with a 0/1 ``label`` (see :mod:`tillwatch.operators.labels`). A row is
flagged when its score is at least the threshold. Metrics count rows (employee-months)
and are in-sample unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.ordering import with_running_totals
from tillwatch.functions.numeric import floor_div, or_zero, share
from tillwatch.functions.reshape import aggregate_into_rows, labelled_struct_array
from tillwatch.operators.labels import (
    FOLDS,
    get_confirmed_fraud_types,
    assign_fold,
    with_label,
)
from tillwatch.operators.scoring import HIGH, MONITOR, SCORE_DECIMALS
from tillwatch.settings import Targets

CONFUSION = ("tp", "fp", "fn", "tn")
DETECTION_RATES = ("precision", "recall", "fpr")


def detection_rates() -> dict[str, Column]:
    """Return precision, recall and false-positive rate from confusion counts; 0 when undefined."""
    tp, fp, fn, tn = map(F.col, CONFUSION)
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "fpr": share(fp, fp + tn),
    }


def _confusion_counts(
    tp: Column, fp: Column, positives: Column, negatives: Column
) -> dict[str, Column]:
    return {"tp": tp, "fp": fp, "fn": positives - tp, "tn": negatives - fp}


def evaluate_rules(labelled: DataFrame, name_column: str, rules: Mapping) -> DataFrame:
    """Compute confusion counts and rates for each named condition in a single aggregation."""
    is_positive = F.col("label") == 1
    counts = {
        name: {"flagged": F.count_if(rule), "tp": F.count_if(rule & is_positive)}
        for name, rule in rules.items()
    }
    totals = labelled.agg(
        labelled_struct_array(name_column, counts).alias("rules"),
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    tp = F.col("tp")
    fp = F.col("flagged") - F.col("tp")
    return (
        totals.select("positives", "negatives", F.inline("rules"))
        .withColumns(_confusion_counts(tp, fp, F.col("positives"), F.col("negatives")))
        .select(name_column, *CONFUSION)
        .withColumns(detection_rates())
    )


def threshold_metrics(labelled: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts and rates for a small set of thresholds."""
    score = F.col("risk_score")
    return evaluate_rules(
        labelled, "threshold", {value: score >= value for value in thresholds}
    )


def _class_counts(labelled: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count positives and negatives per distinct score, collapsing ties before any sort."""
    return labelled.groupBy(*keys, F.col("risk_score").alias("threshold")).agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )


def _cumulative_confusion_counts(positives: str, negatives: str) -> dict[str, Column]:
    running_totals = (F.col(f"running_{positives}"), F.col(f"running_{negatives}"))
    return _confusion_counts(
        *running_totals, F.col(f"total_{positives}"), F.col(f"total_{negatives}")
    )


def threshold_curve(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and rates per key, using each distinct score as a threshold.

    ``score_rank`` is 1 for the highest score; ``positives`` and ``negatives`` are non-cumulative.
    """
    counts = _class_counts(labelled, keys).withColumn("scores", F.lit(1))
    count_columns = ["positives", "negatives", "scores"]
    confusion = _cumulative_confusion_counts("positives", "negatives")
    curve = with_running_totals(
        counts, keys, [F.desc("threshold")], count_columns
    ).select(
        *keys,
        F.col("running_scores").alias("score_rank"),
        "threshold",
        "positives",
        "negatives",
        *(value.alias(name) for name, value in confusion.items()),
    )
    return curve.withColumns(detection_rates())


def meets_targets(recall: Column | float, fpr: Column | float) -> Column:
    """Return a predicate for curve rows meeting the minimum recall and maximum false-positive rate."""
    return (F.col("recall") >= recall) & (F.col("fpr") <= fpr)


def find_lowest_threshold(
    curve: DataFrame,
    condition: Column,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = (*CONFUSION, *DETECTION_RATES),
) -> DataFrame:
    """Return the lowest matching threshold, its metrics and a ``found`` flag, per key or overall."""
    best = F.min(F.when(condition, F.struct("threshold", *metrics))).alias("best")
    # Keep each curve's first row so keys with no matching threshold still appear in the result.
    lowest = (
        curve.filter(condition | (F.col("score_rank") == 1)).groupBy(*keys).agg(best)
    )
    return lowest.select(*keys, F.isnotnull("best").alias("found"), "best.*")


def find_best_threshold(labelled: DataFrame, targets: Targets = Targets()) -> DataFrame:
    """Return one row with the lowest observed score that meets both targets, if any."""
    return find_lowest_threshold(
        threshold_curve(labelled), meets_targets(targets.recall, targets.fpr)
    )


def with_calibrated_flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``threshold`` and, unless it is None, overwrite ``risk_flag`` with High or Monitor."""
    scored = scored.withColumn("threshold", F.lit(threshold).cast("double"))
    if threshold is None:
        return scored
    band = F.when(F.col("risk_score") >= threshold, HIGH).otherwise(MONITOR)
    return scored.withColumn("risk_flag", band)


def misclassified(labelled: DataFrame, threshold: float) -> DataFrame:
    """Return the rows misclassified at the threshold, with their ``error_kind``."""
    is_flagged = F.col("risk_score") >= threshold
    is_positive = F.col("label") == 1
    error_kind = F.when(is_positive, "false_negative").otherwise("false_positive")
    return labelled.filter(is_flagged != is_positive).withColumn(
        "error_kind", error_kind
    )


def with_outcome(scored: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Add ``positive``, the ``outcome`` at the threshold, and the employee's ``fraud_types``."""
    fraud_types = F.array_join(F.sort_array(F.collect_list("fraud_type")), ",").alias(
        "fraud_types"
    )
    is_flagged = F.col("risk_score") >= threshold
    is_positive = F.col("label") == 1
    outcome = F.concat(
        F.when(is_flagged == is_positive, "true_").otherwise("false_"),
        F.when(is_flagged, "positive").otherwise("negative"),
    )
    return (
        with_label(scored, labels)
        .withColumns({"positive": is_positive, "outcome": outcome})
        .join(
            get_confirmed_fraud_types(labels).groupBy("employee_id").agg(fraud_types),
            "employee_id",
            "left",
        )
        .fillna({"fraud_types": ""})
        .drop("label")
    )


def count_errors(errors: DataFrame, kind_column: str = "error_kind") -> dict[str, int]:
    """Count misclassified rows by error kind."""
    counts = errors.groupBy(kind_column).count().collect()
    return {"false_negative": 0, "false_positive": 0} | dict(map(tuple, counts))


def missed_fraud_types(
    scored: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Count false negatives (offender rows below the threshold) per confirmed fraud type."""
    per_employee = scored.groupBy("employee_id").agg(
        F.count_if(F.col("risk_score") < threshold).alias("missed"),
        F.count("*").alias("rows"),
    )
    return (
        per_employee.join(get_confirmed_fraud_types(labels), "employee_id")
        .groupBy("fraud_type")
        .agg(
            F.sum("missed").alias("missed_rows"),
            F.count_if(F.col("missed") > 0).alias("missed_employees"),
            F.sum("rows").alias("positive_rows"),
        )
    )


def ranking_quality(labelled: DataFrame, signals: Mapping[str, str]) -> DataFrame:
    """Compute ROC AUC and average precision for each signal column, treating nulls as 0.

    Both are derived from the threshold curve, which avoids pairwise row comparisons.
    """
    signal_scores = {
        name: {"risk_score": or_zero(F.round(column, SCORE_DECIMALS))}
        for name, column in signals.items()
    }
    unpivoted = labelled.select(
        "label", F.inline(labelled_struct_array("signal", signal_scores))
    )
    curve = threshold_curve(unpivoted, ["signal"]).filter("tp + fn > 0 AND fp + tn > 0")
    weight = F.expr("positives / (tp + fn)")
    concordance = F.expr("(tn + negatives / 2) / (fp + tn)")
    metrics = {}
    for name in signals:
        signal_weight = F.when(F.col("signal") == name, weight)
        metrics[name] = {
            "roc_auc": F.sum(signal_weight * concordance),
            "average_precision": F.sum(signal_weight * F.col("precision")),
        }
    return aggregate_into_rows(curve, "signal", metrics)


def cross_validate_threshold(
    labelled: DataFrame, targets: Targets = Targets(), num_folds: int = FOLDS
) -> DataFrame:
    """For each employee fold, tune the threshold on the others and return held-out confusion counts.

    Each fold's curve contains both training and held-out counts, so the input is scanned
    only once.
    """
    is_held_out = F.col("fold") == F.col("home_fold")
    aggregates = {
        f"{split}_{name}": F.sum(F.when(in_split, F.col(name)).otherwise(0))
        for split, in_split in (("train", ~is_held_out), ("test", is_held_out))
        for name in ("positives", "negatives")
    }
    counts = (
        _class_counts(labelled, [assign_fold(labelled, num_folds).alias("home_fold")])
        .withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
        .groupBy("fold", "threshold")
        .agg(
            F.lit(1).alias("scores"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )
    curve = (
        with_running_totals(
            counts, ["fold"], [F.desc("threshold")], ["scores", *aggregates]
        )
        .withColumnRenamed("running_scores", "score_rank")
        .filter("total_test_positives + total_test_negatives > 0")
        .withColumns(_cumulative_confusion_counts("train_positives", "train_negatives"))
        .withColumns(detection_rates())
        .withColumns(_cumulative_confusion_counts("test_positives", "test_negatives"))
    )
    is_candidate = F.expr(
        "train_positives + train_negatives > 0 AND total_train_positives > 0"
    )
    condition = is_candidate & meets_targets(targets.recall, targets.fpr)
    return find_lowest_threshold(curve, condition, ["fold"], CONFUSION).drop("found")


def review_capacity_gains(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute cumulative gains: offenders found in the top 1% to 100% of employees by mean score."""
    # Aggregate scores as scaled integers so equal means compare equal regardless of row order.
    scaled_score = F.round(F.col("risk_score") * 10**SCORE_DECIMALS).cast("long")
    mean_scores = scored.groupBy("employee_id").agg(
        F.avg(scaled_score).alias("mean_score")
    )
    labelled = with_label(mean_scores, labels).withColumn("people", F.lit(1))
    ranked = with_running_totals(
        labelled, [], [F.desc("mean_score"), "employee_id"], ["people", "label"]
    )

    # Range of review percentages whose cutoff is this employee; empty for most employees.
    rank = F.col("running_people")
    employee_count = F.col("total_people")
    min_pct = floor_div((rank - 1) * 100, employee_count) + 1
    max_pct = floor_div(rank * 100, employee_count)
    gains = ranked.filter(min_pct <= max_pct).select(
        F.explode(F.sequence(min_pct.cast("int"), max_pct.cast("int"))).alias(
            "review_percent"
        ),
        rank.alias("reviewed"),
        F.col("running_label").alias("offenders_found"),
        share("running_label", rank).alias("precision"),
        share("running_label", "total_label").alias("recall"),
    )
    percents = scored.sparkSession.range(1, 101, numPartitions=1)
    percents = percents.select(F.col("id").cast("int").alias("review_percent"))
    return percents.join(gains, "review_percent", "left").fillna(0)
