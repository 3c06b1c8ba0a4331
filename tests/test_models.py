"""Tests for trained models: optimality, held-out accuracy and label leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import assert_same_rows, frame, read_records, run_sql
from tillwatch import Inputs
from tillwatch.operators import models
from tillwatch.plans.catalogue import load_sql
from tillwatch.plans.models import queries
from tillwatch.sources.schemas import LABELS


def read_confirmed_cases(folder):
    return [case for case in read_records(folder, LABELS) if case["ground_truth"] == 1]


def test_learned_weights_minimise_regularised_loss(spark, folder):
    pdf = (
        run_sql(folder, load_sql("labelled_scores"))
        .to_pandas()
        .dropna(subset=list("rvot"))
    )
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[list("rvot")]])
    result = queries.learned_risk_weights(spark, folder).collect()
    assert [row.term for row in result] == [
        "intercept",
        "refund",
        "void",
        "override",
        "time",
    ]
    assert {row[2:] for row in result} == {(len(pdf), pdf.positive.sum())}
    weights = np.array([row.coefficient for row in result])
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - pdf.positive.to_numpy()
    gradient = design_matrix.T @ residuals / len(pdf) + 0.001 * np.append(
        0, weights[1:]
    )
    assert np.abs(gradient).max() < 1e-10


def test_single_class_labels_yield_no_weights(spark, odd):
    inputs = Inputs.in_folder(spark, odd)
    assert models.fit_score_weights(
        inputs.archive, inputs.labels.where("ground_truth = 0")
    ).isEmpty()


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_out_of_fold_probabilities_have_high_auc_and_are_calibrated(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    pdf = brute.beside(
        brute.read_archive_pdf(folder), queries.fraud_probability_model(spark, folder)
    )
    fraud_ids = {case["employee_id"] for case in read_confirmed_cases(folder)}
    assert list(pdf.label) == [
        int(employee_id in fraud_ids) for employee_id in pdf.employee_id
    ]
    assert list(pdf.fold) == list(pdf.employee_id % 5)
    assert pdf.probability.between(0, 1).all()
    n_positive = pdf.label.sum()
    u_statistic = (
        pdf.probability.rank()[pdf.label == 1].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / n_positive / (len(pdf) - n_positive) >= 0.93
    assert pdf.probability.mean() == pytest.approx(pdf.label.mean(), abs=0.02)


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (models.fraud_probabilities, "probability"),
        (models.fraud_types, "predicted_type"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, odd, model, output):
    inputs = Inputs.in_folder(spark, odd)
    in_fold = F.pmod("employee_id", F.lit(5)) == 0
    modified_type = F.when(in_fold, "invented").otherwise(F.col("fraud_type"))
    extra_labels = frame(
        spark, LABELS, [{"employee_id": e, "ground_truth": 1} for e in (5, 10, 15)]
    )
    before, after = (
        model(inputs.archive, labels).where(in_fold).select("employee_id", output)
        for labels in (
            inputs.labels,
            inputs.labels.withColumn("fraud_type", modified_type).union(extra_labels),
        )
    )
    assert not before.isEmpty()
    assert_same_rows(after, before)


def test_probabilities_are_near_zero_without_positive_labels(spark, odd):
    archive = Inputs.in_folder(spark, odd).archive
    result = models.fraud_probabilities(archive, frame(spark, LABELS, []))
    assert result.toPandas().probability.between(0, 0.01).all()


def test_fraud_type_model_has_high_out_of_fold_accuracy(spark, medium):
    archive_ids = set(brute.read_archive_pdf(medium).employee_id)
    labelled_cases = (
        c
        for c in read_confirmed_cases(medium)
        if c["fraud_type"] and c["employee_id"] in archive_ids
    )
    expected = [
        (
            employee_id,
            employee_id % 5,
            min(case["fraud_type"].strip(" ").lower() for case in cases),
        )
        for employee_id, cases in brute.group_by(
            labelled_cases, lambda case: case["employee_id"]
        ).items()
    ]
    rows = queries.fraud_type_model(spark, medium).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert np.mean([row.predicted_type == row.known_type for row in rows]) >= 0.85


def test_fraud_type_is_predicted_from_other_folds_or_null(spark, odd):
    archive = Inputs.in_folder(spark, odd).archive

    def predict(type_by_employee):
        cases = [
            {"employee_id": e, "ground_truth": 1, "fraud_type": t}
            for e, t in type_by_employee.items()
        ]
        return models.fraud_types(archive, frame(spark, LABELS, cases))

    assert_same_rows(predict({1: " A", 6: "b"}), [(1, 1, "a", None), (6, 1, "b", None)])
    assert_same_rows(predict({1: "a", 63: "b"}), [(1, 1, "a", "b"), (63, 3, "b", "a")])
