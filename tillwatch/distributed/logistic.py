"""L2-regularised logistic regression on a few predictors, fitted with Newton's method.

The gradient and Hessian are sums, so one aggregation yields a step for every model at once, and
about eight scans reach full precision. First-order solvers need dozens of scans for each model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.reshape import with_parameters

_MAX_ITERATIONS = 100

# Tolerance for floating-point error in the mean loss, which varies with summation order.
_LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    """Training counts and fitted coefficients: the intercept, then one per predictor.

    ``coefficients`` is None unless the training data contains both classes.
    """

    rows: int
    positives: int
    coefficients: np.ndarray | None


def with_probability(
    df: DataFrame,
    model_column: str,
    predictors: Sequence[str],
    coefficients: Iterable[np.ndarray],
) -> DataFrame:
    """Add ``log_odds`` and ``probability`` using the coefficients indexed by ``model_column``."""
    terms = {f"_weight{index}": term for index, term in enumerate(["1D", *predictors])}
    log_odds_sql = " + ".join(f"{weight} * {term}" for weight, term in terms.items())
    return (
        with_parameters(df, model_column, list(terms), coefficients)
        .selectExpr(*df.columns, f"{log_odds_sql} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS probability")
    )


def fit_logistic(
    train_df: DataFrame,
    predictors: Sequence[str],
    l2_penalty: float,
    num_models: int = 1,
    tolerance: float = 1e-6,
) -> list[LogisticFit]:
    """Fit each model by minimising mean log loss plus ``l2_penalty`` times the squared L2 norm.

    The intercept is not penalised. ``train_df`` holds the predictors, a 0/1 ``label`` and a
    ``model`` index, and is scanned repeatedly. Each model converges independently once its step
    is below ``tolerance``, so its result never depends on the other models' rows.
    """
    count_rows = train_df.groupBy("model").agg(F.count("*"), F.sum("label")).collect()
    counts = dict.fromkeys(range(num_models), (0, 0)) | {
        m: (n, p) for m, n, p in count_rows
    }
    trainable = [model for model, (n, p) in counts.items() if 0 < p < n]

    ridge = np.array([0.0] + [2 * l2_penalty] * len(predictors))
    coefs = np.zeros((num_models, len(ridge)))
    for model in trainable:
        row_count, positives = counts[model]
        coefs[model, 0] = np.log(positives / (row_count - positives))
    best_coefs = coefs.copy()
    best_loss = np.full(num_models, np.inf)

    active = list(trainable)
    for _ in range(_MAX_ITERATIONS):
        if not active:
            break
        for model, loss, gradient, hessian in _compute_loss_and_derivatives(
            train_df, predictors, coefs, active
        ):
            current = coefs[model].copy()
            loss += ridge @ current**2 / 2
            if loss > best_loss[model] + _LOSS_TOLERANCE:
                # The last step increased the loss, so backtrack by halving it.
                coefs[model] = (best_coefs[model] + current) / 2
                continue
            step = np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * current)
            best_coefs[model], best_loss[model], coefs[model] = (
                current,
                loss,
                current - step,
            )
            if np.abs(step).max() < tolerance:
                active.remove(model)
    if active:
        raise RuntimeError(
            f"logistic regression did not settle in {_MAX_ITERATIONS} iterations"
        )
    return [
        LogisticFit(*counts[m], coefs[m] if m in trainable else None)
        for m in range(num_models)
    ]


def _compute_loss_and_derivatives(
    train_df: DataFrame,
    predictors: Sequence[str],
    coefficients: np.ndarray,
    models: list[int],
) -> list[tuple[int, float, np.ndarray, np.ndarray]]:
    """Return the index, mean log loss, gradient and Hessian of each model."""
    terms = ["1D", *predictors]
    upper = np.triu_indices(len(terms))
    pairs = (f"{terms[i]} * {terms[j]}" for i, j in zip(*upper, strict=True))
    sum_terms = [
        "greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - label * log_odds",
        *(f"residual * {term}" for term in terms),
        *(f"variance * {pair}" for pair in pairs),
    ]
    active_df = train_df.filter(F.array_contains(F.lit(models), F.col("model")))
    totals = (
        with_probability(active_df, "model", predictors, coefficients)
        .selectExpr(
            "*",
            "probability - label AS residual",
            "probability * (1 - probability) AS variance",
        )
        .groupBy("model")
        .agg(
            F.count("*"),
            F.expr(f"array({', '.join(f'sum({term})' for term in sum_terms)})"),
        )
        .collect()
    )
    results = []
    for model, row_count, sums in totals:
        means = np.array(sums) / row_count
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper] = hessian.T[upper] = means[1 + len(terms) :]
        results.append((model, means[0], means[1 : 1 + len(terms)], hessian))
    return results
