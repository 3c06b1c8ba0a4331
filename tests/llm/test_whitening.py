"""Test whitening and its eigensolver against NumPy's dense solver."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillwatch.llm import whitening
from tillwatch.llm.eigen import Tridiagonal, leading_eigenpairs
from tillwatch.llm.whitening import fit_whitening, identity_error, whiten

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_matrix_with_eigenvalues(eigenvalues, seed=0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "distinct": make_matrix_with_eigenvalues(np.arange(-20.0, 44.0)),
    "repeated": make_matrix_with_eigenvalues(np.repeat([5.0, 2.0, 1.0], 20)),
    "all equal": make_matrix_with_eigenvalues(np.ones(48)),
    "a hair apart": make_matrix_with_eigenvalues(1 + 1e-15 * np.arange(40)),
    "close": make_matrix_with_eigenvalues(1 + 1e-9 * np.arange(40)),
    "graded": make_matrix_with_eigenvalues(0.3 ** np.arange(40)),
    "rank three": make_matrix_with_eigenvalues(np.pad([3.0, 2.0, 1.0], (0, 30))),
    "diagonal": np.diag([1.0, 7.0, 7.0, 0.0, 3.0]),
    "in blocks": np.kron(np.eye(4), make_matrix_with_eigenvalues(np.arange(5.0))),
    "nearly paired": np.diag(np.abs(np.arange(-10.0, 11.0)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "tiny": 1e-200 * make_matrix_with_eigenvalues(np.arange(6.0)),
    "huge": 1e200 * make_matrix_with_eigenvalues(np.arange(6.0)),
    "one by one": np.array([[4.0]]),
    "two by two": np.array([[0.0, 1.0], [1.0, 0.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("count", [1, 32, 100])
@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * np.abs(expected).max()
    np.testing.assert_allclose(eigenvalues, expected[:count], rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_thresholds():
    tridiagonal = Tridiagonal.of(
        make_matrix_with_eigenvalues(np.array([1.0, 2.0, 2.0, 5.0]))
    )
    assert list(tridiagonal.count_below(np.array([0.0, 1.5, 2.5, 9.0]))) == [0, 1, 3, 4]


def expected_whitening(
    vectors: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    variances = eigenvalues[::-1][:num_components]
    eigenvectors = eigenvectors[:, ::-1][:, :num_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(0), np.arange(num_components)]
    )
    return centred @ eigenvectors / np.sqrt(variances), variances / eigenvalues.sum()


@pytest.mark.parametrize("offset", [0, 10**9])
def test_whitening_matches_dense_solution_regardless_of_offset(spark, offset):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 8)
    vectors[:100] = vectors[0]
    df = create_df_with_conflicting_columns(
        spark, enumerate((vectors + offset).tolist()), EMBEDDINGS_SCHEMA, ["whitened"]
    )
    model = fit_whitening(df.repartition(7), 5)
    result_df = whiten(df, model)
    expected, explained_ratios = expected_whitening(vectors, 5)
    rows = sorted(result_df.collect())
    np.testing.assert_allclose([row.whitened for row in rows], expected, atol=1e-7)
    np.testing.assert_allclose(model.explained, explained_ratios, rtol=1e-12)
    assert model.count == 300 and identity_error(result_df) < 1e-12
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_physical_plan(result_df)


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_vectors = [
        [1.0, 2.0, 0.5],
        [4.0],
        [],
        [0.0, -3.0, 2.0],
        [2.0, 2.0],
        [2.0, 2.0],
    ]
    invalid_vectors = [
        None,
        [1.0, None, 2.0],
        [float("nan")] * 9,
        [1.0, float("-inf"), 0.0],
    ]
    df = create_df_with_conflicting_columns(
        spark, enumerate(valid_vectors + invalid_vectors), EMBEDDINGS_SCHEMA
    )
    model = fit_whitening(df, 2)
    actual = [row.whitened for row in sorted(whiten(df, model).collect())]
    padded = np.array([vector + [0.0] * (3 - len(vector)) for vector in valid_vectors])
    np.testing.assert_allclose(actual[:6], expected_whitening(padded, 2)[0], atol=1e-12)
    assert actual[6:] == [None] * 4
    extra_dimension_df = create_df_with_conflicting_columns(
        spark, [(None, [*valid_vectors[0], 99.0])], EMBEDDINGS_SCHEMA
    )
    assert whiten(extra_dimension_df, model).first().whitened == pytest.approx(
        actual[0]
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[step * 0.1, step * 0.3, 5.0] for step in range(9)], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = create_df_with_conflicting_columns(
        spark, enumerate(vectors), EMBEDDINGS_SCHEMA
    )
    model = fit_whitening(df, 32)
    result_df = whiten(df, model)
    assert len(model.explained) == components and identity_error(result_df) < 1e-12
    assert [len(row.whitened or ()) for row in result_df.collect()] == [
        components
    ] * len(vectors)


def test_identity_error_detects_drift(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 4))
    baseline_df = create_df_with_conflicting_columns(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    drifted_df = create_df_with_conflicting_columns(
        spark, enumerate((2 * vectors).tolist()), EMBEDDINGS_SCHEMA
    )
    assert identity_error(
        whiten(drifted_df, fit_whitening(baseline_df, 4))
    ) == pytest.approx(3)


def test_rejects_covariance_too_large_to_collect(spark):
    df = create_df_with_conflicting_columns(
        spark, [(1, [1.0] * (whitening.MAX_DIMENSIONS + 1))], EMBEDDINGS_SCHEMA
    )
    with pytest.raises(PythonException, match="4097 dimensions"):
        fit_whitening(df, 2)


def test_fit_from_merged_batch_moments_matches_full_fit(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (90, 6)) * np.arange(1.0, 7.0) + 10**6
    vectors[60:, :2] += 300
    vectors[:, 5] = np.pad(vectors[60:, 5] - 10**6, (60, 0))
    batches = [[], vectors[:60, :5].tolist(), [None], vectors[60:].tolist()]
    batch_moments = [
        whitening.compute_moments(
            create_df_with_conflicting_columns(
                spark, enumerate(batch), EMBEDDINGS_SCHEMA
            )
        )
        for batch in batches
    ]
    model = whitening.Whitening.of(
        reduce(whitening.Moments.merged_with, batch_moments), 4
    )
    expected, explained_ratios = expected_whitening(vectors, 4)
    actual = (vectors - model.mean) @ model.components / np.sqrt(model.variances)
    assert model.count == 90
    np.testing.assert_allclose(model.explained, explained_ratios, rtol=1e-9)
    np.testing.assert_allclose(actual, expected, atol=1e-8)


@pytest.mark.parametrize(("width", "rank"), [(5, 3), (5, 0), (0, 0)])
def test_saved_model_round_trips_exactly(spark, tmp_path, width, rank):
    rng = np.random.default_rng(3)
    factor = rng.normal(size=(width, rank))
    model = whitening.Whitening.of(
        whitening.Moments(9, rng.normal(size=width), factor @ factor.T), 4
    )
    whitening.save_whitening(spark, model, f"{tmp_path}/fit")
    loaded = whitening.load_whitening(spark, f"{tmp_path}/fit")
    assert loaded.components.shape == (width, rank)
    np.testing.assert_equal(vars(loaded), vars(model))
