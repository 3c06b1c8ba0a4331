"""Partial eigendecomposition: compute only the leading eigenpairs of a symmetric matrix.

The matrix is tridiagonalized by Householder reflections. Bisection on Sturm counts then finds the
requested eigenvalues, and inverse iteration finds their eigenvectors (Golub and Van Loan, "Matrix
Computations", chapter 8). After the reduction, the cost grows with the number of pairs requested.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps

# Inverse iteration alone does not yield orthogonal vectors if their eigenvalues are closer than
# this fraction of the matrix norm. Such eigenvalues form a cluster.
_CLUSTER_GAP = 1e-3

_BISECTIONS = 80
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, with unit eigenvectors as columns.

    The largest-magnitude entry of each vector is positive. Repeated eigenvalues get an orthonormal
    basis of their eigenspace.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0.0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal = Tridiagonal.of(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.in_original_basis(tridiagonal.eigenvectors(eigenvalues))
    signs = np.sign(vectors[np.abs(vectors).round(9).argmax(axis=0), np.arange(count)])
    return eigenvalues * scale, vectors * signs


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix and the Householder reflections that produced it.

    ``beside`` holds the off-diagonal, and ``mirrors`` holds the unit Householder vectors as rows.
    """

    diagonal: np.ndarray
    beside: np.ndarray
    mirrors: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Tridiagonal:
        """Reduce a symmetric matrix: each reflection zeroes one column below the subdiagonal."""
        work = np.array(matrix, dtype=float)
        size = len(matrix)
        reflectors = np.zeros((max(size - 2, 0), size))
        for step, row in enumerate(reflectors):
            column = work[step + 1 :, step]
            reflector = row[step + 1 :]
            if np.linalg.norm(column[1:]) <= _EPSILON**2:
                continue
            subdiagonal_entry = -np.copysign(np.linalg.norm(column), column[0])
            reflector[:] = column
            reflector[0] -= subdiagonal_entry
            reflector /= np.linalg.norm(reflector)
            submatrix = work[step + 1 :, step + 1 :]
            update = 2 * (submatrix @ reflector)
            update -= (reflector @ update) * reflector
            submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                [update, reflector]
            )
            column[0] = subdiagonal_entry
        return cls(work.diagonal().copy(), work.diagonal(-1).copy(), reflectors)

    @property
    def norm(self) -> float:
        """The infinity norm (largest absolute row sum), which bounds the eigenvalue magnitudes."""
        abs_off_diagonal = np.abs(np.pad(self.beside, 1))
        return float(
            (np.abs(self.diagonal) + abs_off_diagonal[:-1] + abs_off_diagonal[1:]).max()
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Return the Sturm count: the number of eigenvalues below each shift.

        It equals the number of negative pivots after subtracting the shift from the diagonal.
        """
        counts = np.zeros(len(shifts), dtype=int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal in zip(
            self.diagonal, np.pad(self.beside, (1, 0)), strict=True
        ):
            pivots = entry - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = _EPSILON**4
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the largest eigenvalues in descending order, using vectorized bisection."""
        target_indices = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_below = self.count_below(middle) > target_indices
            low = np.where(is_below, low, middle)
            high = np.where(is_below, middle, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors for descending eigenvalues, orthogonalized within clusters."""
        norm, cluster_start = self.norm, 0
        vectors = (
            np.random.default_rng(0)
            .uniform(-1, 1, (len(eigenvalues), len(self.diagonal)))
            .T
        )
        for index, eigenvalue in enumerate(eigenvalues):
            if index and eigenvalues[index - 1] - eigenvalue > _CLUSTER_GAP * norm:
                cluster_start = index
            vector = vectors[:, index]
            cluster = vectors[:, cluster_start:index]
            # Perturb the shift so all directions of a repeated eigenvalue are amplified equally.
            shift = eigenvalue + 16 * _EPSILON * norm
            for _ in range(_INVERSE_ITERATIONS):
                vector = self._solve_shifted(shift, vector, _EPSILON * norm)
                # The first pass can cancel most of the vector; the second removes rounding error.
                for _ in range(2):
                    vector -= cluster @ (cluster.T @ vector)
                vector /= np.linalg.norm(vector)
            vectors[:, index] = vector
        return vectors

    def _solve_shifted(
        self, shift: float, rhs: np.ndarray, min_pivot: float
    ) -> np.ndarray:
        """Solve ``(T - shift * I) x = rhs`` by Gaussian elimination with partial pivoting."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each equation holds three coefficients, starting at the pivot column, and a right-hand side.
        equations = zip(
            off_diagonal,
            [*diagonal[1:], 0.0],
            [*off_diagonal[1:], 0.0],
            [*rhs[1:], 0.0],
        )
        pending_row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        upper_rows = []
        for equation in equations:
            other_row, pivot_row = sorted(
                (equation, pending_row), key=lambda row: abs(row[0])
            )
            pivot = pivot_row[0] if abs(pivot_row[0]) > min_pivot else min_pivot
            upper_rows.append((pivot, *pivot_row[1:]))
            coef1, coef2, row_rhs = (
                a - other_row[0] / pivot * b
                for a, b in zip(other_row[1:], pivot_row[1:])
            )
            pending_row = (coef1, coef2, 0.0, row_rhs)
        solution = [0.0, 0.0]
        for pivot, coef1, coef2, row_rhs in reversed(upper_rows):
            solution.append(
                (row_rhs - coef1 * solution[-1] - coef2 * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])

    def in_original_basis(self, vectors: np.ndarray) -> np.ndarray:
        """Transform column vectors back to the original basis by undoing the reflections."""
        for reflector in self.mirrors[::-1]:
            vectors = vectors - 2 * np.outer(reflector, reflector @ vectors)
        return vectors
