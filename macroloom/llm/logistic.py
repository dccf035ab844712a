"""Logistic regression on a bounded sample of sparse feature rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 1000


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseMatrix:
        """Convert a dense matrix to COO format."""
        return cls(
            len(matrix), *np.indices(matrix.shape).reshape(2, -1), matrix.ravel()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    offset: float = 0.0,
) -> np.ndarray:
    """Fit weights that minimize the log loss plus ``penalty / 2`` times their squared L2 distance from ``prior``.

    ``offset`` is added to every row's log odds. Uses Nesterov accelerated gradient descent. Each weight's step size is
    the inverse of a bound on the loss's curvature, so there is no learning rate to tune. Empty input returns ``prior``.
    """
    active_columns, column_indices = np.unique(features.columns, return_inverse=True)
    matrix = SparseMatrix(
        features.n_rows, features.rows, column_indices, features.values
    )
    row_l1_norms = np.bincount(matrix.rows, np.abs(matrix.values), matrix.n_rows)
    curvature = (
        np.bincount(
            column_indices,
            np.abs(matrix.values) * row_l1_norms[matrix.rows] / 4,
            len(active_columns),
        )
        + penalty
    )
    weights = lookahead = prior[active_columns]
    for step in range(ITERATIONS):
        residuals = sigmoid(offset + matrix.times(lookahead)) - labels
        gradient = np.bincount(
            column_indices, matrix.values * residuals[matrix.rows], len(active_columns)
        ) + penalty * (lookahead - prior[active_columns])
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    fitted_weights = prior.astype(float)
    fitted_weights[active_columns] = weights
    return fitted_weights
