"""L2-regularized (ridge) logistic regression on an in-memory sparse matrix."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        """Return a copy with each column multiplied by its factor."""
        nonzero = np.flatnonzero(factors[self.columns])
        columns = self.columns[nonzero]
        return SparseMatrix(
            self.rows[nonzero],
            columns,
            self.values[nonzero] * factors[columns],
            self.shape,
        )


class LogisticModel(NamedTuple):
    """A logistic regression model over sparse and dense features."""

    sparse_weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    def margins(self, sparse: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        return (
            sparse.times(self.sparse_weights)
            + dense @ self.dense_weights
            + self.intercept
        )

    def probabilities(self, sparse: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(sparse, dense))


def fit_logistic(
    sparse: SparseMatrix, dense: np.ndarray, labels: np.ndarray, ridge: float
) -> LogisticModel:
    """Fit a model to the rows labelled 0 or 1, ignoring rows with a NaN label."""
    is_labelled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    penalties = np.append(
        np.full(sparse.shape[1] + dense.shape[1], ridge), ridge / 1000
    )

    def build_model(weights: np.ndarray) -> LogisticModel:
        return LogisticModel(
            weights[: sparse.shape[1]], weights[sparse.shape[1] : -1], weights[-1]
        )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = build_model(weights).margins(sparse, dense)
        residuals = (_sigmoid(margins) - targets) * is_labelled
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ) @ is_labelled + penalties @ weights**2 / 2
        gradient = np.concatenate(
            [sparse.column_sums(residuals), residuals @ dense, [residuals.sum()]]
        )
        return loss, gradient + penalties * weights

    return build_model(
        _minimize_lbfgs(compute_loss_and_gradient, np.zeros(len(penalties)))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    The objective must be strictly convex and return both its value and its gradient.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        step = _compute_search_direction(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + gradient @ step / 10_000:
            step = step / 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    direction = (
        direction * (last_step @ last_grad_diff) / (last_grad_diff @ last_grad_diff)
    )
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
