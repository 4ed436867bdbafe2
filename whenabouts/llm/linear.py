"""In-memory logistic regression on sparse features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: non-zero ``values`` with their row and column indices."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> SparseRows:
        return SparseRows(
            self.n_rows, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    sparse: SparseRows,
    n_columns: int,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the rows in ``train_mask`` with a unit L2 penalty, and return the sparse and dense feature weights."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = sparse.times(weights) + dense @ weights[n_columns:]
        errors = (sigmoid(margins) - labels) * train_mask
        gradient = np.append(
            np.bincount(sparse.columns, sparse.values * errors[sparse.rows], n_columns),
            errors @ dense,
        )
        return (
            np.logaddexp(0, margins) - labels * margins
        ) @ train_mask + weights @ weights / 2, gradient + weights

    weights = _minimise(compute_loss_and_gradient, np.zeros(n_columns + dense.shape[1]))
    return weights[:n_columns], weights[n_columns:]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search (Nocedal, 1980)."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1]
            if history
            else (gradient, gradient * max(1, np.linalg.norm(gradient)))
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad or 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        if -(gradient @ step) <= TOLERANCE * loss:
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
