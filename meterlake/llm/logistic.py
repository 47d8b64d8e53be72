"""Logistic regression on term counts and a few dense features, for samples that fit in memory."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-5
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only_rows(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = row_mask[self.rows]
        row_indices = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        shape = int(row_mask.sum()), self.shape[1]
        return SparseRows(
            row_indices, self.columns[entry_mask], self.values[entry_mask], shape
        )

    def scaled(self, column_scales: np.ndarray) -> "SparseRows":
        values = self.values * column_scales[self.columns]
        nonzero = values != 0
        return SparseRows(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with sparse and dense feature weights and an intercept."""

    sparse_weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        sparse: SparseRows,
        dense: np.ndarray,
        labels: np.ndarray,
        scale: np.ndarray,
    ) -> "LogisticModel":
        """Fit MAP weights under a Gaussian prior with standard deviation `scale` per sparse feature.

        Returns an intercept-only model unless `labels` contains both classes.
        """
        n_sparse = sparse.shape[1]
        if labels.all() or not labels.any():
            log_odds = np.log(len(labels) + 2) * (1 if labels.any() else -1)
            return cls(np.zeros(n_sparse), np.zeros(dense.shape[1]), log_odds)
        scaled = sparse.scaled(scale)

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = cls(weights[:n_sparse], weights[n_sparse:-1], weights[-1]).logits(
                scaled, dense
            )
            errors = sigmoid(logits) - labels
            grad = np.concatenate([scaled.transposed_times(errors), errors @ dense])
            loss = np.sum(np.logaddexp(0, logits) - labels * logits)
            l2_penalty = weights[:-1] @ weights[:-1] / 2
            return loss + l2_penalty, np.append(grad + weights[:-1], errors.sum())

        solution = _minimize(
            compute_loss_and_grad, np.zeros(n_sparse + dense.shape[1] + 1)
        )
        return cls(solution[:n_sparse] * scale, solution[n_sparse:-1], solution[-1])

    def logits(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        return (
            sparse.times(self.sparse_weights)
            + dense @ self.dense_weights
            + self.intercept
        )

    def probabilities(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(sparse, dense))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, grad = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        new_loss, new_grad = objective(x + step)
        while new_loss > loss + 1e-4 * (grad @ step):
            step /= 2
            new_loss, new_grad = objective(x + step)
        if loss - new_loss <= TOLERANCE * loss:
            return x + step
        history.append((step, new_grad - grad))
        x, loss, grad = x + step, new_loss, new_grad
    return x


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
