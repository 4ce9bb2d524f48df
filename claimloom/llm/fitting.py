"""A sparse matrix and an L-BFGS optimiser for fitting small convex models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10
BLOCK_CELLS = 1 << 18


class SparseMatrix(NamedTuple):
    """A sparse matrix with `height` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.height
        )

    def transposed_times(self, residuals: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the transposed matrix-vector product `X.T @ residuals`."""
        return np.bincount(
            self.columns, self.values * residuals.take(self.rows), num_columns
        )

    def blocks(self) -> Iterator[SparseMatrix]:
        """Yield blocks that sum to this matrix, each small enough to limit memory use."""
        for start in range(0, len(self.rows) or 1, BLOCK_CELLS):
            yield SparseMatrix(
                self.height, *(array[start : start + BLOCK_CELLS] for array in self[1:])
            )

    def renumbered(self, column_map: np.ndarray, scales: np.ndarray) -> SparseMatrix:
        """Reindex and scale the columns, dropping those whose scale is zero."""
        nonzero = np.flatnonzero(scales.take(self.columns))
        rows, columns, values = (array.take(nonzero) for array in self[1:])
        return SparseMatrix(
            self.height, rows, column_map.take(columns), values * scales.take(columns)
        )


def minimise(
    objective: Objective, initial_point: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise `objective` with L-BFGS until the relative loss reduction is within `tolerance`.

    `objective` must return a non-negative loss and its gradient.
    """
    point, (loss, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(point + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return point
            new_loss, new_gradient = objective(point + step)
        if loss - new_loss <= tolerance * max(loss, 1):
            return point + step
        if step @ (grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        point = point + step
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
