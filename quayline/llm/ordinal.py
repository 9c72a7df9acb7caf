"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

A single weight vector gives each example a latent score, and ordered thresholds divide that scale into grades:
P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, sample_weights: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-penalised maximum likelihood. Grades must be consecutive integers from 0."""
    n_features = features.shape[1]
    n_thresholds = int(grades.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``params`` into weights and thresholds. Gaps are stored in log space to keep thresholds ordered."""
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        upper = bounds[grades + 1] - scores
        lower = bounds[grades] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        loss = sample_weights @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = sample_weights * (_sigmoid(upper) - 1 / gap_factor)
        grad_lower = sample_weights * (1 / gap_factor - _sigmoid(-lower))
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            features.transposed_times(-grad_upper - grad_lower) + l2 * weights
        )
        return loss + l2 * weights @ weights / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    return unpack(_minimise(objective, np.zeros(n_features + n_thresholds)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        step /= max(1.0, np.abs(step).max())
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * gradient @ step:
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
