"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector and differ only in their ordered thresholds:
``P(grade > k) = sigmoid(row @ weights - thresholds[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardledger.errors import warn_unconverged

_LBFGS_HISTORY_SIZE = 10
# Weak L2 regularisation keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3
_TYPICAL_CURVATURE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of the given ``shape`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with shared ``weights`` and K - 1 ascending ``thresholds`` for K grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` per row and threshold k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _model_from_parameters(parameters: np.ndarray, n_features: int) -> OrdinalModel:
    """Unpack a parameter vector. Fitting the first threshold and log gaps keeps thresholds ordered."""
    weights, first_threshold, log_gaps = np.split(
        parameters, [n_features, n_features + 1]
    )
    return OrdinalModel(
        weights, np.cumsum(np.concatenate((first_threshold, np.exp(log_gaps))))
    )


def penalised_loss(
    parameters: np.ndarray,
    features: SparseRows,
    grades: np.ndarray,
    penalties: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the ridge-penalised negative log-likelihood and its gradient."""
    n_features = features.shape[1]
    model = _model_from_parameters(parameters, n_features)
    edges = np.concatenate(([-np.inf], model.thresholds, [np.inf]))
    scores = features.times(model.weights)
    lower_margin = scores - edges[grades]
    upper_margin = edges[grades + 1] - scores
    widths = np.diff(edges)[grades]
    # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-width)).
    loss = np.sum(
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-widths))
    )
    lower_term = _sigmoid(-lower_margin)
    upper_term = _sigmoid(-upper_margin)
    width_term = 1 / np.expm1(widths)
    edge_gradient = np.bincount(grades, lower_term + width_term, len(edges))
    edge_gradient = edge_gradient - np.bincount(
        grades + 1, upper_term + width_term, len(edges)
    )
    gap_gradient = np.cumsum(edge_gradient[-2:0:-1])[::-1] * np.append(
        1, np.diff(model.thresholds)
    )
    gradient = np.concatenate(
        (features.transposed_times(upper_term - lower_term), gap_gradient)
    )
    return loss + penalties @ parameters**2 / 2, gradient + penalties * parameters


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from a history of (step, gradient change) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimise(objective: Callable, point: np.ndarray, max_steps: int) -> np.ndarray:
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        if -(step @ gradient) <= 1e-7 * max(loss, 1):
            return point
        # Backtracking line search. A step that overflows fails the Armijo condition and is halved.
        with np.errstate(all="ignore"):
            while not (trial := objective(point + step))[0] <= loss + 1e-4 * (
                step @ gradient
            ):
                step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    warn_unconverged("the ordinal regression", max_steps)
    return point


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float, max_steps: int = 2000
) -> OrdinalModel:
    """Fit the model to zero-based grades by maximum likelihood with a ridge ``penalty``."""
    n_features = features.shape[1]
    n_thresholds = grades.max(initial=1)
    penalties = np.repeat([penalty, _THRESHOLD_PENALTY], [n_features, n_thresholds])
    # Diagonal preconditioning: rescale so the loss has similar curvature along every parameter.
    squared_norms = np.full(len(penalties), float(len(grades)))
    squared_norms[:n_features] = np.bincount(
        features.columns, features.values**2, n_features
    )
    scales = (penalties + _TYPICAL_CURVATURE * squared_norms) ** -0.5

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = penalised_loss(point * scales, features, grades, penalties)
        return loss, gradient * scales

    return _model_from_parameters(
        _minimise(objective, np.zeros(len(scales)), max_steps) * scales, n_features
    )
