"""L2-regularized logistic regression, fitted with L-BFGS on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from shelfcast.llm.arrays import RaggedArray, sizes_to_offsets

_HISTORY_SIZE = 6
_TOLERANCE = 1e-4
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    blocks: Sequence[tuple[RaggedArray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on sparse (column indices, values) row blocks, with balanced classes."""
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    split_indices = sizes_to_offsets(np.array([len(columns) for columns, _ in blocks]))[
        1:-1
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = params[-1] + np.concatenate(
            [c.sums(weights[c.values] * v) for c, v in blocks]
        )
        errors = sample_weights * (sigmoid(margins) - labels)
        gradient = l2_penalty * weights
        for (columns, values), block_errors in zip(
            blocks, np.split(errors, split_indices)
        ):
            np.add.at(
                gradient,
                columns.values,
                np.repeat(block_errors, columns.sizes) * values,
            )
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        return loss + l2_penalty * (weights @ weights) / 2, np.append(
            gradient, errors.sum()
        )

    solution = _minimize(objective, np.zeros(num_features + 1))
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a positive convex function with L-BFGS until the improvement is within tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(params)
    while (grad_norm := np.linalg.norm(gradient)) > _TOLERANCE:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (gradient / grad_norm, gradient)
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        new_value, new_gradient = objective(params + direction)
        while new_value > value + _SUFFICIENT_DECREASE * (gradient @ direction):
            direction /= 2
            new_value, new_gradient = objective(params + direction)
        if value - new_value <= _TOLERANCE * value:
            break
        history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
