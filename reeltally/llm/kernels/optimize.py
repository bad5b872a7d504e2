"""Limited-memory BFGS (L-BFGS) minimization of smooth functions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 6
TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS from ``x`` for at most ``max_iter`` iterations. ``objective`` returns ``(value, gradient)``."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        grad_delta = next_gradient - gradient
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        x = x + step
        improvement = value - next_value
        value = next_value
        gradient = next_gradient
        if improvement <= TOLERANCE * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike ``@``, einsum sums in a deterministic order regardless of the thread count.
    return float(np.einsum("i,i", left, right))
