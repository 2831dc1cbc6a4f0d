"""Limited-memory BFGS (L-BFGS) optimizer used to fit the small models in this package."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEP_SIZES = 0.5 ** np.arange(30)
_TOLERANCE = 1e-8


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    iterations: int = 200,
) -> np.ndarray:
    """Find a local minimum of a smooth `objective`, which must return its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        direction = -_lbfgs_direction(gradient, history)
        for step_size in _STEP_SIZES:
            step = step_size * direction
            new_value, new_gradient = objective(point + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= _TOLERANCE * max(abs(value), 1)
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
