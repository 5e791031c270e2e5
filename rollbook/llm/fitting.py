"""L-BFGS optimizer for small models. Its state scales with the model size, not the data size."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_GRADIENT_TOLERANCE = 1e-7


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS, using at most ``steps`` additional evaluations."""
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    loss, gradient = loss_and_gradient(params)
    for _ in range(steps):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -step_size * _lbfgs_direction(gradient, history)
        new_loss, new_gradient = loss_and_gradient(params + step)
        if new_loss >= loss:
            step_size /= 4
            continue
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
