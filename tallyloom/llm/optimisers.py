"""Numerical helpers for fitting the small models of this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def minimise(
    objective: Objective, start: np.ndarray, steps: int = 60, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth convex function, which returns its value and gradient, by limited-memory BFGS."""
    point, (value, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        direction = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        else:
            return point
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        gain = value - new_value
        point = point + direction
        value = new_value
        gradient = new_gradient
        if gain <= tolerance * max(1, abs(value)):
            break
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """The gradient times the inverse curvature that recent moves and their changes of gradient imply."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    step, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append(move @ step / (move @ change))
        step -= shares[-1] * change
    move, change = history[-1]
    step *= move @ change / (change @ change)
    for move, change in history:
        step += move * (shares.pop() - change @ step / (move @ change))
    return step


def fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """The coefficients of a logistic regression with weighted rows and a ridge penalty."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * coefficients @ coefficients
        )
        return (
            loss,
            (weights * (sigmoid(logits) - targets)) @ inputs + penalty * coefficients,
        )

    return minimise(objective, np.zeros(inputs.shape[1]))


class Adam:
    """Updates named arrays in place by adaptive moment estimation."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters = parameters
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            self._parameters[name][...] -= rate * mean / (np.sqrt(square) + 1e-8)
