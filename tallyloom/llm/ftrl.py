"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.optimisers import softmax

# A sparse training example: (distinct feature indices, feature values, class label).
Example = tuple[np.ndarray, np.ndarray, int]

TEMPERATURE_RANGE = (0.02, 50.0)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: the learning rate scale and offset, and the elastic net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def fit_ftrl(
    examples: Iterable[Example], n_features: int, n_classes: int, settings: FtrlSettings
) -> np.ndarray:
    """Fit weights ``[feature, class]`` with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013).

    A weight is exactly 0 as long as the magnitude of its accumulated gradient is at most ``l1``.
    """
    grad_sums, squared_grad_sums = np.zeros((2, n_features, n_classes), np.float32)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(grad_sum, -settings.l1, settings.l1) - grad_sum
        return thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for indices, values, label in examples:
        grad_sum, squared_grad_sum = grad_sums.take(
            indices, axis=0
        ), squared_grad_sums.take(indices, axis=0)
        grad_norm = np.sqrt(squared_grad_sum)
        weights = compute_weights(grad_sum, grad_norm)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_grad_sums[indices] = squared_grad_sum = squared_grad_sum + gradient**2
        grad_sums[indices] = (
            grad_sum
            + gradient
            - (np.sqrt(squared_grad_sum) - grad_norm) / settings.alpha * weights
        )
    return compute_weights(grad_sums, np.sqrt(squared_grad_sums))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples, or 1 if there are none.

    Labels are smoothed with one uniform pseudo-observation, so perfect predictions do not drive the temperature to 0.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = TEMPERATURE_RANGE
    for _ in range(30):
        middle = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / middle) - targets) * logits) > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return (low * high) ** 0.5
