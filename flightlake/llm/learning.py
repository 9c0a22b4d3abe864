"""Activation functions and optimization routines shared by the lightweight models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place. Short columns are faster to reduce than rows."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Adam:
    """Adam optimizer with per-weight adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights, self.rate = weights, learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights in place."""
        self._steps += 1
        # The small offset keeps unused weights' moments from decaying into slow denormal numbers.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.weights -= (
            self.rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    lower: np.ndarray | float = -np.inf,
    upper: np.ndarray | float = np.inf,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize ``objective`` with Adam, clipping the weights to the given bounds.

    ``objective`` returns a positive loss and its gradient. Optimization stops when the relative
    improvement in loss over 25 steps falls below ``tolerance``.
    """
    optimizer, best_loss = Adam(weights, 0.2), np.inf
    while True:
        for _ in range(25):
            loss, gradient = objective(weights)
            optimizer.step(gradient)
            np.clip(weights, lower, upper, out=weights)
        if not best_loss - loss > tolerance * max(loss, 1):
            return weights
        best_loss = loss
