"""Numerical routines shared by the trainable models."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        self._parameters -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-8)
        )
