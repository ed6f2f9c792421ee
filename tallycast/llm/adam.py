"""Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay over a fixed number of steps."""

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.99


class Adam:
    """Adam optimizer that updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - _SMOOTHING**self._taken) ** 0.5 / (1 - _MOMENTUM**self._taken)
        for weight, exp_avg, exp_avg_sq, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (gradient * gradient - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-9)
