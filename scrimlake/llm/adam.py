"""Adam optimizer (Kingma and Ba, 2015) for the small NumPy models."""

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.99


class Adam:
    """Updates parameters in place, decaying the learning rate linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._rates = enumerate(
            np.linspace(learning_rate, 0, steps, endpoint=False).tolist(), 1
        )

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        timestep, learning_rate = next(self._rates)
        learning_rate *= (1 - _SMOOTHING**timestep) ** 0.5 / (1 - _MOMENTUM**timestep)
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in state:
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
