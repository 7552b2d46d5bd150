"""Utilities shared by the classifiers: the logistic function and an optimizer."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over ``n_steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, n_steps: int):
        self._parameters = parameters
        self._rates = iter(np.linspace(rate, 0, n_steps, endpoint=False))
        self._moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._step = 0

    def descend(self, gradients: list[np.ndarray]) -> None:
        """Run one optimization step, updating the parameters in place."""
        self._step += 1
        step_size = (
            next(self._rates) * np.sqrt(1 - 0.99**self._step) / (1 - 0.9**self._step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
