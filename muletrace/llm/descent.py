"""Gradient descent for the small models in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOMENTUM, _MEMORY = 0.8, 0.9


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero. Deterministic, so fits are reproducible."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-9)
        )
        weights -= rate * (1 - (step - 1) / num_steps) * direction
    return weights
