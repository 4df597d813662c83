"""FTRL-Proximal optimiser and temperature scaling for a sparse softmax classifier."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURE_BOUNDS = (1e-2, 1e2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with elastic net regularisation (McMahan et al., 2013).

    Each weight has the learning rate ``alpha / (beta + norm of its gradients)`` and is exactly 0
    while ``abs(z) <= l1``. The state holds the accumulated adjusted gradients ``z`` and the sums of
    squared gradients.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def start(self, features: int, classes: int) -> np.ndarray:
        """Return the initial optimiser state."""
        return np.zeros((2, features, classes))

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far."""
        z, grad_sq_sum = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one sparse example."""
        active_state = state.take(columns, axis=1)
        z, grad_sq_sum = active_state
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self.alpha
        z += gradient - sigma * weights
        grad_sq_sum += gradient**2
        state[:, columns] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 if there are no examples.

    Labels are Laplace-smoothed, since a perfectly classified sample would otherwise push confidence
    to 1. The loss is convex in the inverse temperature, so the minimum is found by bisection on its
    derivative.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    low, high = _TEMPERATURE_BOUNDS
    while high / low > 1 + 1e-9:
        mid = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
