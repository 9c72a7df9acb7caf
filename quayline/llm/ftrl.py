"""Multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(1 / 32, 32, 121)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with per-weight learning rates ``alpha / (beta + sqrt(sum(gradient ** 2)))`` and an elastic-net penalty.

    The optimizer state has shape (2, features, classes) and holds the adjusted gradient sums (``z``) and the sums of
    squared gradients (``n``). Weights are computed in closed form and are exactly 0 unless ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 0.5
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        examples: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Update ``state`` in place from a mini-batch whose columns correspond to the distinct ``feature_indices``."""
        z, n = active_state = state[:, feature_indices]
        weights = self.weights(active_state)
        errors = softmax(examples @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = examples.T @ errors
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, feature_indices] = z + gradient - sigma * weights, new_n


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes the likelihood of held-out examples, or 1 if there are none.

    As in Platt scaling, targets are smoothed by one pseudo-count so perfect accuracy cannot drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
