"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 241)


class Example(NamedTuple):
    """A sparse training example: feature indices, feature values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-Regularised-Leader optimizer with per-coordinate learning rates and elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit and return a feature-by-class weight matrix. The L1 penalty leaves most weights at exactly zero."""
        linear_acc, squared_acc = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, values, label = examples[i]
                linear = linear_acc.take(indices, axis=0)
                squared = squared_acc.take(indices, axis=0)
                weights = self._weights(linear, squared)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                squared_acc[indices] = new_squared = squared + gradient**2
                linear_acc[indices] = (
                    linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(squared)) / self.alpha * weights
                )
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        thresholded = linear_acc.clip(-self.l1, self.l1) - linear_acc
        return thresholded / ((self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss on held-out examples, or 1 if there are none.

    Label smoothing adds a pseudocount of one error, so a perfectly classified sample does not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()
        )

    return float(min(TEMPERATURES, key=log_loss))
