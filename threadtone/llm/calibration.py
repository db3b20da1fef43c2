"""Platt scaling: a logistic curve that maps held-out margins to probabilities."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(margins, np.float64) + self.intercept)


def calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> Calibration:
    """Fit a non-decreasing curve to boolean labels, or a constant if margins are uninformative.

    Platt's smoothed targets keep the slope finite when the classes are separable. ``counts`` is
    the number of examples each margin represents.
    """
    positives = (counts * labels).sum()
    negatives = (counts * ~labels).sum()
    baseline = Calibration(0.0, float(np.log((positives + 1) / (negatives + 1))))
    if not (positives and negatives):
        return baseline
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return np.sum(counts * (np.logaddexp(0, logits) - targets * logits))

    weights = np.array([baseline.slope, baseline.intercept])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (counts * (probs - targets)))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(*map(float, weights)) if weights[0] > 0 else baseline
