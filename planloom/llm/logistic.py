"""Logistic regression on a bounded sample, for fitting and calibrating small models."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimise the total log loss plus ``ridge / 2`` times their squared L2 norm.

    Uses Newton's method with step halving, so it is stable on separable data. Returns zero weights
    for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * weights
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < _TOLERANCE * (1 + current_loss):
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
