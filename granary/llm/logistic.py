"""Small linear models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def descend(gradient, width: int, steps: int = 1500, rate: float = 0.02) -> np.ndarray:
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        slope = gradient(weights) + 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model on the plain features, with the intercept last."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.hstack([(features - centre) / scale, np.ones((len(features), 1))])
    weights = descend(lambda w: x.T @ (sigmoid(x @ w) - labels) / len(x), x.shape[1])
    plain = weights[:-1] / scale
    return np.append(plain, weights[-1] - plain @ centre)
