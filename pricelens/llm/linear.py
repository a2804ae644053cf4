"""Logistic regression on a bounded sample, fitted with Newton steps."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(rows: np.ndarray, targets: np.ndarray, ridge: float = 1.0,
                 steps: int = 15) -> np.ndarray:
    """Weights (the last is the intercept) for 0-1 targets, which may be soft.

    Works with no rows or one class: weights then stay near zero.
    """
    x = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-2
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - targets) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights


def score(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(rows @ weights[:-1] + weights[-1])
