"""Logistic regression in numpy, used to turn raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    features: np.ndarray, truth: np.ndarray, weights: np.ndarray, ridge: float = 1e-5, steps: int = 100
) -> np.ndarray:
    """Coefficients, intercept last, by Newton's method with a small ridge penalty.

    Without rows the result is all zeros, which gives every row one half.
    """
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    if not len(x):
        return beta
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = probability(features, beta)
        slope = x.T @ (weights * (truth - p)) / len(x) - penalty @ beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x / len(x) + penalty
        step = np.linalg.solve(curve, slope)
        beta = beta + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return beta


def probability(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ beta[:-1] + beta[-1], -50, 50)))
