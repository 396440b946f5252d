"""Turning raw model outputs into probabilities."""

from __future__ import annotations

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def logistic_curve(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make 0/1 labels likeliest given their margins (Platt's method).
    ``weights`` say how many texts each one stands for.

    Newton steps with a weak prior, so that classes without overlap still give
    a finite slope, and no labels at all an even chance.
    """
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    goal = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    weights = weights / weights.mean() if len(weights) else weights
    at = np.zeros(2)
    for _ in range(50):
        p = logistic(x @ at)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (weights * (p - goal)) + 1e-3 * at)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])
