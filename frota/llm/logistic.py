"""Logistic regression on a bounded table of training rows."""

from __future__ import annotations

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(rows: np.ndarray, targets: np.ndarray, penalty: float, counts: np.ndarray | None = None,
                 steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset under a squared penalty, by accelerated gradient steps.

    Targets lie between 0 and 1; `counts` says how often each row stands in the data.
    """
    share = np.ones(len(rows)) if counts is None else np.asarray(counts, float)
    share = (share / share.sum()).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    offset = 0.0
    vector = np.ones(rows.shape[1], np.float32)
    for _ in range(12):  # power iteration for the largest curvature
        vector = rows.T @ (share * (rows @ vector))
        vector /= max(float(np.linalg.norm(vector)), 1e-12)
    size = 1 / (0.25 * float(share @ (rows @ vector) ** 2) + 0.25 + penalty)
    for step in range(steps):
        wrong = share * (sigmoid(rows @ ahead + offset) - targets).astype(np.float32)
        new = ahead - size * (rows.T @ wrong + penalty * ahead)
        offset -= size * float(wrong.sum())
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights, offset
