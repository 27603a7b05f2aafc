"""A plain NumPy fuzzy c-means, independent of Spark, used as the test oracle."""

from __future__ import annotations

import numpy as np


def memberships(x: np.ndarray, centers: np.ndarray, m: float, smoothing: float) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)) + smoothing
    p = d ** (-2.0 / (m - 1.0)) if m > 1.2 else (d.min(axis=1, keepdims=True) / d) ** (2.0 / (m - 1.0))
    return p / p.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, centers, m: float, max_iter: int, tol: float, smoothing: float):
    """``(centers, iterations, converged, history)`` with history rows ``(t, j, center, shift, moved)``."""
    c = np.array(centers, dtype=float)
    iterations, converged, t, history = 0, False, 0, []
    while iterations < max_iter and not converged:
        w = memberships(x, c, m, smoothing) ** m
        ws = w.sum(axis=0)
        new = c.copy()
        moved_any = False
        for j in range(len(c)):
            if ws[j] > 0:
                cand = (w[:, j] @ x) / ws[j]
                shift = float(np.sqrt(((cand - c[j]) ** 2).sum()))
            else:
                cand, shift = None, None
            moved = shift is not None and shift > tol
            if moved:
                new[j] = cand
                moved_any = True
            history.append((t, j, new[j].copy(), shift, moved))
        if moved_any:
            iterations += 1
            c = new
        else:
            converged = True
        t += 1
    return c, iterations, converged, history


def labels(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)
