"""NumPy implementations of the ``information`` measures, for use in tasks and on segments."""

from __future__ import annotations

import numpy as np

from whytable.functions.information import INFINITE_BITS


def logistic2(log_odds: np.ndarray) -> np.ndarray:
    """Convert base-2 log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp2(-log_odds))


def surprisal(probability: np.ndarray) -> np.ndarray:
    """Return ``-log2(probability)``, or ``INFINITE_BITS`` where the probability is zero."""
    with np.errstate(divide="ignore"):
        return np.where(probability > 0, -np.log2(probability), INFINITE_BITS)


def divergence(n: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the total KL divergence over ``n`` rows with observed rate ``p`` and estimate ``q``."""
    observed = np.array([p, 1 - p])
    estimated = np.array([q, 1 - q])
    with np.errstate(divide="ignore", invalid="ignore"):
        log_ratio = np.log2(observed) - np.log2(estimated)
    kl = (observed * np.where(np.isfinite(log_ratio), log_ratio, INFINITE_BITS)).sum(
        axis=0
    )
    return n * np.where((p == 0) & (q == 1) | (p == 1) & (q == 0), 1.0, kl)


def gain_upper_bounds(
    support: np.ndarray, sum_p: np.ndarray, sum_q: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on each cell's contribution to gain, for ``p > q`` and for ``p < q``."""
    p, q = sum_p / support, sum_q / support
    # For a wrong estimate at or near 0 or 1, capped logarithms would understate the upper bound.
    unbounded = (q == 0) & (p > 0) | (q > 1 - 1e-9) & (p < 1)
    bounds = np.where(unbounded, np.inf, np.maximum(divergence(support, p, q), 0))
    return np.where(p > q, bounds, 0.0), np.where(p < q, bounds, 0.0)
