"""Fit the multipliers for a given list of patterns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whytable.cluster import create_small_df
from whytable.functions.information import INFINITE_BITS, TIE_DECIMALS
from whytable.functions.vectors import divergence, logistic2
from whytable.operators.segments import Segments, compute_segments
from whytable.operators.table import PatternTable

# A fit has converged when no pattern's divergence exceeds this many bits.
THRESHOLD = 1.0

# Each step normally reduces the loss, so only extreme initial multipliers can hit this limit.
MAX_STEPS = 1_000_000

FITTED_COLUMNS = ("support", "observation", "estimate", "multiplier")

_MAX_NEWTON_STEPS = 200


class NotConverged(ArithmeticError):
    """Raised when a fit does not converge within its step limit."""


@dataclass(frozen=True)
class Fit:
    """A pattern table with up-to-date statistics and the segments used to compute them."""

    table: PatternTable
    segments: Segments

    @property
    def loss(self) -> float:
        return self.segments.loss(self.table.multipliers)


def scale(
    segments: Segments,
    initial_multipliers: np.ndarray,
    threshold: float = THRESHOLD,
    active: np.ndarray | bool = True,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run iterative scaling, updating the most divergent pattern until none exceeds ``threshold``.

    Patterns that are not ``active`` are excluded from the model. Returns the multipliers and their
    update counts. Raises ``NotConverged`` if the fit does not converge within ``max_steps``.
    """
    multipliers = np.where(active, initial_multipliers, 0.0)
    updates = np.zeros(len(initial_multipliers), dtype=int)
    fit_indices = np.flatnonzero(active & (segments.support > 0))
    if not len(fit_indices):
        return multipliers, updates
    support = segments.support[fit_indices]
    p = segments.positives[fit_indices] / support
    while True:
        q = segments.expected(multipliers)[fit_indices] / support
        kl_div = divergence(support, p, q)
        if kl_div.max() <= threshold:
            return multipliers, updates
        if updates.sum() >= max_steps:
            raise NotConverged(f"the fit did not converge in {max_steps} steps")
        worst = np.argmax(np.where(kl_div > threshold, kl_div.round(TIE_DECIMALS), -1))
        step = _logit(p[worst]) - _logit(q[worst])
        if math.isinf(step):
            step = math.copysign(INFINITE_BITS, step)
        multipliers[fit_indices[worst]] += step
        updates[fit_indices[worst]] += 1


def scale_groups(
    group_ids: np.ndarray,
    membership: np.ndarray,
    counts: np.ndarray,
    positives: np.ndarray,
    initial_multipliers: np.ndarray,
    threshold: float = THRESHOLD,
    max_steps: int = MAX_STEPS,
) -> np.ndarray:
    """Run a vectorised ``scale``. ``initial_multipliers`` and the result have one row per group.

    The other arrays have one row per segment and must be sorted by ``group_ids``.
    """
    multipliers = initial_multipliers.copy()
    for _ in range(max_steps + 1):
        groups, offsets, sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        expected = counts * logistic2((membership * multipliers[group_ids]).sum(axis=1))
        measures = np.array([counts, positives, expected])[:, :, None] * membership
        sums = np.add.reduceat(measures, offsets, axis=1)
        rates = sums[1:] / np.maximum(sums[0], 1)
        kl_div = divergence(sums[0], *rates)
        unconverged = kl_div.max(axis=1) > threshold
        if not unconverged.any():
            return multipliers
        worst = np.where(kl_div > threshold, kl_div.round(TIE_DECIMALS), -1)[
            unconverged
        ].argmax(axis=1)
        rates = rates[:, unconverged, worst]
        with np.errstate(divide="ignore"):
            observed, estimated = np.log2(rates) - np.log2(1 - rates)
        steps = np.nan_to_num(
            observed - estimated, posinf=INFINITE_BITS, neginf=-INFINITE_BITS
        )
        multipliers[groups[unconverged], worst] += steps
        mask = np.repeat(unconverged, sizes)
        group_ids = group_ids[mask]
        membership = membership[mask]
        counts = counts[mask]
        positives = positives[mask]
    raise NotConverged(f"the fit did not converge in {max_steps} steps")


def fit_table(
    table: PatternTable,
    segments: Segments,
    threshold: float = THRESHOLD,
    max_steps: int = MAX_STEPS,
) -> Fit:
    """Fit a table by iterative scaling, starting from its current multipliers."""
    multipliers, updates = scale(
        segments, table.multipliers, threshold, max_steps=max_steps
    )
    return Fit(with_statistics(table, segments, multipliers, updates), segments)


def with_statistics(
    table: PatternTable,
    segments: Segments,
    multipliers: np.ndarray,
    updates: np.ndarray | None = None,
) -> PatternTable:
    """Return the table with the given multipliers and the corresponding support and rates."""
    expected = segments.expected(multipliers)
    return table.with_patterns(
        replace(
            pattern,
            multiplier=float(multipliers[i]),
            support=int(support),
            observation=float(segments.positives[i] / support) if support else None,
            estimate=float(expected[i] / support) if support else None,
            updates=0 if updates is None else int(updates[i]),
        )
        for i, (pattern, support) in enumerate(zip(table.patterns, segments.support))
    )


def fit_maximum_likelihood(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    tolerance: float = 1e-7,
) -> DataFrame:
    """Fit the multipliers that minimise log loss, using Newton's method on the segments.

    Every pattern's estimate converges to within ``tolerance`` of its observed rate. Patterns that
    cover the same rows share their weight, and a pattern that matches no rows gets 0.
    """
    table = PatternTable.from_frame(patterns_df, features)
    segments = compute_segments(df, table)
    multipliers = np.zeros(len(table))
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = segments.positives - segments.expected(multipliers)
        if np.all(np.abs(residuals) <= tolerance * segments.support):
            break
        multipliers += _newton_step(segments, multipliers, residuals)
    else:
        raise NotConverged(f"the fit did not converge in {_MAX_NEWTON_STEPS} steps")
    return with_statistics(table, segments, multipliers).to_frame(
        df.sparkSession, FITTED_COLUMNS
    )


def kl_trace(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Refit after adding each stored pattern, returning ``pattern_id``, ``updates`` and ``kl``."""
    table = PatternTable.from_frame(patterns_df, features)
    segments = compute_segments(df, table)
    multipliers = np.zeros(len(table))
    trace = []
    for position, pattern in enumerate(table.patterns):
        multipliers[position] = pattern.multiplier
        active = np.arange(len(table)) <= position
        multipliers, updates = scale(segments, multipliers, threshold, active)
        trace.append(
            (pattern.pattern_id, int(updates.sum()), segments.loss(multipliers))
        )
    schema = (
        StructType()
        .add("pattern_id", "long")
        .add("updates", "integer")
        .add("kl", "double")
    )
    return create_small_df(df.sparkSession, trace, schema)


def bic_penalty(num_rows: int) -> float:
    """Return the BIC penalty: the loss reduction, in bits, needed to justify a pattern."""
    return math.log2(num_rows) / 2


def find_cheapest_removal(
    table: PatternTable,
    segments: Segments,
    multipliers: np.ndarray,
    active: np.ndarray,
    threshold: float = THRESHOLD,
) -> tuple[int, np.ndarray] | None:
    """Find the active non-root pattern whose removal gives the lowest loss after refitting.

    Returns its position and the refitted multipliers, or ``None`` if there is no such pattern.
    """
    positions = np.arange(len(table))
    trials = [
        (
            position,
            scale(segments, multipliers, threshold, active & (positions != position))[
                0
            ],
        )
        for position, pattern in enumerate(table.patterns)
        if active[position] and not pattern.is_root
    ]
    return min(
        trials,
        key=lambda trial: round(segments.loss(trial[1]), TIE_DECIMALS),
        default=None,
    )


def prune_patterns(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop patterns by backward elimination while the loss increase is below ``bic_penalty``.

    Returns each ``pattern_id`` with either ``dropped_in`` (the 1-based elimination round) or its
    final ``multiplier``.
    """
    table = PatternTable.from_frame(patterns_df, features)
    segments = compute_segments(df, table)
    multipliers, _ = scale(segments, table.multipliers, threshold)
    active = np.ones(len(table), dtype=bool)
    dropped_in: dict[int, int] = {}
    while segments.rows and (
        removal := find_cheapest_removal(
            table, segments, multipliers, active, threshold
        )
    ):
        position, refitted = removal
        if segments.loss(refitted) - segments.loss(multipliers) >= bic_penalty(
            segments.rows
        ):
            break
        multipliers, active[position] = refitted, False
        dropped_in[position] = len(dropped_in) + 1
    results = (
        (
            pattern.pattern_id,
            dropped_in.get(i),
            float(multipliers[i]) if active[i] else None,
        )
        for i, pattern in enumerate(table.patterns)
    )
    schema = StructType().add("pattern_id", "long").add("dropped_in", "integer")
    return create_small_df(df.sparkSession, results, schema.add("multiplier", "double"))


def _newton_step(
    segments: Segments, multipliers: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Compute a Newton step with backtracking, halving it until the loss does not increase."""
    hessian = math.log(2) * segments.curvature(multipliers)
    # Normalise the Hessian to a unit diagonal so precision does not depend on a pattern's support.
    norm = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    step = (
        np.linalg.lstsq(hessian / np.outer(norm, norm), residuals / norm, rcond=1e-13)[
            0
        ]
        / norm
    )
    step = np.where(segments.support > 0, step, 0) / max(
        1, np.abs(step).max() / INFINITE_BITS
    )
    max_loss = segments.loss(multipliers) * (1 + 1e-12)
    while segments.loss(multipliers + step) > max_loss:
        step /= 2
    return step


def _logit(rate: float) -> float:
    if rate in (0, 1):
        return math.inf if rate else -math.inf
    return math.log2(rate) - math.log2(1 - rate)
