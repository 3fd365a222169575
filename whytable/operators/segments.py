"""Sufficient statistics for fitting a table: row counts per set of matching patterns.

Rows that match the same patterns form a *segment* and share one estimate regardless of the
multipliers. Spark counts each segment's rows once, so no fitting step has to rescan them. Ten
patterns form at most 1,024 segments on any amount of data. When a large table forms too many to
collect to the driver, they stay distributed and every step runs as a Spark aggregation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from whytable.cluster import collect_if_small, truncate_lineage
from whytable.columns import COUNT_COLUMNS, RUN_COLUMN
from whytable.functions import vectors
from whytable.functions.information import group_log_loss, logistic2
from whytable.functions.sql_text import array_literal, quote_identifiers
from whytable.operators.bitmap import Signature
from whytable.operators.relational import aggregate, count_outcomes
from whytable.operators.table import PatternTable

# Maximum number of (segment, pattern) entries held on the driver.
MAX_LOCAL_ENTRIES = 1_000_000


class Segments(ABC):
    """The statistics needed to fit a table. Vectors have one entry per pattern."""

    rows: int
    support: np.ndarray
    positives: np.ndarray

    @abstractmethod
    def expected(self, multipliers: np.ndarray) -> np.ndarray:
        """Return the sum of estimates over each pattern's rows."""

    @abstractmethod
    def loss(self, multipliers: np.ndarray) -> float:
        """Return the total log loss over all rows, in bits."""

    @abstractmethod
    def curvature(self, multipliers: np.ndarray) -> np.ndarray:
        """For each pair of patterns, sum ``q(1-q)`` over the rows that match both."""

    def residuals(
        self, multipliers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the residuals ``|p-q|`` and their row counts, or None if there are too many."""
        return None


class LocalSegments(Segments):
    """Segments known to be few enough to hold in memory as NumPy arrays."""

    def __init__(
        self, segments: Iterable[tuple[Sequence[int], int, int]], patterns: int
    ):
        segments = sorted(segments)
        self._membership = np.zeros((len(segments), patterns))
        for membership_row, (positions, _, _) in zip(self._membership, segments):
            membership_row[list(positions)] = 1.0
        self._counts = np.array([support for _, support, _ in segments], dtype=float)
        self._ones = np.array([sum_p for _, _, sum_p in segments], dtype=float)
        self.rows = int(self._counts.sum())
        self.support = self._counts @ self._membership
        self.positives = self._ones @ self._membership

    def expected(self, multipliers: np.ndarray) -> np.ndarray:
        return (self._counts * self._estimates(multipliers)) @ self._membership

    def loss(self, multipliers: np.ndarray) -> float:
        q = self._estimates(multipliers)
        negatives = self._counts - self._ones
        return float(
            self._ones @ vectors.surprisal(q) + negatives @ vectors.surprisal(1 - q)
        )

    def curvature(self, multipliers: np.ndarray) -> np.ndarray:
        q = self._estimates(multipliers)
        return (self._membership.T * (self._counts * q * (1 - q))) @ self._membership

    def residuals(self, multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q = self._estimates(multipliers)
        values = np.concatenate([1 - q, q])
        counts = np.concatenate([self._ones, self._counts - self._ones])
        return values[counts > 0], counts[counts > 0]

    def _estimates(self, multipliers: np.ndarray) -> np.ndarray:
        return vectors.logistic2(self._membership @ multipliers)


class DistributedSegments(Segments):
    """Any number of segments, backed by a Spark DataFrame."""

    def __init__(self, frame: DataFrame, patterns: int):
        self._frame = frame
        self._patterns = patterns
        self.rows = frame.selectExpr("sum(support)").first()[0] or 0
        self.support = self._per_pattern(frame, "support")
        self.positives = self._per_pattern(frame, "sum_p")

    def expected(self, multipliers: np.ndarray) -> np.ndarray:
        return self._per_pattern(self._scored(multipliers), "support * q")

    def loss(self, multipliers: np.ndarray) -> float:
        total_loss_expr = f"sum({group_log_loss('support', 'sum_p', 'q')})"
        return self._scored(multipliers).selectExpr(total_loss_expr).first()[0] or 0.0

    def curvature(self, multipliers: np.ndarray) -> np.ndarray:
        return self._per_pattern(
            self._scored(multipliers), "support * q * (1 - q)", ["a", "b"]
        )

    def _scored(self, multipliers: np.ndarray) -> DataFrame:
        multipliers_expr = array_literal(multipliers.tolist(), DoubleType())
        log_odds_expr = (
            f"aggregate(_positions, 0D, (total, i) -> total + {multipliers_expr}[i])"
        )
        return self._frame.selectExpr("*", f"{logistic2(log_odds_expr)} AS q")

    def _per_pattern(
        self, frame: DataFrame, value_expr: str, axes: Sequence[str] = "a"
    ) -> np.ndarray:
        for axis in axes:
            frame = frame.selectExpr("*", f"explode(_positions) AS {axis}")
        totals = np.zeros((self._patterns,) * len(axes))
        for *position, total in aggregate(frame, axes, f"sum({value_expr})").collect():
            totals[tuple(position)] = total
        return totals


def decode_segments(
    counts_df: DataFrame, signature: Signature, by: Sequence[str] = ()
) -> DataFrame:
    """Decode counts per signature into ``by``, ``_positions``, ``support`` and ``sum_p``."""
    return counts_df.selectExpr(
        *quote_identifiers(by), f"{signature.positions()} AS _positions", *COUNT_COLUMNS
    )


def count_segments(
    df: DataFrame, table: PatternTable, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows and positive outcomes in each of a table's segments, per group."""
    signature = Signature(table.fields, [table.values])
    counts_df = count_outcomes(signature.tag(df), [*by, *signature.columns])
    return decode_segments(counts_df, signature, by)


def load_segments(segments_df: DataFrame, patterns: int) -> Segments:
    """Collect one table's segments to the driver if they fit, otherwise keep them distributed."""
    collected_rows = collect_if_small(
        segments_df, MAX_LOCAL_ENTRIES // max(patterns, 1)
    )
    if collected_rows is None:
        return DistributedSegments(truncate_lineage(segments_df), patterns)
    return LocalSegments(map(tuple, collected_rows), patterns)


def compute_segments(df: DataFrame, table: PatternTable) -> Segments:
    """Compute one table's segments in a single scan of the data."""
    return load_segments(count_segments(df, table), len(table))


def load_segments_per_run(
    segments_df: DataFrame, tables: Sequence[PatternTable]
) -> list[Segments]:
    """Load segments as ``load_segments`` does, for multiple runs keyed by ``RUN_COLUMN``."""
    collected_rows = collect_if_small(
        segments_df, MAX_LOCAL_ENTRIES // max(1, *map(len, tables))
    )
    if collected_rows is None:
        checkpointed_df = truncate_lineage(segments_df)
        return [
            DistributedSegments(
                checkpointed_df.filter(f"{RUN_COLUMN} = {run}"), len(table)
            )
            for run, table in enumerate(tables)
        ]
    segments_by_run = defaultdict(list)
    for run, *segment in collected_rows:
        segments_by_run[run].append(tuple(segment))
    return [
        LocalSegments(segments_by_run[run], len(table))
        for run, table in enumerate(tables)
    ]
