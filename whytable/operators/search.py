"""Sampled, exhaustive and beam search for the highest-gain pattern to add to a table."""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from whytable.cluster import persisted, create_small_df
from whytable.columns import COUNT_COLUMNS, RUN_COLUMN
from whytable.functions.information import TIE_DECIMALS, TIE_MARGIN
from whytable.functions.sql_text import number
from whytable.operators.candidates import gain_order, score_candidates
from whytable.operators.cells import Cells
from whytable.operators.editing import exclude_known
from whytable.operators.fitting import Fit
from whytable.operators.relational import aggregate, global_top_k, top_k
from whytable.operators.sampling import (
    DIRECTIONS,
    SAMPLE_SIZE,
    ResidualSampler,
    residual_sample,
)
from whytable.operators.scoring import scored_cells
from whytable.operators.training import TrainingData
from whytable.operators.wide_search import find_top_ancestors

# Maps each run's current fit to its best new scored candidate, or None if there is none.
Proposer = Callable[[Sequence[Fit]], list[Row | None]]

# Up to this many possible patterns, evaluating them all is faster than pruning.
MAX_UNPRUNED_PATTERNS = 500_000

# Extra candidates collected beyond the top k, in case of ties.
_EXTRA_CANDIDATES = 16

# Warn that a sampled search may be slow above this many candidates per added pattern.
_MANY_CANDIDATES = 10**9


class Search(Protocol):
    """A strategy for choosing the next pattern."""

    def proposer(self, data: TrainingData) -> Proposer:
        """Build a proposer for repeated searches over the training data."""


@dataclass(frozen=True)
class SampledSearch:
    """Find the best pattern among those that match a row of the residual sample.

    ``seed`` is either a single seed shared by all runs or one seed per run.
    """

    size: int = SAMPLE_SIZE
    seed: int | Sequence[int] = 0
    prefer: str = "low"

    def __post_init__(self) -> None:
        if self.size < 1 or self.prefer not in DIRECTIONS:
            raise ValueError(f"size must be positive, and prefer one of {DIRECTIONS}")

    def proposer(self, data: TrainingData) -> Proposer:
        seeds = [self.seed] * data.runs if isinstance(self.seed, int) else self.seed
        if len(seeds) != data.runs:
            raise ValueError(f"{data.runs} runs cannot use {len(seeds)} seeds")
        sampler = ResidualSampler(
            data.rows, self.size, seeds, self.prefer, data.per_run, data.cached
        )
        if (max_candidates := self.size << len(data.fields)) > _MANY_CANDIDATES:
            warnings.warn(
                f"a sample can yield {max_candidates:,} candidates; BeamSearch is quicker"
            )

        def propose(fits: Sequence[Fit]) -> list[Row | None]:
            cells = data.scored_cells([fit.table for fit in fits])
            sample_keys = [_values(row, cells.keys) for row in sampler.draw(fits)]
            if cells.can_ship(len(sample_keys)):
                return _select_best_per_run(
                    cells.ancestors_of_few([*zip(*sample_keys)]), fits
                )
            return _select_best_per_run(
                find_top_ancestors(cells, sample_keys, _required_top_k(fits)), fits
            )

        return propose


@dataclass(frozen=True)
class ExhaustiveSearch:
    """Find the best of all patterns using branch and bound."""

    def proposer(self, data: TrainingData) -> Proposer:
        def propose_without_pruning(fits: Sequence[Fit]) -> list[Row | None]:
            cells = data.scored_cells([fit.table for fit in fits])
            return _select_best_per_run(cells.short_patterns(), fits)

        def find_best(cells: Cells, fit: Fit) -> Row | None:
            known_df = create_small_df(cells.spark, fit.table.values, data.fields)
            last_gain = fit.table.patterns[-1].gain if fit.table.patterns else None
            gain_threshold = last_gain / 4 if last_gain else None
            return next(
                iter(
                    _branch_and_bound(
                        cells, fit.segments.rows, known_df, 1, gain_threshold
                    )
                ),
                None,
            )

        skip_pruning = data.count_cells() << len(data.fields) <= MAX_UNPRUNED_PATTERNS
        return (
            propose_without_pruning
            if skip_pruning
            else _make_per_run_proposer(data, find_best)
        )


@dataclass(frozen=True)
class BeamSearch:
    """Search wide tables by evaluating all short patterns, then refining the best of them.

    The result is at least as good as any pattern of up to ``exact_constants`` constants. While the
    best pattern reaches the current length limit, the top ``width`` candidates are extended by up
    to two more constants.
    """

    exact_constants: int = 2
    width: int = 8

    def proposer(self, data: TrainingData) -> Proposer:
        return _make_per_run_proposer(
            data, lambda cells, fit: self.best(cells, fit.table.values)
        )

    def best(self, cells: Cells, known_patterns: Sequence[tuple] = ()) -> Row | None:
        """Return the best scored pattern found, excluding ``known_patterns``."""
        features, best = cells.features, None
        parents, max_added = [(None,) * len(features)], self.exact_constants
        while True:
            scored_df = score_candidates(cells.refinements(parents, max_added))
            top_rows = _collect_top_candidates(
                scored_df, features, 4 * self.width + len(known_patterns) * len(parents)
            )
            candidate = _first_new_pattern(top_rows, features, known_patterns)
            if not best and not candidate and top_rows and max_added < len(features):
                # Every pattern this short is already in use, which only happens on tiny datasets.
                max_added += 1
                continue
            if not candidate or best and candidate["gain"] <= best["gain"] + TIE_MARGIN:
                return best
            best, values = candidate, _values(candidate, features)
            if any(
                _count_added_constants(parent, values) < max_added for parent in parents
            ):
                return best
            # Deduplicate by counts: patterns with equal counts nearly always match the same rows.
            pattern_by_counts: dict[tuple, tuple] = {}
            for row in top_rows:
                pattern_by_counts.setdefault(
                    _values(row, COUNT_COLUMNS), _values(row, features)
                )
            parents, max_added = list(pattern_by_counts.values())[: self.width], 2


def propose_pattern(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
    prefer: str = "low",
) -> DataFrame:
    """Return the next pattern that a sampled search would add, in ``to_ranked_frame`` format."""
    cells = scored_cells(df, patterns_df, features)
    candidates_df = cells.ancestors_of(
        residual_sample(df, patterns_df, features, sample_size, seed, [prefer])
    )
    new_candidates_df = exclude_known(
        score_candidates(candidates_df), patterns_df, features
    )
    return to_ranked_frame(
        cells, _collect_top_candidates(new_candidates_df, features, 1)
    )


def find_best_patterns(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return the exact top ``k`` patterns not in ``patterns_df``, in ``to_ranked_frame`` format."""
    with scored_cells(df, patterns_df, features).persisted() as cells:
        return to_ranked_frame(
            cells, _branch_and_bound(cells, df.count(), patterns_df, k)
        )


def to_ranked_frame(cells: Cells, top_rows: Sequence[Row]) -> DataFrame:
    """Convert search results to a DataFrame of features, four scores and a 1-based ``position``."""
    score_fields = StructType.fromDDL(
        "support long, observation double, multiplier double, gain double"
    )
    schema = StructType([*cells.fields, *score_fields])
    ranked_rows = [
        (*_values(row, schema.names), position)
        for position, row in enumerate(top_rows, start=1)
    ]
    return create_small_df(cells.spark, ranked_rows, schema.add("position", "integer"))


def rank_with_ties(
    candidates: Sequence[Row], features: Sequence[str], gain_col: str = "gain"
) -> list[Row]:
    """Rank a small list of scored candidates so that patterns matching the same rows always tie.

    Their estimates are summed in different orders, and on large datasets the floating-point error
    alone can exceed the precision at which gains are compared.
    """
    candidates_by_counts = defaultdict(list)
    for row in candidates:
        candidates_by_counts[_values(row, COUNT_COLUMNS)].append(row)

    def sort_key(row: Row) -> tuple:
        shared_gain = max(
            other[gain_col]
            for other in candidates_by_counts[_values(row, COUNT_COLUMNS)]
            if math.isclose(other["sum_q"], row["sum_q"], rel_tol=1e-10)
        )
        values = _values(row, features)
        wildcards_last = [(value is None, value) for value in values]
        return -round(shared_gain, TIE_DECIMALS), -values.count(None), wildcards_last

    return sorted(candidates, key=sort_key)


def _branch_and_bound(
    cells: Cells,
    row_count: int,
    known_df: DataFrame,
    k: int,
    gain_threshold: float | None = None,
) -> list[Row]:
    """Return the exact top ``k`` patterns that are not in ``known_df``.

    ``gain_threshold`` is an initial estimate of the k-th best gain. Each pass finds every pattern
    whose gain reaches it, so the result is final once ``k`` do. A poor estimate only costs time:
    the threshold is lowered, eventually to 0, where nothing is pruned. If it is omitted, the best
    patterns of up to two constants give a true lower bound, and one pass is enough.
    """

    def collect_top_new(scored_df: DataFrame, gain_col: str = "gain") -> list[Row]:
        return _collect_top_candidates(
            exclude_known(scored_df, known_df, cells.features),
            cells.features,
            k,
            gain_col,
        )

    def get_kth_gain(top_rows: Sequence[Row]) -> float:
        return min(row["gain"] for row in top_rows) if len(top_rows) == k else 0

    if gain_threshold is None:
        gain_threshold = (
            0.99
            * get_kth_gain(collect_top_new(score_candidates(cells.short_patterns(2))))
            - TIE_MARGIN
        )
    while row_count and gain_threshold > 0:
        uncovered_bound_expr = (
            f"{number(gain_threshold / row_count)} * ({row_count}L - _covered)"
        )
        is_saturated_expr = "estimate = 0 OR estimate > 1 - 1e-9"
        bounded_df = score_candidates(
            cells.promising_patterns(gain_threshold / row_count)
        ).selectExpr(
            "*",
            f"CASE WHEN _covered = {row_count}L THEN gain WHEN {is_saturated_expr} THEN {number(math.inf)}"
            f" ELSE gain + {uncovered_bound_expr} + {number(TIE_MARGIN)} END AS _bound",
        )
        with persisted(bounded_df):
            top_rows = collect_top_new(bounded_df, "_bound")
            if any(
                row["_covered"] < row_count and row["_bound"] >= gain_threshold
                for row in top_rows
            ):
                # A top candidate was pruned in some block, so recompute exact measures.
                candidates_df = bounded_df.filter(f"_bound >= {number(gain_threshold)}")
                top_rows = collect_top_new(
                    score_candidates(cells.measure(candidates_df))
                )
        if get_kth_gain(top_rows) >= gain_threshold + TIE_MARGIN:
            return top_rows
        gain_threshold = max(0.9 * get_kth_gain(top_rows), gain_threshold / 16) - 1
    return collect_top_new(score_candidates(cells.short_patterns()))


def _make_per_run_proposer(
    data: TrainingData, find_best: Callable[[Cells, Fit], Row | None]
) -> Proposer:
    def propose(fits: Sequence[Fit]) -> list[Row | None]:
        tables = [fit.table for fit in fits]
        return [
            find_best(data.scored_cells(tables, only=run), fit)
            for run, fit in enumerate(fits)
        ]

    return propose


def _select_best_per_run(
    candidates_df: DataFrame, fits: Sequence[Fit]
) -> list[Row | None]:
    """Return each run's best candidate that is not already in its table."""
    features = fits[0].table.fields.names
    scored_df = score_candidates(candidates_df)
    k = _required_top_k(fits)
    if len(fits) == 1:
        return [
            _first_new_pattern(
                _collect_top_candidates(scored_df, features, k),
                features,
                fits[0].table.values,
            )
        ]
    rows_by_run: list[list[Row]] = [[] for _ in fits]
    for row in top_k(
        scored_df, gain_order(features), _padded_fetch_limit(k), [RUN_COLUMN]
    ).collect():
        rows_by_run[row[RUN_COLUMN]].append(row)
    top_rows_by_run = (
        _resolve_top_k(rows, scored_df, f"{RUN_COLUMN} = {run}", features, k)
        for run, rows in enumerate(rows_by_run)
    )
    return [
        _first_new_pattern(rows, features, fit.table.values)
        for rows, fit in zip(top_rows_by_run, fits)
    ]


def _required_top_k(fits: Sequence[Fit]) -> int:
    return 1 + max(len(fit.table) for fit in fits)


def _collect_top_candidates(
    scored_df: DataFrame, features: Sequence[str], k: int, gain_col: str = "gain"
) -> list[Row]:
    collected_rows = global_top_k(
        scored_df, gain_order(features, gain_col), _padded_fetch_limit(k)
    ).collect()
    return _resolve_top_k(collected_rows, scored_df, "true", features, k, gain_col)


def _resolve_top_k(
    collected_rows: list[Row],
    scored_df: DataFrame,
    predicate: str,
    features: Sequence[str],
    k: int,
    gain_col: str = "gain",
) -> list[Row]:
    """Return the top ``k`` candidates matching ``predicate``, given the top rows collected so far.

    If even the last collected row ties with the k-th, the tie may be arbitrarily large. Spark then
    removes the floating-point differences between tied gains and ranks the tied candidates, so
    only a few rows are collected to the driver.
    """
    limit = _padded_fetch_limit(k)
    gains = sorted((row[gain_col] for row in collected_rows), reverse=True)
    if len(gains) == limit and gains[k - 1] - gains[-1] < TIE_MARGIN + 1e-9 * gains[-1]:
        tolerance = TIE_MARGIN + 1e-9 * gains[-1]
        low = gains[k - 1] - tolerance
        high = gains[k - 1] + tolerance
        tied_df = scored_df.filter(
            f"{predicate} AND {gain_col} BETWEEN {number(low)} AND {number(high)}"
        )
        shared_gain_df = tied_df.join(
            aggregate(tied_df, COUNT_COLUMNS, f"max({gain_col}) AS _shared"),
            list(COUNT_COLUMNS),
        )
        ranked_df = global_top_k(shared_gain_df, gain_order(features, "_shared"), limit)
        ranked_df = ranked_df.drop(gain_col).withColumnRenamed("_shared", gain_col)
        collected_rows = [
            row for row in collected_rows if row[gain_col] > high
        ] + ranked_df.collect()
    return rank_with_ties(collected_rows, features, gain_col)[:k]


def _padded_fetch_limit(k: int) -> int:
    """Return a padded limit that rarely changes as a table grows, so Spark reuses generated code."""
    return _EXTRA_CANDIDATES * (k // _EXTRA_CANDIDATES + 2)


def _count_added_constants(parent: tuple, pattern: tuple) -> float:
    """Count the constants a pattern adds to a parent, or return infinity if it is no refinement."""
    if any(old is not None and old != new for old, new in zip(parent, pattern)):
        return math.inf
    return parent.count(None) - pattern.count(None)


def _first_new_pattern(
    rows: Iterable[Row], features: Sequence[str], known_patterns: Sequence[tuple]
) -> Row | None:
    # Compare by repr, because NaN is a category here and must equal itself.
    known_reprs = set(map(repr, known_patterns))
    return next(
        (row for row in rows if repr(_values(row, features)) not in known_reprs), None
    )


def _values(row: Row, columns: Sequence[str]) -> tuple:
    return tuple(row[name] for name in columns)
