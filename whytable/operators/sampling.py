"""Sample rows by residual to guide the pattern search.

Rows are ordered by ``|p-q| / (1-u)``, where ``u`` is a deterministic uniform draw. Preferring
``low`` keys selects the best-explained rows. Preferring ``high`` keys samples in proportion to the
residual, which captures rare errors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, LongType, StringType

from whytable.cluster import create_small_df, repartition_if_few_splits
from whytable.columns import RUN_COLUMN, get_nullable_schema
from whytable.functions.information import logistic2
from whytable.functions.patterns import nulls_last_sort_keys
from whytable.functions.sampling import (
    HASH_DIGITS,
    HASH_RANGE,
    hash_prefix,
    sample_key,
    hash_to_uniform,
)
from whytable.functions.sql_text import (
    array_literal,
    prevent_inlining,
    quote_identifiers,
    text,
)
from whytable.operators.bitmap import Signature
from whytable.operators.fitting import Fit
from whytable.operators.relational import global_top_k, top_k
from whytable.operators.scoring import estimate
from whytable.operators.segments import compute_segments
from whytable.operators.table import PatternTable, TableTooLongError

SAMPLE_SIZE = 100
DIRECTIONS = ("low", "high")

_POOL_ROWS_PER_TASK = 500_000


def residual_sample(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    directions: Sequence[str] = ("low",),
) -> DataFrame:
    """Sample ``size`` rows per ``direction``, using residuals from the stored patterns.

    Each row includes its 1-based ``position``, ``id``, features and ``sample_key``.
    """
    columns = ["id", *features, "sample_key"]
    try:
        table = PatternTable.from_frame(patterns_df, features)
    except TableTooLongError:
        key_expr = sample_key("p", "q", hash_to_uniform(hash_prefix(str(seed), "id")))
        keyed_df = estimate(df, patterns_df, features).selectExpr(
            "*", f"{key_expr} AS sample_key"
        )
        sample_dfs = (
            top_k(keyed_df, sample_sort_keys(direction, features), size).selectExpr(
                f"{text(direction)} AS direction",
                "position",
                *quote_identifiers(columns),
            )
            for direction in directions
        )
        return reduce(DataFrame.union, sample_dfs)

    def add_run_id(input_df: DataFrame) -> DataFrame:
        return input_df.selectExpr("*", f"0 AS {RUN_COLUMN}")

    fits = [Fit(table, compute_segments(df, table))]
    records = []
    for direction in directions:
        sampler = ResidualSampler(df, size, [seed], direction, add_run_id)
        for position, row in enumerate(sampler.draw(fits), start=1):
            records.append((direction, position, *(row[name] for name in columns)))
    template_df = df.selectExpr(
        "*", "'' AS direction", "0 AS position", "0D AS sample_key"
    )
    schema = get_nullable_schema(template_df, ["direction", "position", *columns])
    return create_small_df(df.sparkSession, records, schema)


class ResidualSampler:
    """Draws the residual sample of every run without ranking, or even hashing, most rows.

    The segments provide the residual distribution, from which it derives a cutoff that slightly
    more than ``size`` keys will pass. Usually only rows with an extreme draw can pass. These are
    cached for later samples in a *pool* that grows with the square root of the row count. If the
    pool or cutoff could miss a row, it falls back to a full scan, so the sample is always exact.

    ``per_run`` adds ``RUN_COLUMN`` and ``p`` to the rows. ``keep``, if given, caches the pool.
    """

    def __init__(
        self,
        df: DataFrame,
        size: int,
        seeds: Sequence[int],
        prefer: str,
        per_run: Callable[[DataFrame], DataFrame],
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._rows = df
        self._size = size
        self._prefer = prefer
        self._per_run, self._keep = per_run, keep
        self._low = prefer == "low"
        # If all runs share a seed, each row only needs to be hashed once.
        self._same_draws = len(set(seeds)) == 1
        seed_expr = (
            str(seeds[0])
            if self._same_draws
            else f"{array_literal(seeds, LongType())}[{RUN_COLUMN}]"
        )
        self._digits = hash_prefix(seed_expr, "id")
        # Oversample by five standard deviations.
        self._aim = size + 5 * math.sqrt(size) + 10
        self._no_cut = math.inf if self._low else 0.0
        self._pool: DataFrame | None = None

    def draw(self, fits: Sequence[Fit]) -> list[Row]:
        """Sample rows for each run's current pattern table. Rows are sorted if there is one run."""
        cutoffs, fractions = zip(*map(self._cut_off, fits))
        row_counts = [fit.segments.rows for fit in fits]
        pool_fractions = [
            min(1.0, 4 * math.sqrt(self._aim / max(count, 1))) for count in row_counts
        ]
        if self._keep and all(
            required <= available
            for required, available in zip(fractions, pool_fractions)
        ):
            if self._pool is None:
                num_partitions = (
                    int(np.dot(pool_fractions, row_counts)) // _POOL_ROWS_PER_TASK + 1
                )
                self._pool = self._keep(
                    self._extreme_draws(pool_fractions).repartition(num_partitions)
                )
            source_df = self._pool
        else:
            source_df = (
                self._per_run(self._rows)
                if self._low
                else self._extreme_draws(fractions)
            )
        sampled_rows = self._take(source_df, fits, cutoffs)
        if len(sampled_rows) == sum(min(self._size, count) for count in row_counts):
            return sampled_rows
        return self._take(self._per_run(self._rows), fits, [self._no_cut] * len(fits))

    def _cut_off(self, fit: Fit) -> tuple[float, float]:
        """Return a key cutoff that about ``_aim`` rows pass and the fraction of draws they fall in."""
        histogram = fit.segments.residuals(fit.table.multipliers)
        if histogram is None or fit.segments.rows <= self._aim:
            return self._no_cut, 1.0
        order = np.argsort(histogram[0] if self._low else -histogram[0])
        residuals, counts = (values[order] for values in histogram)
        cum_counts = np.concatenate([[0], counts.cumsum()])
        cum_residuals = np.concatenate([[0], (counts * residuals).cumsum()])
        # A residual r passes cutoff c with probability 1 - r/c for "low" and r/c for "high".
        if self._low:
            above_target = cum_counts > self._aim
            cutoff = (
                cum_residuals[above_target] / (cum_counts[above_target] - self._aim)
            ).min()
            fraction = 1 - (residuals[0] - 1e-14) / cutoff if cutoff > 0 else 1.0
        else:
            below_target = cum_counts < self._aim
            cutoff = (
                (cum_residuals[-1] - cum_residuals[below_target])
                / (self._aim - cum_counts[below_target])
            ).min()
            fraction = (residuals[0] + 1e-14) / cutoff if cutoff > 0 else 1.0
        return float(cutoff), min(1.0, 1.01 * fraction)

    @cached_property
    def _rows_to_hash(self) -> DataFrame:
        return repartition_if_few_splits(self._rows, "id")

    def _extreme_draws(self, fractions: Sequence[float]) -> DataFrame:
        """Return the rows whose ``_draw`` is in the preferred tail, sized by each run's fraction."""

        def to_hash_threshold(fraction: float) -> str:
            width = math.ceil(fraction * HASH_RANGE)
            return f"{width - 1 if self._low else HASH_RANGE - width:0{HASH_DIGITS}x}"

        def filter_by_hash(df: DataFrame, threshold_expr: str) -> DataFrame:
            hashed_df = df.selectExpr(
                "*", f"{prevent_inlining(self._digits)} AS _digits"
            )
            tail_df = hashed_df.filter(self._within("_digits", threshold_expr))
            return tail_df.selectExpr(
                "* EXCEPT (_digits)", f"{hash_to_uniform('_digits')} AS _draw"
            )

        source_df = self._rows_to_hash
        if self._same_draws:
            return self._per_run(
                filter_by_hash(source_df, text(to_hash_threshold(max(fractions))))
            )
        thresholds_expr = array_literal(map(to_hash_threshold, fractions), StringType())
        return filter_by_hash(
            self._per_run(source_df), f"{thresholds_expr}[{RUN_COLUMN}]"
        )

    def _take(
        self, df: DataFrame, fits: Sequence[Fit], cutoffs: Sequence[float]
    ) -> list[Row]:
        fields = fits[0].table.fields
        cutoff_expr = f"{array_literal(cutoffs, DoubleType())}[{RUN_COLUMN}]"
        draw_expr = "_draw" if "_draw" in df.columns else hash_to_uniform(self._digits)
        signature = Signature(fields, [fit.table.values for fit in fits], RUN_COLUMN)
        estimate_expr = logistic2(
            signature.log_odds([fit.table.multipliers for fit in fits])
        )
        scored_df = signature.tag(df).selectExpr(
            "*", f"{prevent_inlining(estimate_expr)} AS q"
        )
        if self._low:
            # The residual is a lower bound on the key, so most rows can be dropped before hashing.
            scored_df = scored_df.filter(f"abs(p - q) <= {cutoff_expr}")
        key_expr = f"{prevent_inlining(sample_key('p', 'q', draw_expr))} AS sample_key"
        keyed_df = scored_df.selectExpr(
            RUN_COLUMN, "id", *quote_identifiers(fields.names), key_expr
        )
        candidates_df = keyed_df.filter(self._within("sample_key", cutoff_expr))
        sort_keys = sample_sort_keys(self._prefer, fields.names)
        if len(fits) == 1:
            return global_top_k(candidates_df, sort_keys, self._size).collect()
        return top_k(candidates_df, sort_keys, self._size, [RUN_COLUMN]).collect()

    def _within(self, value_expr: str, threshold_expr: str) -> str:
        return f"{value_expr} {'<=' if self._low else '>='} {threshold_expr}"


def sample_sort_keys(prefer: str, features: Sequence[str]) -> list[str]:
    """Return the sample's sort keys, breaking ties by lowest id and then by feature values."""
    if prefer not in DIRECTIONS:
        raise ValueError(f"prefer must be one of {DIRECTIONS}, not {prefer!r}")
    key_expr = "sample_key" if prefer == "low" else "-sample_key"
    return [key_expr, "id", *nulls_last_sort_keys(quote_identifiers(features))]
