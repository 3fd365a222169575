"""Learn one pattern table per group, processing any number of groups in the same Spark jobs.

Small groups are shuffled once and learned without splitting by ``small_groups``. Tables for large
groups are held in a DataFrame with one row per group, which is joined to their stored rows and
cells. Adding a pattern samples rows per group, aggregates measures for the samples' ancestors in
*slices* (hash buckets with a bounded number of cells), selects the best candidate per group, and
refits on the executors from each group's segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.columns import COUNT_COLUMNS, MEASURE_COLUMNS, get_nullable_schema
from whytable.functions.information import TIE_DECIMALS, TIE_MARGIN, logistic2
from whytable.functions.patterns import matches
from whytable.functions.sampling import hash_prefix, sample_key, hash_to_uniform
from whytable.functions.sql_text import (
    array_literal,
    combine,
    prevent_inlining,
    quote_identifiers,
    struct_of,
)
from whytable.functions.vectors import divergence
from whytable.operators.blocks import PART, partition_and_sort_groups
from whytable.operators.candidates import gain_order, score_candidates
from whytable.operators.cells import Cells
from whytable.operators.combiner import partial_cube
from whytable.operators.group_fitting import fit_in_tasks
from whytable.operators.learning import Learner
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    count_outcomes,
    null_safe_join,
    top_k,
)
from whytable.operators.sampling import sample_sort_keys
from whytable.operators.search import SampledSearch
from whytable.operators.small_groups import MAX_GROUP_ANCESTORS, explain_small_groups
from whytable.sources.workspace import Workspace, materialise

# Row count at which a group is considered large, and the approximate number of cells per slice.
ROWS_PER_SLICE = 20_000

# Broadcast the large groups' tables up to this many groups; above it, use a shuffle join.
MAX_BROADCAST_GROUPS = 50_000

# This many patterns plus the root form at most 65,536 segments, which a single task can fit.
MAX_GROUP_PATTERNS = 15

# Floating-point error grows with the gain, so compare large gains to this many significant digits.
_GAIN_DIGITS = 11

_EACH_SLICE = "explode(sequence(0L, _slices - 1)) AS _slice"


def explain_groups(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    learner: Learner = Learner(),
) -> DataFrame:
    """Learn one table per group of prepared rows. The learner must use a ``SampledSearch``."""
    if (
        not isinstance(learner.search, SampledSearch)
        or learner.max_patterns > MAX_GROUP_PATTERNS
    ):
        raise ValueError(
            f"groups learn up to {MAX_GROUP_PATTERNS} patterns by a SampledSearch"
        )
    with Workspace(df.sparkSession) as workspace:
        size_threshold = min(ROWS_PER_SLICE, MAX_GROUP_ANCESTORS >> len(features))
        large_groups_df = workspace.store(
            aggregate(df, by, "count(*) AS _rows").filter(f"_rows >= {size_threshold}")
        )
        num_large_groups = large_groups_df.count()
        small_groups_df = null_safe_join(
            df, _broadcast_if_small(large_groups_df, num_large_groups), by, "anti"
        )
        result_df = explain_small_groups(small_groups_df, features, by, learner)
        if num_large_groups:
            groups = _SlicedGroups(
                df, large_groups_df, num_large_groups, features, by, learner, workspace
            )
            result_df = result_df.union(groups.learned())
        return materialise(result_df)


class _SlicedGroups:
    """Holds the large groups' rows and cells, and learns their tables by extending and refitting.

    Each table is one DataFrame row with the group keys, ``_slices``, and the arrays ``_patterns``,
    ``_multipliers``, ``_gains`` and ``_losses``.
    """

    def __init__(
        self,
        df: DataFrame,
        sizes: DataFrame,
        num_groups: int,
        features: Sequence[str],
        by: Sequence[str],
        learner: Learner,
        workspace: Workspace,
    ):
        self._features = features
        self._by = by
        self._learner = learner
        self._count, self._work = num_groups, workspace
        search = learner.search
        draw_expr = f"{hash_to_uniform(hash_prefix(str(search.seed), 'id'))} AS _draw"
        group_rows_df = self._beside(
            df.select(*quote_identifiers([*by, "id", *features, "p"])), sizes
        )
        self.rows = workspace.store(group_rows_df.selectExpr("*", draw_expr))
        distance = "_draw" if search.prefer == "low" else "1 - _draw"
        self.pool = workspace.store(
            self.rows.filter(f"{distance} <= sqrt({search.size} / _rows)")
        )
        self.cells = workspace.store(count_outcomes(self.rows, [*by, *features]))
        slice_counts_df = aggregate(
            self.cells, by, f"count(*) div {ROWS_PER_SLICE} + 1 AS _slices"
        )
        root_expr = array_literal(
            [[None] * len(features)], get_nullable_schema(df, features)
        )
        self.roots = slice_counts_df.selectExpr(
            "*",
            f"{root_expr} AS _patterns",
            "array(0D) AS _multipliers",
            "array(0D) AS _gains",
            "array() AS _losses",
        )
        self._matched = [
            _matches_pattern_at(i, features) for i in range(learner.max_patterns + 1)
        ]
        terms = (
            f"if({predicate}, _multiplier{i}, 0D)"
            for i, predicate in enumerate(self._matched)
        )
        self._q = logistic2(combine("+", terms))

    def learned(self) -> DataFrame:
        """Learn every group's table and return one row per group and pattern."""
        tables = self._work.store(self.fitted(self.roots))
        for _ in range(self._learner.max_patterns):
            extended_df = self._work.store(self.extended(tables), replacing=tables)
            tables = self._work.store(self.fitted(extended_df), replacing=extended_df)
        exploded_df = tables.selectExpr("*", "posexplode(_patterns) AS (_i, _pattern)")
        stat_columns = ("support", "observation", "multiplier")
        return exploded_df.selectExpr(
            *quote_identifiers(self._by),
            "bigint(_i) AS pattern_id",
            "_pattern.*",
            *(f"_fit.{name}[_i] AS {name}" for name in stat_columns),
            "_gains[_i] AS gain",
            "_losses[_i] AS kl",
        )

    def fitted(self, tables: DataFrame) -> DataFrame:
        """Refit the tables, adding ``_fit`` and recording the loss for any newly added pattern."""
        bitmask = combine(
            "+",
            (
                f"if({predicate}, {1 << i}, 0)"
                for i, predicate in enumerate(self._matched)
            ),
        )
        signatures_df = self._modelled(self.cells, tables).selectExpr(
            "*", f"{bitmask} AS _signature"
        )
        positions = f"filter(sequence(0, {len(self._matched)}), _i -> getbit(_signature, _i) = 1)"
        segments_df = sum_by_key(
            signatures_df, [*self._by, "_signature"], COUNT_COLUMNS
        )
        segments_df = segments_df.selectExpr("*", f"{positions} AS _positions")
        stopping_criteria = self._learner.threshold, self._learner.max_steps
        losses_expr = "slice(array_append(_losses, _fit.loss), 1, size(_patterns))"
        return fit_in_tasks(
            segments_df, tables, self._by, *stopping_criteria
        ).withColumns(
            {"_multipliers": expr("_fit.multiplier"), "_losses": expr(losses_expr)}
        )

    def extended(self, tables: DataFrame) -> DataFrame:
        """Append the best unused candidate pattern, if any, to each table."""
        features, by = self._features, self._by
        existing_df = tables.selectExpr(*quote_identifiers(by), "inline(_patterns)")
        unused_df = null_safe_join(
            self._candidates(tables), existing_df, [*by, *features], "anti"
        )
        precision = (
            f"pow(10, greatest(ceil(log10(gain)) - {_GAIN_DIGITS}, {-TIE_DECIMALS}))"
        )
        scored_df = score_candidates(unused_df).selectExpr(
            "*", f"rint(gain / {precision}) * {precision} AS _level"
        )
        best_df = top_k(scored_df, gain_order(features, "_level"), 1, by).selectExpr(
            *quote_identifiers(by),
            f"{struct_of(features)} AS _pattern",
            "multiplier",
            "gain",
        )
        append_columns = {
            "_patterns": "_pattern",
            "_multipliers": "multiplier",
            "_gains": "gain",
        }
        return null_safe_join(tables, best_df, by, "left").selectExpr(
            *quote_identifiers([*by, "_slices", "_losses"]),
            *(
                f"array_compact({array_col} || array({value_col})) AS {array_col}"
                for array_col, value_col in append_columns.items()
            ),
        )

    def _candidates(self, tables: DataFrame) -> DataFrame:
        """Aggregate measures for the samples' ancestors, pruning those a task can rule out."""
        features, by = self._features, self._by
        keys = quote_identifiers([*by, *features, "_slices"])
        scored_df = self._modelled(self.cells, tables).selectExpr(
            *keys, *COUNT_COLUMNS, f"{self._q} AS q"
        )
        slice_expr = f"pmod(xxhash64({', '.join(quote_identifiers(features))}), _slices) AS _slice"
        cells_df = scored_df.selectExpr(
            *keys, slice_expr, *COUNT_COLUMNS, "support * q AS sum_q", "0L AS probes"
        )
        probes_df = self._sample(tables, scored_df).selectExpr(
            *keys, _EACH_SLICE, "0", "0", "0", "1"
        )
        partitioned_df = partition_and_sort_groups(
            cells_df.union(probes_df), [*by, "_slice"]
        )
        num_candidates = len(self._matched)

        def aggregate_block(block: pa.Table) -> Iterator[pa.Table]:
            sum_columns = [*MEASURE_COLUMNS, "probes"]
            group_keys = [*by, PART, "_slices"]
            for table in partial_cube(
                block, features, sum_columns, group_keys, lambda s: s["probes"] > 0
            ):
                yield _prune_to_top_k(
                    table.filter(table["support"].to_numpy() > 0), num_candidates
                )

        return Cells.of(partitioned_df, features, by=by).combine(
            aggregate_block, together=PART
        )

    def _sample(self, tables: DataFrame, scored_df: DataFrame) -> DataFrame:
        """Return each group's exact residual sample, sorting only a small subset of its rows.

        Sampling the pool alone gives an upper bound on the sort key of any sampled row. Most rows
        exceed that cutoff even with the group's best-case residual and are dropped before scoring.
        """
        features = self._features
        by = self._by
        search = self._learner.search
        sort_keys = sample_sort_keys(search.prefer, features)
        sign = 1 if search.prefer == "low" else -1

        def with_sample_key(df: DataFrame) -> DataFrame:
            key_expr = (
                f"{prevent_inlining(sample_key('p', self._q, '_draw'))} AS sample_key"
            )
            columns = quote_identifiers([*df.columns, "_slices"])
            return self._modelled(df, tables).selectExpr(*columns, key_expr)

        last_sampled_df = top_k(
            with_sample_key(self.pool), sort_keys, search.size, by
        ).filter(f"position = {search.size}")
        cutoffs_df = last_sampled_df.selectExpr(
            *quote_identifiers(by), f"{sort_keys[0]} AS _cutoff"
        )
        residuals = f"if(sum_p > 0, 1 - q, NULL) * {sign}, if(sum_p < support, q, NULL) * {sign}"
        min_residuals_df = aggregate(
            scored_df, by, f"min(least({residuals})) AS _residual"
        )
        with_bounds_df = self._beside(
            self.rows, null_safe_join(min_residuals_df, cutoffs_df, by, "left")
        )
        prefiltered_df = with_bounds_df.filter(
            "(_residual / (1 - _draw) > _cutoff) IS NOT TRUE"
        )
        eligible_df = with_sample_key(prefiltered_df).filter(
            f"({sort_keys[0]} > _cutoff) IS NOT TRUE"
        )
        return top_k(eligible_df, sort_keys, search.size, by)

    def _modelled(self, frame: DataFrame, tables: DataFrame) -> DataFrame:
        """Join each row to its table as flat columns, which are much faster to read than arrays."""
        model_exprs = quote_identifiers([*self._by, "_slices"])
        for i in range(len(self._matched)):
            columns = enumerate(quote_identifiers(self._features))
            model_exprs += [
                f"get(_patterns, {i}).{column} AS _value{i}_{j}"
                for j, column in columns
            ]
            model_exprs.append(f"get(_multipliers, {i}) AS _multiplier{i}")
        return self._beside(frame, tables.selectExpr(*model_exprs))

    def _beside(self, frame: DataFrame, groups_df: DataFrame) -> DataFrame:
        return null_safe_join(
            frame, _broadcast_if_small(groups_df, self._count), self._by, "inner"
        )


def _broadcast_if_small(groups_df: DataFrame, num_groups: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame with one row per group if it is small enough."""
    return (
        groups_df.hint("broadcast") if num_groups <= MAX_BROADCAST_GROUPS else groups_df
    )


def _matches_pattern_at(position: int, features: Sequence[str]) -> str:
    """Build a SQL predicate checking that a row's table has a matching pattern at ``position``."""
    columns = quote_identifiers(features)
    pattern = [f"_value{position}_{j}" for j in range(len(columns))]
    return f"_multiplier{position} IS NOT NULL AND {matches(pattern, columns)}"


def _prune_to_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Prune single-slice groups to their top ``k`` patterns by gain, including ties."""
    support, sum_p, sum_q = (candidates[name].to_numpy() for name in MEASURE_COLUMNS)
    gains = divergence(support, sum_p / support, sum_q / support)
    part_ids = candidates[PART].to_numpy()
    order = np.lexsort((-gains, part_ids))
    starts, ends = (
        np.searchsorted(part_ids[order], part_ids, side) for side in ("left", "right")
    )
    min_gains = gains[order[np.minimum(starts + k, ends) - 1]] - TIE_MARGIN
    min_gains -= np.abs(min_gains) * 10.0 ** (1 - _GAIN_DIGITS)
    return candidates.filter(
        (gains >= min_gains) | (candidates["_slices"].to_numpy() > 1)
    )
