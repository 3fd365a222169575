"""Test pattern significance against the best gain an exhaustive search finds on random outcomes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from whytable.cluster import repartition_if_few_splits
from whytable.functions import vectors
from whytable.functions.information import TIE_DECIMALS, divergence
from whytable.functions.patterns import constants
from whytable.functions.sampling import HASH_DIGITS, HASH_RANGE, hash_prefix
from whytable.functions.sql_text import (
    array_literal,
    number,
    quote_identifier,
    quote_identifiers,
)
from whytable.operators.blocks import (
    PART,
    partition_and_sort_groups,
    map_blocks,
    split_block,
)
from whytable.operators.combiner import partial_cube
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    null_safe_join,
    sort_by_cardinality,
)
from whytable.operators.scoring import with_support
from whytable.sources.workspace import Workspace

# Maximum number of cells in a pattern whose refinements are searched by a single task.
MAX_BRANCH_CELLS = 50_000

# Patterns over the cell limit are broadcast if there are at most this many.
_MAX_BROADCAST_BRANCHES = 100_000

# Small branches are searched in batches of roughly this many cells.
_CELLS_PER_BATCH = 20_000


def pattern_significance(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], num_draws: int = 19
) -> DataFrame:
    """Run a Monte Carlo test on each pattern that has a constant and matches a row.

    ``gain`` is the pattern's divergence from the overall rate. Each draw replaces the outcomes with
    Bernoulli samples at that rate. The pattern's *null gain* in that draw is the best gain of any
    pattern with at most as many constants, which corrects for the search that found the pattern.
    ``chance_gain`` is the mean null gain, and ``p_value`` is based on how many null gains are at
    least as large as ``gain``.
    """
    base_rate = df.selectExpr("avg(p)").first()[0] or 0
    null_gains_expr = array_literal(
        _simulate_best_gains(df, features, base_rate, num_draws).tolist(),
        ArrayType(DoubleType()),
    )
    length_expr = constants(quote_identifiers(features))
    gain_expr = divergence("support", "observation", number(base_rate))
    return (
        with_support(df, patterns_df, features)
        .filter(f"support > 0 AND {length_expr} > 0")
        .selectExpr(
            "pattern_id",
            "support",
            "observation",
            f"round({gain_expr}, {TIE_DECIMALS}) AS gain",
            f"{null_gains_expr}[{length_expr}] AS _rivals",
        )
        .selectExpr(
            "* EXCEPT (_rivals)",
            f"aggregate(_rivals, 0D, (total, rival) -> total + rival) / {num_draws} AS chance_gain",
            f"(1D + size(filter(_rivals, rival -> rival >= gain))) / {num_draws + 1} AS p_value",
        )
    )


def _simulate_best_gains(
    df: DataFrame, features: Sequence[str], base_rate: float, num_draws: int
) -> np.ndarray:
    """Return the best gain by maximum number of constants and by draw, using one shared search.

    Fixing a feature or leaving it as a wildcard splits the patterns into *branches*, each with its
    own cells. A task evaluates a small branch completely and returns only its best gains, so no
    patterns are shuffled. Large branches are split again on the next feature.
    """
    draw_cols = [f"_ones{seed}" for seed in range(1, num_draws + 1)]
    count_exprs = (
        f"count_if({_bernoulli_draw(seed, base_rate)}) AS {name}"
        for seed, name in enumerate(draw_cols, 1)
    )
    counts_df = aggregate(
        repartition_if_few_splits(df, "id"),
        features,
        "count(*) AS support",
        *count_exprs,
    )
    best_gains = np.zeros((len(features) + 1, num_draws))
    with Workspace(df.sparkSession) as workspace:
        cells_df = workspace.store(counts_df)
        means = cells_df.selectExpr(
            *(f"sum({name}) / sum(support)" for name in draw_cols)
        ).first()
        rates = {name: mean or 0.0 for name, mean in zip(draw_cols, means)}
        sorted_features = sort_by_cardinality(cells_df, features)
        for depth, feature in enumerate(sorted_features, start=1):
            branch_keys, column = sorted_features[:depth], quote_identifier(feature)
            rollup_df = sum_by_key(
                cells_df, [f for f in features if f != feature], ["support", *draw_cols]
            )
            rollup_df = workspace.store(rollup_df.filter("support > 0"))
            wildcard_exprs = (
                "NULL" if name == column else name
                for name in quote_identifiers(cells_df.columns)
            )
            cells_df = cells_df.filter(f"{column} IS NOT NULL").union(
                rollup_df.selectExpr(*wildcard_exprs)
            )
            branch_sizes_df = aggregate(cells_df, branch_keys, "count(*) AS _cells")
            large_branches_df = workspace.store(
                branch_sizes_df.filter(f"_cells > {MAX_BRANCH_CELLS}")
            )
            num_large = large_branches_df.count()
            large_branches_df = (
                large_branches_df.hint("broadcast")
                if num_large <= _MAX_BROADCAST_BRANCHES
                else large_branches_df
            )
            small_branches_df = null_safe_join(
                cells_df, large_branches_df, branch_keys, "anti"
            )
            for length, draw, gain in _best_gains_in_branches(
                small_branches_df, branch_keys, sorted_features[depth:], rates
            ).collect():
                best_gains[length, draw] = max(best_gains[length, draw], gain)
            if not num_large:
                break
            cells_df = workspace.store(
                null_safe_join(cells_df, large_branches_df, branch_keys, "semi")
            )
    return np.maximum.accumulate(best_gains)


def _bernoulli_draw(seed: int, rate: float) -> str:
    """Build a SQL predicate that is true when a row's uniform draw is below ``rate``.

    The hex digits are compared as strings to avoid parsing them.
    """
    max_hash = math.ceil(rate * HASH_RANGE) - 1
    return (
        f"{hash_prefix(str(seed), 'id')} <= '{max_hash:0{HASH_DIGITS}x}'"
        if rate
        else "false"
    )


def _best_gains_in_branches(
    cells_df: DataFrame,
    branch_keys: Sequence[str],
    remaining_features: Sequence[str],
    rates: Mapping[str, float],
) -> DataFrame:
    """Find the best ``gain`` per number of ``constants`` and ``draw`` in branches of bounded size.

    Patterns that cannot beat a single-constant pattern do not affect the result and are pruned.
    """
    measure_cols = ["support", *rates]

    def search_block(block: pa.Table) -> Iterator[pa.Table]:
        best_gains = np.zeros(
            (len(rates), len(branch_keys) + len(remaining_features) + 1)
        )

        def update_best_gains(patterns: pa.Table) -> None:
            feature_arrays = patterns.drop_columns(measure_cols).columns
            lengths = sum(column.is_valid().to_numpy() for column in feature_arrays)
            support = patterns["support"].to_numpy()
            for draw_gains, (name, rate) in zip(best_gains, rates.items()):
                p = patterns[name].to_numpy() / support
                np.maximum.at(
                    draw_gains,
                    lengths,
                    vectors.divergence(support, p, np.full_like(p, rate)),
                )

        def can_improve(sums: Mapping[str, np.ndarray]) -> np.ndarray:
            # Upper bound: no subset of rows gains more than all their positives or all their negatives.
            keep_mask = np.zeros(len(sums["support"]), dtype=bool)
            for draw_gains, (name, rate) in zip(best_gains, rates.items()):
                positive_bits, negative_bits = vectors.surprisal(
                    np.array([rate, 1 - rate])
                )
                positives = sums[name]
                negatives = sums["support"] - sums[name]
                keep_mask |= (
                    np.maximum(positive_bits * positives, negative_bits * negatives)
                    > draw_gains[1]
                )
            return keep_mask

        for batch in split_block(block, _CELLS_PER_BATCH):
            for patterns in partial_cube(batch, [], measure_cols, branch_keys):
                update_best_gains(patterns)
        for batch in split_block(block, _CELLS_PER_BATCH):
            for patterns in partial_cube(
                batch, remaining_features, measure_cols, branch_keys, can_improve
            ):
                update_best_gains(patterns)
        draws, lengths = np.nonzero(best_gains)
        yield pa.table(
            {"constants": lengths, "draw": draws, "gain": best_gains[draws, lengths]}
        )

    schema = StructType.fromDDL("constants long, draw long, gain double")
    block_gains_df = map_blocks(
        partition_and_sort_groups(cells_df, branch_keys),
        search_block,
        schema,
        together=PART,
    )
    return aggregate(
        block_gains_df,
        ["constants", "draw"],
        f"round(max(gain), {TIE_DECIMALS}) AS gain",
    )
