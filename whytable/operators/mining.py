"""Mine frequent patterns and find the best pattern per group."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.cluster import truncate_lineage
from whytable.columns import COUNT_COLUMNS, MEASURE_COLUMNS
from whytable.functions.information import TIE_MARGIN
from whytable.functions.patterns import constants
from whytable.functions.sql_text import (
    number,
    quote_identifier,
    quote_identifiers,
    text,
)
from whytable.functions.vectors import divergence
from whytable.operators.candidates import gain_order, score_candidates
from whytable.operators.cells import Cells
from whytable.operators.combiner import encode_groups, partial_cube
from whytable.operators.relational import (
    aggregate,
    count_outcomes,
    null_safe_join,
    top_k,
)
from whytable.operators.scoring import OBSERVATION
from whytable.operators.search import BeamSearch, to_ranked_frame

# Groups with more cells than this are salted across multiple tasks.
CELLS_PER_SLICE = 20_000


def mine_frequent_patterns(
    df: DataFrame, features: Sequence[str], min_share: Fraction
) -> DataFrame:
    """Return exact ``support`` and ``sum_p`` for patterns matching at least ``min_share`` of rows.

    The first pass generates candidates that could meet the threshold; the second counts them.
    """
    with Cells.of(
        count_outcomes(df, features), features, COUNT_COLUMNS
    ).persisted() as cells:
        total_rows = cells.frame.selectExpr("sum(support)").first()[0] or 0
        min_support = max(1, math.ceil(total_rows * min_share))
        error = float(min_share) / 2
        upper_bound = f"support + {number(error)} * ({total_rows}L - _covered)"
        candidate_filter = f"{upper_bound} >= {number(min_support * (1 - 1e-12))}"
        candidates_df = cells.heavy_patterns(error).filter(candidate_filter)
        return truncate_lineage(
            cells.measure(candidates_df).filter(f"support >= {min_support}")
        )


def filter_closed_patterns(
    frequent_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Filter ``mine_frequent_patterns`` output to patterns that lose support when specialised."""
    columns = quote_identifiers(features)
    not_null_checks = ", ".join(f"{column} IS NOT NULL" for column in columns)
    parents_df = (
        frequent_df.selectExpr(
            "*", f"posexplode(array({not_null_checks})) AS (_opened, _fixed)"
        )
        .filter("_fixed")
        .selectExpr(
            *(
                f"if(_opened = {i}, NULL, {column}) AS {column}"
                for i, column in enumerate(columns)
            ),
            "support",
        )
    )
    return null_safe_join(frequent_df, parents_df, [*features, "support"], "anti")


def mine_frequent_itemsets(
    df: DataFrame, flags: Sequence[str], min_share: Fraction
) -> DataFrame:
    """Return sets of 0/1 flags that are all 1 in at least ``min_share`` of rows, with ``support``."""
    item_exprs = (
        f"if({name} = 1, 1, NULL) AS {name}" for name in quote_identifiers(flags)
    )
    name_exprs = ", ".join(
        f"if({quote_identifier(name)} IS NULL, NULL, {text(name)})" for name in flags
    )
    return (
        mine_frequent_patterns(df.selectExpr(*item_exprs, "0 AS p"), flags, min_share)
        .selectExpr(
            f"concat_ws(',', {name_exprs}) AS flags",
            f"{constants(quote_identifiers(flags))} AS constants",
            "support",
        )
        .filter("constants > 0")
    )


def with_pattern_rates(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each pattern's ``coverage`` and its ``observation``, which is null if no rows match."""
    cells = Cells.of(count_outcomes(df, features), features, COUNT_COLUMNS)
    counts_df = cells.measure(
        patterns_df.select(*quote_identifiers(features)).distinct()
    )
    return null_safe_join(patterns_df, counts_df, features, "left").selectExpr(
        *quote_identifiers(patterns_df.columns),
        f"coalesce(support / {max(df.count(), 1)}D, 0D) AS coverage",
        f"{OBSERVATION} AS observation",
    )


def find_strongest_pattern(
    df: DataFrame, features: Sequence[str], search: BeamSearch
) -> DataFrame:
    """Search for the pattern diverging most from the base rate; empty if all outcomes are equal."""
    base_rate = df.selectExpr("avg(p)").first()[0] or 0
    counts_df = count_outcomes(df, features)
    cells = Cells.of(
        counts_df.selectExpr("*", f"support * {number(base_rate)} AS sum_q"), features
    )
    with cells.persisted() as cached_cells:
        best_pattern = search.best(cached_cells) if 0 < base_rate < 1 else None
    return to_ranked_frame(cells, [best_pattern] if best_pattern else []).drop(
        "multiplier", "position"
    )


def best_pattern_per_group(
    df: DataFrame, features: Sequence[str], by: Sequence[str], min_gain: float
) -> DataFrame:
    """Return, for each group, the scored pattern that diverges most from the group's base rate.

    ``estimate`` is that base rate. The gain must exceed ``min_gain``, which must be positive. Data
    is partitioned by group, so a task can prune candidates locally when it holds a complete group.
    Large groups are salted into slices, whose partial sums Spark aggregates before ranking.
    """
    cells_df = count_outcomes(df, [*by, *features])
    group_stats_df = aggregate(
        cells_df,
        by,
        "sum(support) AS _rows",
        "sum(sum_p) / sum(support) AS _rate",
        f"count(*) div {CELLS_PER_SLICE} + 1 AS _slices",
    ).filter("_rate > 0 AND _rate < 1")
    salt = expr(f"pmod(xxhash64({', '.join(quote_identifiers(features))}), _slices)")
    partitioned_df = (
        null_safe_join(cells_df, group_stats_df, by, "inner")
        .repartition(*quote_identifiers(by), salt)
        .sortWithinPartitions(*quote_identifiers(by))
        .selectExpr(
            *quote_identifiers([*by, *features]),
            *COUNT_COLUMNS,
            "support * _rate AS sum_q",
            "_rows",
        )
    )

    def generate_candidates(batch: pa.Table) -> Iterator[pa.Table]:
        group_ids, num_groups = encode_groups(batch, by)
        is_complete = np.zeros(num_groups, dtype=bool)
        local_support = np.bincount(group_ids, batch["support"], num_groups)
        is_complete[group_ids] = local_support[group_ids] == batch["_rows"].to_numpy()
        best_gain = np.full(num_groups, min_gain, dtype=float)
        indexed_batch = batch.append_column("_group", pa.array(group_ids))
        for table in partial_cube(
            indexed_batch, features, MEASURE_COLUMNS, [*by, "_group"]
        ):
            support, sum_p, sum_q = (table[name].to_numpy() for name in MEASURE_COLUMNS)
            pattern_groups = table["_group"].to_numpy()
            gain = divergence(support, sum_p / support, sum_q / support)
            np.maximum.at(best_gain, pattern_groups, gain)
            yield table.filter(
                ~is_complete[pattern_groups]
                | (gain >= best_gain[pattern_groups] - TIE_MARGIN)
            )

    candidates_df = Cells.of(partitioned_df, features, by=by).combine(
        generate_candidates
    )
    return top_k(score_candidates(candidates_df), gain_order(features), 1, by).filter(
        f"gain > {number(min_gain)}"
    )


def _find_frequent_candidates(
    cells: Cells, total_rows: int, min_support: float, error: float
) -> DataFrame:
    upper_bound = f"support + {number(error)} * ({total_rows}L - _covered)"
    return cells.heavy_patterns(error).filter(
        f"{upper_bound} >= {number(min_support * (1 - 1e-12))}"
    )
