"""Generate candidate patterns from probe rows, then score and rank them.

Probe rows, whether sampled or selected manually, only determine which patterns are candidates. All
measures are computed over the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from whytable.cluster import (
    collect_if_small,
    truncate_lineage,
    get_cpu_bound_partition_count,
)
from whytable.columns import MEASURE_COLUMNS, get_nullable_schema
from whytable.functions.information import initial_multiplier
from whytable.functions.patterns import gain_sort_keys, lca
from whytable.functions.sql_text import array_literal, quote_identifiers, struct_of
from whytable.operators.cells import Cells
from whytable.operators.editing import exclude_known
from whytable.operators.lattice import roll_up
from whytable.operators.relational import sum_by_key, aggregate, null_safe_join, top_k
from whytable.operators.scoring import DIVERGENCE, ESTIMATE, OBSERVATION

PAIR_MEASURES = ("pairs", "sum_p", "sum_q")

# Maximum number of distinct probes inlined in the query plan for one pass over the cells.
PROBES_PER_PASS = 10_000


def lca_patterns(cells: Cells, probes_df: DataFrame) -> DataFrame:
    """Aggregate (row, probe) pairs by their lowest common ancestor (LCA).

    Each task pairs its cells with every distinct probe and partially aggregates before the
    shuffle. All terms are non-negative, so the sums are numerically stable at any data volume.
    Large probe lists are hashed into buckets and processed in multiple passes.
    """
    features = cells.features
    columns = quote_identifiers(cells.features)
    counts_df = aggregate(probes_df, features, "count(*) AS probes")
    lca_exprs = map(
        "{} AS {}".format, lca(columns, [f"_probe.{c}" for c in columns]), columns
    )
    pair_exprs = [
        *lca_exprs,
        *map("_probe.probes * {} AS {}".format, MEASURE_COLUMNS, PAIR_MEASURES),
    ]
    # Cells are small but each is paired with every probe, so Spark must not coalesce partitions.
    repartitioned_df = cells.frame.repartition(
        get_cpu_bound_partition_count(cells.spark), *columns
    )

    def aggregate_bucket(bucket: int, num_buckets: int) -> DataFrame:
        bucket_expr = f"pmod(xxhash64(to_json({struct_of(features)})), {num_buckets})"
        probe_rows = collect_if_small(
            counts_df.filter(f"{bucket_expr} = {bucket}"), PROBES_PER_PASS
        )
        if probe_rows is None:
            partial_dfs = (
                truncate_lineage(aggregate_bucket(bucket + offset, 2 * num_buckets))
                for offset in (0, num_buckets)
            )
            return sum_by_key(
                reduce(DataFrame.union, partial_dfs), features, PAIR_MEASURES
            )
        explode_expr = f"explode({array_literal(probe_rows, get_nullable_schema(counts_df, counts_df.columns))}) AS _probe"
        return sum_by_key(
            repartitioned_df.selectExpr("*", explode_expr).selectExpr(*pair_exprs),
            features,
            PAIR_MEASURES,
        )

    return aggregate_bucket(0, 1)


def rollup_candidates(ancestors_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Roll up the pair totals of common ancestors to every pattern that generalises them."""
    return roll_up(ancestors_df, features, PAIR_MEASURES)


def correct_counts(
    rollup_df: DataFrame, probes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Convert pair totals to row totals, since each row was counted once per matching probe."""
    counts_df = roll_up(
        aggregate(probes_df, features, "count(*) AS probes"), features, ["probes"]
    )
    return null_safe_join(rollup_df, counts_df, features, "inner").selectExpr(
        *quote_identifiers(features),
        "probes",
        "pairs div probes AS support",
        "sum_p div probes AS sum_p",
        "sum_q / probes AS sum_q",
    )


def score_candidates(measures_df: DataFrame) -> DataFrame:
    """Add the ``observation``, ``estimate``, ``gain`` and initial ``multiplier`` columns."""
    return measures_df.selectExpr(
        "*",
        f"{OBSERVATION} AS observation",
        f"{ESTIMATE} AS estimate",
        f"{DIVERGENCE} AS gain",
        f"{initial_multiplier(OBSERVATION, ESTIMATE)} AS multiplier",
    )


def score_listed_patterns(cells: Cells, patterns_df: DataFrame) -> DataFrame:
    """Score every row of ``patterns_df``, which may be large and may contain duplicates.

    A pattern with no matching rows has ``support`` and ``gain`` 0, and its other scores are null.
    """
    distinct_df = patterns_df.select(*quote_identifiers(cells.features)).distinct()
    scored_df = score_candidates(cells.measure(distinct_df))
    return null_safe_join(patterns_df, scored_df, cells.features, "left").fillna(
        0, ["support", "gain"]
    )


def gain_order(features: Sequence[str], gain_expr: str = "gain") -> list[str]:
    """Return the sort keys that rank scored candidates, highest gain first."""
    return gain_sort_keys(gain_expr, quote_identifiers(features))


def top_candidates(
    scored_df: DataFrame, patterns_df: DataFrame, features: Sequence[str], k: int = 1
) -> DataFrame:
    """Return the top ``k`` candidates not already in ``patterns_df``, with their ``position``."""
    return top_k(
        exclude_known(scored_df, patterns_df, features), gain_order(features), k
    )
