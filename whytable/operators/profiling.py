"""Profile features before a pattern search."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whytable.cluster import create_small_df
from whytable.columns import get_nullable_schema
from whytable.functions.information import entropy_bits
from whytable.functions.sql_text import (
    array_literal,
    combine,
    prevent_inlining,
    quote_identifiers,
    text,
)
from whytable.operators.lattice import roll_up
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    count_outcomes,
    feature_name,
    unpivot,
    value_array,
)

# HyperLogLog sketches use 2^14 buckets, giving a standard error below 1%.
_SKETCH_BITS = 14

# Pre-merge per-task sketches in this many groups, so no single task has to merge them all.
_SKETCH_MERGE_PARTITIONS = 64


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute cardinality, null count, mode and mutual information with the outcome per feature."""
    counts_df = count_outcomes(unpivot(df, features), ["_feature", "_code"])
    placeholder_rows = [(position, None, 0, 0) for position in range(len(features))]
    counts_df = counts_df.union(
        create_small_df(df.sparkSession, placeholder_rows, counts_df.schema)
    )
    information_gain_expr = f"{entropy_bits('sum(support)', 'sum(sum_p)')} - sum({entropy_bits('support', 'sum_p')})"
    return aggregate(
        counts_df.selectExpr("*", f"{feature_name(features)} AS feature"),
        ["feature"],
        "count(_code) AS codes",
        "sum(if(_code IS NULL, support, 0)) AS missing",
        "min_by(_code, struct(_code IS NULL, -support, _code)) AS top_code",
        "max(if(_code IS NULL, 0, support)) AS top_rows",
        f"greatest(try_divide({information_gain_expr}, sum(support)), 0D) AS information",
    )


def feature_dependence(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute mutual information for each feature pair, over the rows where both are non-null."""
    pair_keys = ["_first", "_second"]
    index_pairs = list(combinations(range(len(features)), 2))
    pairs_expr = array_literal(
        index_pairs, StructType.fromDDL("_first int, _second int")
    )
    non_null_df = (
        aggregate(df, features, "count(*) AS support")
        .selectExpr(
            "support", f"{prevent_inlining(value_array(df, features))} AS _values"
        )
        .selectExpr("*", f"inline({pairs_expr})")
        .selectExpr(
            *pair_keys, "_values[_first] AS _a", "_values[_second] AS _b", "support"
        )
        .filter("_a IS NOT NULL AND _b IS NOT NULL")
    )
    joint_df = sum_by_key(non_null_df, [*pair_keys, "_a", "_b"], ["support"])
    placeholder_rows = [(*positions, None, None, 0) for positions in index_pairs]
    joint_df = joint_df.union(
        create_small_df(df.sparkSession, placeholder_rows, joint_df.schema)
    )
    # n * I(A;B) is the sum of n*log(n) over the joint counts and the total, minus both marginals.
    term_expr = "if((_a IS NULL) = (_b IS NULL), 1, -1) * support * log2(support)"
    return aggregate(
        roll_up(joint_df, ["_a", "_b"], ["support"], by=pair_keys),
        pair_keys,
        "max(support) AS compared",
        "sum(if(_a != _b, support, 0)) AS differing",
        f"try_divide(greatest(sum({term_expr}), 0D), max(support)) AS information",
    ).selectExpr(
        f"{feature_name(features, '_first')} AS feature_a",
        f"{feature_name(features, '_second')} AS feature_b",
        "* EXCEPT (_first, _second)",
    )


def estimate_pattern_space(
    df: DataFrame, features: Sequence[str], max_constants: int | None = None
) -> DataFrame:
    """Estimate, for each feature subset, the number of patterns that match at least one row."""
    sizes = range(1, (max_constants or len(features)) + 1)
    subsets = [
        subset for size in sizes for subset in combinations(range(len(features)), size)
    ]
    # Add an all-null row, which every sketch ignores, so empty input still yields zero counts.
    null_row_df = create_small_df(
        df.sparkSession, [[None] * len(features)], get_nullable_schema(df, features)
    )
    hashes_df = (
        df.select(*quote_identifiers(features))
        .union(null_row_df)
        .distinct()
        .selectExpr(
            f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS _merger",
            *(
                f"if({name} IS NULL, NULL, xxhash64({i}, {name})) AS _hash{i}"
                for i, name in enumerate(quote_identifiers(features))
            ),
        )
    )
    sketch_exprs = (
        f"hll_sketch_agg({combine('^', (f'_hash{i}' for i in subset))}, {_SKETCH_BITS})"
        for subset in subsets
    )
    subset_structs = (
        f"struct({text(','.join(features[i] for i in subset))} AS features,"
        f" {len(subset)} AS constants, _sketches[{position}] AS _sketch)"
        for position, subset in enumerate(subsets)
    )
    partial_sketches_df = aggregate(
        hashes_df, ["_merger"], f"array({', '.join(sketch_exprs)}) AS _sketches"
    )
    return aggregate(
        partial_sketches_df.selectExpr(f"inline(array({', '.join(subset_structs)}))"),
        ["features", "constants"],
        "hll_sketch_estimate(hll_union_agg(_sketch)) AS patterns",
    )
