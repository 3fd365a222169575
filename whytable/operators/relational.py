"""Aggregations, rankings and joins that tolerate skew, such as a key with a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.cluster import truncate_lineage, get_cpu_bound_partition_count
from whytable.functions.patterns import same_pattern
from whytable.functions.sql_text import (
    quote_identifier,
    quote_identifiers,
    struct_of,
    text,
)

# Approximate rows per salt bucket, on each side, for a hot key in a many-to-many join.
TILE_ROWS = 2_000


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the named columns and compute aggregate expressions."""
    return df.groupBy(*quote_identifiers(keys)).agg(*map(expr, agg_exprs))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key, keeping their names."""
    return aggregate(
        df, keys, *(f"sum({name}) AS {name}" for name in quote_identifiers(measures))
    )


def count_outcomes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``support`` and ``sum_p`` per key. Grouping by all features produces cells."""
    return aggregate(df, keys, "count(*) AS support", "sum(p) AS sum_p")


def sort_by_cardinality(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Sort column names by approximate distinct count, descending."""
    cardinalities = df.selectExpr(
        *(f"approx_count_distinct({c})" for c in quote_identifiers(columns))
    ).first()
    return sorted(columns, key=dict(zip(columns, cardinalities)).get, reverse=True)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, keeping only the left side's join key columns."""
    aliases = [f"_key{i}" for i in range(len(keys))]
    aliased_df = right.selectExpr(
        *(f"{quote_identifier(key)} AS {alias}" for key, alias in zip(keys, aliases)),
        *quote_identifiers(
            name
            for name in right.columns
            if name not in keys and how not in _FILTERING_JOIN_TYPES
        ),
    )
    joined_df = left.join(
        aliased_df, expr(same_pattern(quote_identifiers(keys), aliases)), how
    )
    return joined_df if how in _FILTERING_JOIN_TYPES else joined_df.drop(*aliases)


_FILTERING_JOIN_TYPES = ("semi", "anti")


def global_top_k(df: DataFrame, sort_keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ascending sort keys. Each task keeps only its top ``k``."""
    keyed_df = df.selectExpr("*", f"struct({', '.join(sort_keys)}) AS _order")
    return keyed_df.orderBy("_order").limit(k).drop("_order")


def top_k(
    df: DataFrame, sort_keys: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group by ascending sort keys, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so no single task receives all of a huge group.
    """
    order_by = ", ".join(sort_keys)
    if by:
        window = f"PARTITION BY {', '.join(quote_identifiers(by))} ORDER BY {order_by}"
        ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS position")
        return ranked_df.filter(f"position <= {k}")
    entry_expr = (
        f"struct(struct({order_by}) AS sort_key, {struct_of(df.columns)} AS row)"
    )
    collected_df = global_top_k(df, sort_keys, k).selectExpr(
        f"sort_array(collect_list({entry_expr})) AS _rows"
    )
    return collected_df.selectExpr("posexplode(_rows.row)").selectExpr(
        "col.*", "pos + 1 AS position"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join, salting hot keys on both sides to spread their output across tasks.

    Adaptive query execution detects skew by input size, so it misses keys where only output is huge.
    """
    key_cols = quote_identifiers(keys)
    sides = ("_left", "_right")
    all_keys_df = left.selectExpr(*key_cols, "1L", "0L").union(
        right.selectExpr(*key_cols, "0L", "1L")
    )
    key_counts_df = sum_by_key(all_keys_df.toDF(*keys, *sides), keys, sides)
    hot_keys_df = truncate_lineage(
        key_counts_df.filter(f"double(_left) * _right > {TILE_ROWS**2}")
    )
    if hot_keys_df.isEmpty():
        return left.join(right, list(keys))

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets = {
            side: f"coalesce(ceil({side} / {TILE_ROWS}), 1)" for side in sides
        }
        salted_df = df.join(hot_keys_df, list(keys), "left").selectExpr(
            *quote_identifiers(df.columns),
            f"pmod(xxhash64({struct_of(df.columns)}), {num_buckets[this_side]}) AS {this_side}",
            f"explode(sequence(0L, {num_buckets[other_side]} - 1)) AS _strip",
        )
        salted_df = salted_df.withColumnRenamed("_strip", other_side)
        return salted_df.repartition(
            get_cpu_bound_partition_count(df.sparkSession), *key_cols, *sides
        )

    return (
        add_salt(left, *sides)
        .join(add_salt(right, *sides[::-1]), [*keys, *sides])
        .drop(*sides)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using map-side partial aggregation.

    Key columns come from the selected row rather than the grouping. A downstream join on them then
    gets its own shuffle, which adaptive query execution needs in order to split a hot key.
    """
    latest_row_expr = (
        f"max_by({struct_of(df.columns)}, {struct_of(order_cols)}) AS _row"
    )
    return aggregate(df, keys, latest_row_expr).select("_row.*")


def with_running_total(
    df: DataFrame, by: Sequence[str], order_col: str, measure: str
) -> DataFrame:
    """Add the measure's sum over a group's preceding rows (``before``) and all its rows (``total``).

    ``order_col`` must be unique within a group. Groups are range-partitioned and summed in
    parallel, and only the partition subtotals are accumulated per group.
    """
    partitioned_df = truncate_lineage(
        df.repartitionByRange(*quote_identifiers([*by, order_col])).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partition_by = ", ".join(quote_identifiers(by))
    measure = quote_identifier(measure)
    offsets_df = aggregate(
        partitioned_df, [*by, "_range"], f"sum({measure}) AS _subtotal"
    ).selectExpr(
        *quote_identifiers([*by, "_range"]),
        f"sum(_subtotal) OVER (PARTITION BY {partition_by} ORDER BY _range) - _subtotal AS _offset",
        f"sum(_subtotal) OVER (PARTITION BY {partition_by}) AS total",
    )
    local_sum_expr = f"sum({measure}) OVER (PARTITION BY {partition_by}, _range ORDER BY {quote_identifier(order_col)})"
    return null_safe_join(
        partitioned_df, offsets_df, [*by, "_range"], "inner"
    ).selectExpr(
        *quote_identifiers(df.columns),
        f"_offset + {local_sum_expr} - {measure} AS before",
        "total",
    )


def value_array(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SQL array of a row's feature values, cast to strings if their types differ."""
    same_type = len({df.schema[name].dataType for name in features}) == 1
    value_exprs = (
        column if same_type else f"string({column})"
        for column in quote_identifiers(features)
    )
    return f"array({', '.join(value_exprs)})"


def unpivot(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into one row per feature, with index ``_feature`` and value ``_code``."""
    return df.selectExpr(
        "*", f"posexplode({value_array(df, features)}) AS (_feature, _code)"
    )


def feature_name(features: Sequence[str], index_expr: str = "_feature") -> str:
    """Build a SQL expression that looks up a feature's name by its index."""
    return f"array({', '.join(map(text, features))})[{index_expr}]"
