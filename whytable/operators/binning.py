"""Quantile binning of numeric columns, needed because patterns support only equality predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from whytable.functions.sql_text import combine, number, quote_identifier, text
from whytable.operators.relational import aggregate, with_running_total

# Sentinel bin for null and NaN, so that patterns can match missing values.
UNKNOWN_BIN = -1


def approximate_bin_edges(
    df: DataFrame, measurements: Sequence[str], bins: int
) -> DataFrame:
    """Return the approximate quantile ``edge`` for each ``measurement`` and 1-based ``cut``.

    ``known`` is the count of non-missing values. Each edge is an observed value with a relative
    rank error of at most 1/2000.
    """
    percentiles = ", ".join(number(cut / bins) for cut in range(1, bins))
    return (
        aggregate(
            _unpivot_valid_values(df, measurements),
            ["measurement"],
            "count(*) AS known",
            f"percentile_approx(value, array({percentiles}), 2000) AS _edges",
        )
        .selectExpr("measurement", "known", "posexplode(_edges)")
        .selectExpr("measurement", "pos + 1 AS cut", "known", "col AS edge")
    )


def exact_bin_edges(
    df: DataFrame, measurements: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute ``bins - 1`` exact quantiles per measurement using a distributed running count."""
    valid_df = _unpivot_valid_values(df, measurements)
    counts_df = aggregate(valid_df, ["measurement", "value"], "count(*) AS n")
    rank_expr = f"(cut * total + {bins - 1}) div {bins}"
    edge_rows = (
        with_running_total(counts_df, ["measurement"], "value", "n")
        .selectExpr("*", f"explode(sequence(1, {bins - 1})) AS cut")
        .filter(f"{rank_expr} BETWEEN before + 1 AND before + n")
        .collect()
    )
    return {
        name: sorted(row["value"] for row in edge_rows if row["measurement"] == name)
        for name in measurements
    }


def with_quantile_bins(
    df: DataFrame, bin_names: Mapping[str, str], bins: int
) -> DataFrame:
    """Add a bin column per measurement: ``bins`` times the fraction of smaller values, floored.

    ``bin_names`` maps measurements to output column names. Equal values share a bin, and null or
    NaN values get ``UNKNOWN_BIN``.
    """
    edges = exact_bin_edges(df, list(bin_names), bins)
    columns = []
    for measurement, name in bin_names.items():
        value_expr = f"double({quote_identifier(measurement)})"
        bin_expr = combine(
            "+",
            ["0", *(f"int({value_expr} > {number(e)})" for e in edges[measurement])],
        )
        columns.append(
            f"if({_is_not_missing(value_expr)}, {bin_expr}, {UNKNOWN_BIN}) AS {quote_identifier(name)}"
        )
    return df.selectExpr("*", *columns)


def bin_ranges(binned_df: DataFrame, bin_names: Mapping[str, str]) -> DataFrame:
    """Return the minimum value, maximum value and row count for each ``feature`` and ``bin``."""
    structs = ", ".join(
        f"struct({text(name)} AS feature, {quote_identifier(name)} AS bin, double({quote_identifier(source)}) AS value)"
        for source, name in bin_names.items()
    )
    return aggregate(
        binned_df.selectExpr(f"inline(array({structs}))"),
        ["feature", "bin"],
        "min(nanvl(value, NULL)) AS lowest",
        "max(nanvl(value, NULL)) AS highest",
        "count(*) AS support",
    )


def _unpivot_valid_values(df: DataFrame, measurements: Sequence[str]) -> DataFrame:
    structs = ", ".join(
        f"struct({text(name)} AS measurement, double({quote_identifier(name)}) AS value)"
        for name in measurements
    )
    return df.selectExpr(f"inline(array({structs}))").filter(_is_not_missing("value"))


def _is_not_missing(value_expr: str) -> str:
    return f"{value_expr} IS NOT NULL AND NOT isnan({value_expr})"
