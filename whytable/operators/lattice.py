"""Compute the pattern lattice with explodes, joins and aggregations, for inputs of any size.

An *ancestor* of a row or pattern replaces some of its values with wildcards, so a pattern's
measures are the sum over the cells that it is an ancestor of. Emitting all ``2^d`` ancestors of
every cell at once would be prohibitively expensive. Instead, a few features are generalised at a
time, with an aggregation after each stage.

Between stages, a row represents a *prefix* (a pattern over the features generalised so far)
together with the raw values of the remaining features. Results never depend on feature order,
but listing high-cardinality features first reduces the row count most in the early stages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from whytable.functions.patterns import constants
from whytable.functions.sql_text import combine, quote_identifier, quote_identifiers
from whytable.operators.relational import sum_by_key, null_safe_join

_FEATURES_PER_STAGE = 3


def split_into_stages(features: Sequence[str]) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each stage's features and all features generalised up to and including that stage."""
    for start in range(0, len(features), _FEATURES_PER_STAGE):
        end = start + _FEATURES_PER_STAGE
        yield list(features[start:end]), list(features[:end])


def generalise(
    df: DataFrame, features: Sequence[str], masks_expr: str | None = None
) -> DataFrame:
    """Explode each row into every combination of its values and wildcards for a few features.

    ``masks_expr`` restricts the combinations to a SQL array of bitmasks of the features to retain.
    """
    masks_expr = masks_expr or f"sequence(0, {2 ** len(features) - 1})"
    feature_bits = {name: 1 << position for position, name in enumerate(features)}
    null_mask = combine(
        "+",
        (
            f"if({quote_identifier(name)} IS NULL, {feature_bits[name]}, 0)"
            for name in features
        ),
    )
    columns = (
        (
            f"if(_kept & {feature_bits[name]} = 0, NULL, {column}) AS {column}"
            if name in feature_bits
            else column
        )
        for name, column in zip(df.columns, quote_identifiers(df.columns))
    )
    return (
        df.selectExpr("*", f"explode({masks_expr}) AS _kept")
        .filter(f"_kept & {null_mask} = 0")
        .selectExpr(*columns)
    )


def generalise_to_prefixes(
    df: DataFrame,
    stage_features: Sequence[str],
    prefix_columns: Sequence[str],
    patterns_df: DataFrame,
) -> DataFrame:
    """Run one stage of ``generalise``, keeping only the prefixes of the given patterns."""
    prefixes_df = patterns_df.select(*quote_identifiers(prefix_columns)).distinct()
    return null_safe_join(
        generalise(df, stage_features), prefixes_df, prefix_columns, "semi"
    )


def expand_ancestors(patterns_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Expand each pattern with ``c`` constants into its ``2^c`` ancestors.

    These include the pattern itself and the root. Other columns are passed through, and
    ``constants`` holds the number of constants in each ancestor.
    """
    for stage_features, _ in split_into_stages(features):
        patterns_df = generalise(patterns_df, stage_features)
    return patterns_df.selectExpr(
        "*", f"{constants(quote_identifiers(features))} AS constants"
    )


def roll_up_short_ancestors(
    cells_df: DataFrame,
    features: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str],
    max_constants: int,
) -> DataFrame:
    """Sum measures for each ancestor with up to ``max_constants`` constants, including the root."""
    bits = [1 << position for position in range(len(features))]
    masks = (
        sum(subset)
        for size in range(max_constants + 1)
        for subset in combinations(bits, size)
    )
    generalised_df = generalise(
        cells_df, features, f"array({', '.join(map(str, masks))})"
    )
    return sum_by_key(generalised_df, [*by, *features], measures)


def roll_up(
    cells_df: DataFrame,
    features: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Sum measures for every ancestor of the cells, optionally restricted to those in ``only``."""
    for stage_features, prefix_columns in split_into_stages(features):
        if only is None:
            cells_df = generalise(cells_df, stage_features)
        else:
            cells_df = generalise_to_prefixes(
                cells_df, stage_features, [*by, *prefix_columns], only
            )
        cells_df = sum_by_key(cells_df, [*by, *features], measures)
    return cells_df
