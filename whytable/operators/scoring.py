"""Score rows with stored patterns and evaluate one or more pattern tables in a single scan.

Where an operator takes ``by``, those columns of ``patterns_df`` identify each pattern table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from whytable.columns import COUNT_COLUMNS, MEASURE_COLUMNS
from whytable.functions.information import (
    TIE_DECIMALS,
    divergence,
    descending_sort_key,
    rescale_multiplier,
    row_log_loss,
)
from whytable.functions.sql_text import number, quote_identifiers
from whytable.operators.cells import Cells
from whytable.operators.fitting import THRESHOLD
from whytable.operators.matching import create_matcher, sum_multipliers, with_estimate
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    count_outcomes,
    null_safe_join,
    with_running_total,
    top_k,
)

OBSERVATION = "sum_p / support"
ESTIMATE = "sum_q / support"
DIVERGENCE = divergence("support", OBSERVATION, ESTIMATE)


def estimate(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each row's estimate ``q``, match count ``matched``, and ``main_pattern_id``."""
    return create_matcher(_select_model_columns(patterns_df, features), features).score(
        df
    )


def scored_cells(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> Cells:
    """Group rows by their features and compute ``support``, ``sum_p`` and ``sum_q``."""
    matcher = create_matcher(_select_model_columns(patterns_df, features), features)
    return matcher.score_cells(count_outcomes(df, features))


def score_segments(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """Score each table's segments, further grouped by ``row_keys``.

    The result includes ``_matches``, ``support``, ``sum_p`` and ``q``.
    """
    patterns_df = _select_model_columns(patterns_df, features, by)
    if not by:
        return with_estimate(
            create_matcher(patterns_df, features).segments(df, row_keys)
        )

    # A placeholder root per table keeps the rows that match none of that table's patterns.
    placeholders_df = (
        patterns_df.select(*quote_identifiers(by))
        .distinct()
        .selectExpr("*", "-1L AS pattern_id")
    )
    padded_df = patterns_df.unionByName(placeholders_df, allowMissingColumns=True)
    table_key_expr = (
        f"struct({', '.join(f'm.{name} AS {name}' for name in quote_identifiers(by))})"
    )
    segments_df = (
        create_matcher(padded_df, features)
        .segments(df, row_keys)
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(_matches, m -> {table_key_expr}))) AS _table",
        )
        .selectExpr(
            "_table.*",
            *quote_identifiers([*row_keys, *COUNT_COLUMNS]),
            f"filter(_matches, m -> {table_key_expr} = _table AND m.multiplier IS NOT NULL) AS _matches",
        )
    )
    return with_estimate(segments_df)


def sum_by_pattern(segments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the measures of scored segments per table, ``pattern_id`` and ``multiplier``."""
    group_keys = [*by, "pattern_id", "multiplier"]
    matches_df = segments_df.selectExpr("*", "explode(_matches) AS _match").selectExpr(
        *quote_identifiers(by),
        "_match.pattern_id",
        "_match.multiplier",
        *COUNT_COLUMNS,
        "support * q AS sum_q",
    )
    return sum_by_key(matches_df, group_keys, MEASURE_COLUMNS)


def with_divergence(totals_df: DataFrame) -> DataFrame:
    """Replace sums with the means ``observation`` and ``estimate`` and their divergence ``diff``."""
    return totals_df.selectExpr(
        "* EXCEPT (sum_p, sum_q)",
        f"{OBSERVATION} AS observation",
        f"{ESTIMATE} AS estimate",
        f"{DIVERGENCE} AS diff",
    )


def pattern_stats(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the support, observed and estimated rates, and divergence of each matched pattern."""
    return with_divergence(
        sum_by_pattern(score_segments(df, patterns_df, features, by), by)
    )


def with_support(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Recompute ``support`` and ``observation`` for every pattern.

    A pattern that matches no rows gets zero support and a null observation.
    """
    join_keys = [*by, "pattern_id"]
    patterns_df = _select_model_columns(patterns_df, features, by)
    matches_df = (
        create_matcher(patterns_df, features)
        .segments(df)
        .selectExpr("inline(_matches)", *COUNT_COLUMNS)
    )
    return null_safe_join(
        patterns_df, sum_by_key(matches_df, join_keys, COUNT_COLUMNS), join_keys, "left"
    ).selectExpr(
        *quote_identifiers([*join_keys, *features]),
        "coalesce(support, 0) AS support",
        f"{OBSERVATION} AS observation",
        "multiplier",
    )


def scaling_step(
    stats_df: DataFrame, threshold: float = THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Return each table's most divergent pattern with its rescaled multiplier.

    ``stats_df`` is the output of ``pattern_stats``. Tables whose divergences are all within the
    threshold are omitted.
    """
    unconverged_df = stats_df.filter(f"diff > {number(threshold)}")
    return top_k(
        unconverged_df, [descending_sort_key("diff"), "pattern_id"], 1, by
    ).selectExpr(
        *quote_identifiers(by),
        "pattern_id",
        "observation",
        f"{rescale_multiplier('multiplier', 'observation', 'estimate')} AS multiplier",
    )


def total_kl(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each table's pattern count ``patterns`` and total log loss ``kl``.

    ``p`` need not be binary here. ``flat_rows`` counts the rows that incur the fixed penalty
    ``INFINITE_BITS`` because their outcome is not 0 or 1, or has zero estimated probability.
    """
    outcomes_df = df.selectExpr(
        *quote_identifiers(features), "if(p IN (0, 1), p, -1) AS p"
    )
    losses_df = score_segments(
        outcomes_df, patterns_df, features, by, row_keys=["p"]
    ).selectExpr(
        *quote_identifiers(by),
        "0L AS patterns",
        f"support * {row_log_loss('p', 'q')} AS kl",
        "if(p = -1 OR q = 1 - p, support, 0) AS flat_rows",
    )
    pattern_counts_df = patterns_df.selectExpr(
        *quote_identifiers(by), "1L AS patterns", "0D AS kl", "0L AS flat_rows"
    )
    return sum_by_key(
        losses_df.unionByName(pattern_counts_df), by, ["patterns", "kl", "flat_rows"]
    )


def ranking_quality(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each table's ``positives``, ``negatives`` and exact ROC AUC ``auc``."""
    scores_df = score_segments(df, patterns_df, features, by).selectExpr(
        *quote_identifiers(by),
        f"round({sum_multipliers()}, {TIE_DECIMALS}) AS score",
        "sum_p AS positives",
        "support - sum_p AS negatives",
    )
    placeholders_df = patterns_df.selectExpr(*quote_identifiers(by), "0D", "0L", "0L")
    score_counts_df = sum_by_key(
        scores_df.union(placeholders_df), [*by, "score"], ["positives", "negatives"]
    )
    concordant_pairs_expr = "sum(positives * (before + negatives / 2D))"
    return aggregate(
        with_running_total(score_counts_df, by, "score", "negatives"),
        by,
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"try_divide({concordant_pairs_expr}, double(sum(positives)) * sum(negatives)) AS auc",
    )


def _select_model_columns(
    patterns_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return patterns_df.selectExpr(
        *quote_identifiers([*by, "pattern_id", *features, "multiplier"])
    )
