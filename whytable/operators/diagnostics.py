"""Diagnostics for an explanation table. Each operator scans the input rows once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from whytable.columns import COUNT_COLUMNS, MEASURE_COLUMNS
from whytable.functions.information import (
    group_log_loss,
    descending_sort_key,
    logistic2,
)
from whytable.functions.sql_text import quote_identifiers
from whytable.operators.candidates import score_candidates
from whytable.operators.matching import create_matcher, sum_multipliers, with_estimate
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    count_outcomes,
    feature_name,
    top_k,
    unpivot,
)
from whytable.operators.scoring import score_segments


def match_signatures(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Summarise the disjoint segments of rows, each keyed by its matching pattern IDs."""
    signatures_df = score_segments(df, patterns_df, features).selectExpr(
        "array_join(CAST(_matches.pattern_id AS array<string>), ',') AS signature",
        *COUNT_COLUMNS,
        "q",
    )
    return aggregate(
        signatures_df,
        ["signature"],
        "sum(support) AS support",
        "sum(sum_p) AS positives",
        "max(q) AS q",
    )


def calibration_table(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute observed rate, estimated rate and mean squared error per equal-width bin of ``q``."""
    binned_df = score_segments(df, patterns_df, features).selectExpr(
        f"int(least(floor({num_bins} * q), {num_bins - 1})) AS band",
        *COUNT_COLUMNS,
        "q",
    )
    squared_error = "sum_p * (1 - q) * (1 - q) + (support - sum_p) * q * q"
    return aggregate(
        binned_df,
        ["band"],
        "sum(support) AS support",
        "sum(sum_p) / sum(support) AS observation",
        "sum(support * q) / sum(support) AS estimate",
        f"sum({squared_error}) / sum(support) AS squared_error",
    )


def pattern_overlap(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute overlap metrics and the set relation for each pair of overlapping patterns in a table."""
    segments_df = score_segments(df, patterns_df, features, by).selectExpr(
        *quote_identifiers(by), *COUNT_COLUMNS, "_matches.pattern_id AS _ids"
    )
    pairs_df = segments_df.selectExpr(
        "*", "posexplode(_ids) AS (_first, pattern_a)"
    ).selectExpr("*", "explode(slice(_ids, _first + 1, size(_ids))) AS pattern_b")

    # Self-pairs are included, so the maximum over a pattern's pairs is its own support.
    def build_support_expr(pattern_col: str) -> str:
        return f"max(support) OVER (PARTITION BY {', '.join(quote_identifiers([*by, pattern_col]))})"

    return (
        sum_by_key(pairs_df, [*by, "pattern_a", "pattern_b"], COUNT_COLUMNS)
        .selectExpr(
            "*",
            f"{build_support_expr('pattern_a')} AS _a",
            f"{build_support_expr('pattern_b')} AS _b",
        )
        .filter("pattern_a < pattern_b")
        .selectExpr(
            *quote_identifiers(by),
            "pattern_a",
            "pattern_b",
            "support AS shared",
            "sum_p / support AS observation",
            "support / (_a + _b - support) AS jaccard",
            "CASE WHEN support = _a AND support = _b THEN 'same' WHEN support = _a THEN 'a_in_b'"
            " WHEN support = _b THEN 'b_in_a' ELSE 'overlap' END AS relation",
        )
    )


def pattern_ablation(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the ``loss_change`` from removing each pattern without refitting.

    ``sole_rows`` counts the pattern's rows that match no other non-root pattern.
    """
    other_matches = "filter(_matches, m -> m.pattern_id != _id)"
    ablated_loss = group_log_loss(
        "support", "sum_p", logistic2(sum_multipliers("_others"))
    )
    effects_df = (
        score_segments(df, patterns_df, features)
        .selectExpr("*", "explode(_matches.pattern_id) AS _id")
        .selectExpr("*", f"{other_matches} AS _others")
        .selectExpr(
            "_id AS pattern_id",
            "support",
            "if(exists(_others, m -> m.constants > 0), 0, support) AS sole_rows",
            f"{ablated_loss} - {group_log_loss('support', 'sum_p', 'q')} AS loss_change",
        )
    )
    defaults_df = patterns_df.selectExpr("pattern_id", "0L", "0L", "0D")
    return sum_by_key(
        effects_df.union(defaults_df),
        ["pattern_id"],
        ["support", "sole_rows", "loss_change"],
    )


def pattern_drill_down(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the highest-gain ``code`` for each wildcard ``feature`` of each pattern."""
    matcher = create_matcher(patterns_df, features)
    unpivoted_df = unpivot(matcher.tag(df), features).filter("_code IS NOT NULL")
    counts_df = count_outcomes(unpivoted_df, [*matcher.keys, "_feature", "_code"])
    wildcard_checks = ", ".join(
        f"_match.{name} IS NULL" for name in quote_identifiers(features)
    )
    refinements_df = (
        with_estimate(matcher.resolve(counts_df))
        .selectExpr("*", "explode(_matches) AS _match")
        .filter(f"array({wildcard_checks})[_feature]")
        .selectExpr(
            "_match.pattern_id",
            "_feature",
            "_code",
            *COUNT_COLUMNS,
            "support * q AS sum_q",
        )
    )
    scored_df = score_candidates(
        sum_by_key(refinements_df, ["pattern_id", "_feature", "_code"], MEASURE_COLUMNS)
    )
    best_df = top_k(
        scored_df, [descending_sort_key("gain"), "_code"], 1, ["pattern_id", "_feature"]
    )
    return best_df.selectExpr(
        "pattern_id",
        f"{feature_name(features)} AS feature",
        "_code AS code",
        "support",
        "observation",
        "gain",
    )


def pattern_examples(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` rows per pattern by absolute residual, breaking ties by lowest ID."""
    matcher = create_matcher(patterns_df, features)
    # Rows with the same segment and outcome share a residual, so only the k lowest IDs can qualify.
    candidates_df = top_k(matcher.tag(df), ["id"], k, [*matcher.keys, "p"])
    matched_df = with_estimate(matcher.resolve(candidates_df)).selectExpr(
        "explode(_matches.pattern_id) AS pattern_id", "id", "p", "q"
    )
    ranked_df = top_k(
        matched_df,
        [descending_sort_key("abs(p - q)", decimals=9), "id"],
        k,
        ["pattern_id"],
    )
    return ranked_df.select("pattern_id", "position", "id", "p", "q")
