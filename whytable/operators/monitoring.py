"""Per-pattern monitoring metrics for a classifier in production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from whytable.columns import COUNT_COLUMNS
from whytable.functions.information import divergence
from whytable.functions.sql_text import quote_identifier, quote_identifiers
from whytable.operators.matching import create_matcher
from whytable.operators.relational import sum_by_key, aggregate


def confusion_by_pattern(
    labelled_df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix of ``pred`` against ``label`` and FP/FN rates per pattern."""
    counts_df = _count_outcomes_per_match(
        labelled_df.selectExpr("*", "label AS p"), patterns_df, features, [*by, "pred"]
    )
    return aggregate(
        counts_df,
        [*by, "pattern_id"],
        "sum(pred * sum_p) AS tp",
        "sum(pred * (support - sum_p)) AS fp",
        "sum((1 - pred) * sum_p) AS fn",
        "sum((1 - pred) * (support - sum_p)) AS tn",
    ).selectExpr(
        "*", "try_divide(fp, fp + tn) AS fp_rate", "try_divide(fn, fn + tp) AS fn_rate"
    )


def pattern_drift(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], period_col: str
) -> DataFrame:
    """Compute each pattern's rate per period and its ``drift``, in bits, from all prior periods."""
    counts_df = _count_outcomes_per_match(df, patterns_df, features, [period_col])
    prior_window = (
        f"OVER (PARTITION BY pattern_id ORDER BY {quote_identifier(period_col)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    drift_expr = divergence("support", "observation", "prior_rate")
    return (
        sum_by_key(counts_df, ["pattern_id", period_col], COUNT_COLUMNS)
        .selectExpr(
            "* EXCEPT (sum_p)",
            "sum_p / support AS observation",
            f"sum(sum_p) {prior_window} / sum(support) {prior_window} AS prior_rate",
        )
        .selectExpr(
            "*", f"if(prior_rate > 0 AND prior_rate < 1, {drift_expr}, NULL) AS drift"
        )
    )


def _count_outcomes_per_match(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    segments_df = create_matcher(patterns_df, features).segments(df, by)
    return segments_df.selectExpr(
        *quote_identifiers(by),
        "explode(_matches.pattern_id) AS pattern_id",
        *COUNT_COLUMNS,
    )
