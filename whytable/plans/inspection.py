"""Jobs that compute per-pattern diagnostics for stored explanation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.functions.calendar import week_start
from whytable.operators import diagnostics, monitoring
from whytable.sources.tables import FEATURES, SET_KEYS, Tables


def match_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group observations into disjoint segments by the set of deployed patterns they match."""
    tables = Tables(spark, data_dir)
    return diagnostics.match_signatures(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES
    )


def pattern_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row overlap between patterns within each pattern set."""
    tables = Tables(spark, data_dir)
    return diagnostics.pattern_overlap(
        tables.judged_rows(), tables["pattern_sets"], FEATURES, SET_KEYS
    )


def pattern_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in total loss from removing each deployed pattern (negative if harmful)."""
    tables = Tables(spark, data_dir)
    return diagnostics.pattern_ablation(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES
    )


def pattern_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the value that best refines each wildcard feature of each deployed pattern."""
    tables = Tables(spark, data_dir)
    df = tables.judged_rows()
    return diagnostics.pattern_drill_down(df, tables["deployed_patterns"], FEATURES)


def pattern_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-residual rows per deployed pattern for manual review."""
    tables = Tables(spark, data_dir)
    return diagnostics.pattern_examples(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES
    )


def confusion_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false positive and false negative rates per model version and deployed pattern."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.labelled_predictions("model_version")
    deployed_df = tables["deployed_patterns"]
    return monitoring.confusion_by_pattern(
        labelled_df, deployed_df, FEATURES, ["model_version"]
    )


def weekly_pattern_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed pattern's weekly error rate and its drift from all earlier weeks."""
    tables = Tables(spark, data_dir)
    df = tables.labelled_predictions("predicted_at").selectExpr(
        *FEATURES, "target AS p", f"{week_start('predicted_at')} AS week_start"
    )
    return monitoring.pattern_drift(
        df, tables["deployed_patterns"], FEATURES, "week_start"
    )
