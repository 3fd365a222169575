"""Jobs that score observations with stored explanation tables and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import new_scratch_path
from whytable.operators import diagnostics, matching, scoring
from whytable.sources.tables import FEATURES, SET_KEYS, Tables, overwrite_table


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each observation id with every deployed pattern that matches it."""
    tables = Tables(spark, data_dir)
    pairs_df = matching.match_patterns(
        tables["observations"], tables["deployed_patterns"], FEATURES
    )
    return pairs_df.select("id", "pattern_id")


def score_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each observation's error probability and dominant pattern to ``scored_rows``."""
    tables = Tables(spark, data_dir)
    scored_df = scoring.estimate(
        tables["observations"], tables["deployed_patterns"], FEATURES
    )
    scored_df = scored_df.select("id", "matched", "q", "main_pattern_id")
    return overwrite_table(
        scored_df, out_dir or new_scratch_path(spark, "scores"), "scored_rows"
    )


def pattern_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and estimated error rates for each pattern in each pattern set."""
    tables = Tables(spark, data_dir)
    stats_df = scoring.pattern_stats(
        tables.judged_rows(), tables["pattern_sets"], FEATURES, SET_KEYS
    )
    return stats_df.drop("multiplier")


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pattern set's total log loss, with a fixed penalty per invalid target."""
    tables = Tables(spark, data_dir)
    rows_df = tables["observations"].withColumnRenamed("target", "p")
    return scoring.total_kl(rows_df, tables["pattern_sets"], FEATURES, SET_KEYS)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pattern set's AUC for ranking classifier errors above correct predictions."""
    tables = Tables(spark, data_dir)
    return scoring.ranking_quality(
        tables.judged_rows(), tables["pattern_sets"], FEATURES, SET_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed table's estimates with observed rates in ten probability bins."""
    tables = Tables(spark, data_dir)
    rows_df = tables.judged_rows()
    return diagnostics.calibration_table(rows_df, tables["deployed_patterns"], FEATURES)
