"""Jobs that profile the features before a pattern search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.operators import profiling
from whytable.operators.binning import approximate_bin_edges
from whytable.operators.inputs import feature_columns
from whytable.operators.outcomes import deduplicate_predictions
from whytable.sources.tables import FEATURES, MEASUREMENTS, Tables


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's cardinality, nulls, skew and mutual information with the target."""
    return profiling.feature_profile(Tables(spark, data_dir).judged_rows(), FEATURES)


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise dependence of object flags; redundant flags inflate the candidate set."""
    photos_df = Tables(spark, data_dir)["concept_flags"]
    return profiling.feature_dependence(photos_df, feature_columns(photos_df))


def approx_pattern_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the search space size as the number of patterns per feature combination."""
    return profiling.estimate_pattern_space(
        Tables(spark, data_dir).judged_rows(), FEATURES
    )


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles for binning photo measurements into categorical features."""
    predictions_df = deduplicate_predictions(
        Tables(spark, data_dir)["prediction_log"], MEASUREMENTS
    )
    return approximate_bin_edges(
        predictions_df, MEASUREMENTS, bins=10
    ).withColumnRenamed("cut", "decile")
