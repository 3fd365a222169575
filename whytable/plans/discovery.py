"""Jobs that search the full pattern space."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from whytable.operators import mining
from whytable.operators.inputs import feature_columns
from whytable.operators.search import BeamSearch, find_best_patterns
from whytable.sources.tables import FEATURES, Tables


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-gain patterns that are not in the deployed table."""
    tables = Tables(spark, data_dir)
    best_df = find_best_patterns(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES, k=100
    )
    return best_df.select("position", *FEATURES, "support", "observation", "gain")


def closed_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine patterns with at least 0.1% support, keeping the most specific per set of matched rows."""
    df = Tables(spark, data_dir).judged_rows()
    frequent_df = mining.mine_frequent_patterns(
        df, FEATURES, min_share=Fraction(1, 1000)
    )
    return mining.filter_closed_patterns(frequent_df, FEATURES).withColumnRenamed(
        "sum_p", "positives"
    )


def best_pattern_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pattern that best separates errors from correct predictions at each site."""
    df = Tables(spark, data_dir).judged_rows().filter("site IS NOT NULL")
    other_features = [name for name in FEATURES if name != "site"]
    best_df = mining.best_pattern_per_group(
        df, other_features, ["site"], min_gain=0.001
    )
    return best_df.selectExpr(
        *FEATURES, "support", "observation", "estimate AS site_rate", "gain"
    )


def approx_heavy_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object combinations that appear in at least 2% of the missed photos."""
    missed_df = Tables(spark, data_dir)["concept_flags"].filter("target = 1")
    itemsets_df = mining.mine_frequent_itemsets(
        missed_df, feature_columns(missed_df), min_share=Fraction(1, 50)
    )
    return itemsets_df.withColumnRenamed("support", "misses")


def approx_best_wide_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use beam search to find a high-gain object pattern for the missed photos.

    The result is at least as good as any pattern with three constants.
    """
    photos_df = Tables(spark, data_dir).judged_photos()
    return mining.find_strongest_pattern(
        photos_df, feature_columns(photos_df), BeamSearch(exact_constants=3)
    )
