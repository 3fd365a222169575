"""Jobs that validate an explanation table and fit baseline models for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.operators import significance, studies
from whytable.operators.additive import fit_additive_model
from whytable.operators.learning import Learner
from whytable.operators.search import SampledSearch
from whytable.operators.tree import fit_decision_tree
from whytable.sources.tables import FEATURES, Tables


def cross_validate_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-fold training and held-out loss for tables of one to ten patterns."""
    learner = Learner(SampledSearch(prefer="high"))
    return studies.cross_validate(
        Tables(spark, data_dir).judged_rows(), FEATURES, 3, learner
    )


def pattern_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how early each pattern is selected across five sampling seeds."""
    stability_df = studies.pattern_stability(
        Tables(spark, data_dir).judged_rows(), FEATURES, range(5)
    )
    return stability_df.withColumnRenamed("first_id", "first_round")


def pattern_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each deployed pattern against the best result of an exhaustive search on noise."""
    tables = Tables(spark, data_dir)
    rows_df = tables.judged_rows()
    deployed_df = tables["deployed_patterns"]
    return significance.pattern_significance(rows_df, deployed_df, FEATURES)


def tree_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 decision tree to the errors, the usual baseline for an explanation table."""
    return fit_decision_tree(Tables(spark, data_dir).judged_rows(), FEATURES)


def additive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive baseline with one weight per feature value and no feature interactions."""
    return fit_additive_model(Tables(spark, data_dir).judged_rows(), FEATURES)
