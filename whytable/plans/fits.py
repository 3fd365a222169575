"""Jobs that fit the multipliers of existing patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import new_scratch_path
from whytable.operators import editing, fitting, group_fitting, scoring
from whytable.sources.pattern_store import save_patterns
from whytable.sources.tables import FEATURES, SET_KEYS, Tables


def root_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial table: the unfitted root pattern with the overall outcome rate."""
    return editing.root_pattern(Tables(spark, data_dir).judged_rows(), FEATURES)


def scaling_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iterative scaling step, updating the worst-fitting pattern in each pattern set."""
    tables = Tables(spark, data_dir)
    pattern_sets_df = tables["pattern_sets"]
    stats_df = scoring.pattern_stats(
        tables.judged_rows(), pattern_sets_df, FEATURES, SET_KEYS
    )
    updated_df = editing.apply_update(
        pattern_sets_df, scoring.scaling_step(stats_df, by=SET_KEYS), SET_KEYS
    )
    return updated_df.select(
        *SET_KEYS, "pattern_id", "updated", "observation", "multiplier"
    )


def fit_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed multipliers until no pattern's divergence exceeds one bit."""
    tables = Tables(spark, data_dir)
    df = tables.judged_rows()
    deployed_df = tables["deployed_patterns"]
    return group_fitting.fit_multipliers(df, deployed_df, FEATURES).drop(*FEATURES)


def fit_multipliers_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed multipliers separately for each site."""
    tables = Tables(spark, data_dir)
    df = tables.judged_rows().filter("site IS NOT NULL")
    deployed_df = tables["deployed_patterns"]
    return group_fitting.fit_multipliers_per_group(df, deployed_df, FEATURES, ["site"])


def fit_maximum_likelihood(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the deployed multipliers by maximum likelihood and save them as ``patterns_fitted``."""
    tables = Tables(spark, data_dir)
    df = tables.judged_rows()
    deployed_df = tables["deployed_patterns"]
    fitted_df = fitting.fit_maximum_likelihood(df, deployed_df, FEATURES)
    saved_df = save_patterns(
        fitted_df, out_dir or new_scratch_path(spark, "fitted"), "patterns_fitted"
    )
    return saved_df.drop(*FEATURES)


def loss_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total loss after each deployed pattern is added and fitted."""
    tables = Tables(spark, data_dir)
    return fitting.kl_trace(tables.judged_rows(), tables["deployed_patterns"], FEATURES)


def prune_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant patterns from the deployed table."""
    tables = Tables(spark, data_dir)
    return fitting.prune_patterns(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES
    )
