"""Jobs that generate and score candidate patterns from sampled or manually selected probe rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.operators import candidates, sampling, search, studies
from whytable.operators.scoring import ESTIMATE, OBSERVATION
from whytable.sources.tables import FEATURES, Tables


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic samples of rows with low and high residuals under the deployed table."""
    tables = Tables(spark, data_dir)
    rows_df = tables.judged_rows()
    deployed_df = tables["deployed_patterns"]
    return sampling.residual_sample(
        rows_df, deployed_df, FEATURES, directions=sampling.DIRECTIONS
    )


def common_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observation-probe pairs by their lowest common ancestor (shared feature values)."""
    tables = Tables(spark, data_dir)
    return candidates.lca_patterns(tables.deployed_cells(), tables["probe_rows"])


def rollup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ``common_ancestors`` totals to every ancestor pattern."""
    return candidates.rollup_candidates(common_ancestors(spark, data_dir), FEATURES)


def correct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pair totals from ``rollup_candidates`` to exact observation totals."""
    probes_df = Tables(spark, data_dir)["probe_rows"]
    return candidates.correct_counts(
        rollup_candidates(spark, data_dir), probes_df, FEATURES
    )


def candidate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-dataset support and rates for every pattern that matches a probe row."""
    tables = Tables(spark, data_dir)
    measures_df = tables.deployed_cells().ancestors_of(tables["probe_rows"])
    return measures_df.selectExpr(
        *FEATURES,
        "probes",
        "probes * support AS pairs",
        "support",
        f"{OBSERVATION} AS observation",
        f"{ESTIMATE} AS estimate",
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe-matching pattern's initial multiplier and gain over the deployed table."""
    tables = Tables(spark, data_dir)
    scored_df = candidates.score_candidates(
        tables.deployed_cells().ancestors_of(tables["probe_rows"])
    )
    return scored_df.select(*FEATURES, "support", "gain", "multiplier")


def propose_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next pattern that a sampled search would add to the deployed table."""
    tables = Tables(spark, data_dir)
    best_df = search.propose_pattern(
        tables.judged_rows(), tables["deployed_patterns"], FEATURES
    )
    return best_df.drop("position")


def sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate count and best gain across sample sizes and directions."""
    tables = Tables(spark, data_dir)
    rows_df = tables.judged_rows()
    deployed_df = tables["deployed_patterns"]
    return studies.sample_size_sweep(
        rows_df, deployed_df, FEATURES, sizes=(10, 100, 1000)
    )
