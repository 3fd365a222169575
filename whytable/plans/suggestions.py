"""Jobs that process the unbounded list of user-suggested patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import new_scratch_path
from whytable.operators import candidates, editing, lattice, mining
from whytable.sources.pattern_store import save_patterns
from whytable.sources.tables import FEATURES, Tables


def expand_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each suggestion into all of its ancestor patterns, including itself."""
    return lattice.expand_ancestors(
        _load_suggestions(Tables(spark, data_dir)), FEATURES
    )


def exclude_known_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggestions that are not already in the deployed table."""
    tables = Tables(spark, data_dir)
    return editing.exclude_known(
        _load_suggestions(tables), tables["deployed_patterns"], FEATURES
    )


def score_suggested_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suggestion's exact support, rates and gain over the deployed table."""
    tables = Tables(spark, data_dir)
    scored_df = candidates.score_listed_patterns(
        tables.deployed_cells(), _load_suggestions(tables)
    )
    return scored_df.select(
        "suggestion_id", "support", "observation", "estimate", "gain"
    )


def approx_suggestion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coverage and error rate for every suggestion, however rare, without scoring rows."""
    tables = Tables(spark, data_dir)
    rates_df = mining.with_pattern_rates(
        tables.judged_rows(), _load_suggestions(tables), FEATURES
    )
    return rates_df.drop(*FEATURES)


def append_best_suggestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the deployed patterns plus the highest-gain suggestion as ``patterns_appended``."""
    tables = Tables(spark, data_dir)
    deployed_df = tables["deployed_patterns"]
    distinct_df = tables["suggested_patterns"].select(*FEATURES).distinct()
    scored_df = candidates.score_listed_patterns(
        tables.deployed_cells(), distinct_df
    ).filter("support > 0")
    best_df = candidates.top_candidates(scored_df, deployed_df, FEATURES)
    updated_df = editing.append_pattern(
        deployed_df, best_df.select(*FEATURES, "multiplier", "gain")
    )
    return save_patterns(
        updated_df, out_dir or new_scratch_path(spark, "appended"), "patterns_appended"
    )


def _load_suggestions(tables: Tables) -> DataFrame:
    return tables["suggested_patterns"].select("suggestion_id", *FEATURES)
