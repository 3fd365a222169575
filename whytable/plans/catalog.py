"""Jobs that maintain saved explanation tables and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import new_scratch_path
from whytable.operators.editing import merge_edits
from whytable.operators.scoring import with_support
from whytable.operators.wording import describe_patterns
from whytable.sources.batch_tables import BatchTable
from whytable.sources.pattern_store import export_csv, read_report, save_named_tables
from whytable.sources.tables import FEATURES, SET_KEYS, Tables


def save_pattern_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each named pattern set separately with recomputed statistics, and read them all back."""
    tables = Tables(spark, data_dir)
    named_sets_df = tables["pattern_sets"].filter("set_name != ''")
    stats_df = with_support(tables.judged_rows(), named_sets_df, FEATURES, SET_KEYS)
    return save_named_tables(
        stats_df, out_dir or new_scratch_path(spark, "sets"), "set_name"
    )


def export_pattern_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the deployed table with pattern descriptions to ``report.csv`` and read it back."""
    out_dir = out_dir or new_scratch_path(spark, "report")
    tables = Tables(spark, data_dir)
    deployed_df = tables["deployed_patterns"]
    report_df = (
        describe_patterns(deployed_df, tables["feature_codes"], FEATURES)
        .join(with_support(tables.judged_rows(), deployed_df, FEATURES), "pattern_id")
        .drop(*FEATURES)
    )
    export_csv(report_df, out_dir, "report")
    return read_report(spark, out_dir, "report", report_df.schema)


def merge_pattern_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the requested edits into the stored pattern sets and write a new version.

    The first run in a directory initialises the store from ``pattern_sets``.
    """
    tables = Tables(spark, data_dir)
    store = BatchTable(spark, out_dir or new_scratch_path(spark, "edited"))
    if not store.batches():
        store.write(tables["pattern_sets"].selectExpr("*", "'kept' AS status"), batch=0)
    merged_df = merge_edits(store.newest(), tables["pattern_edits"], FEATURES, SET_KEYS)
    return store.write(merged_df, batch=store.batches()[-1] + 1)
