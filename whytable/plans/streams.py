"""Streaming jobs, backfilled from the stored tables.

Each job receives its input in three batches and is restarted between them. Output tables and state
are written to ``out_dir`` so that a later call can resume; without ``out_dir``, they last only for
the application's lifetime. To use a live source, construct the same job and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whytable.sources.folders import create_temp_folder
from whytable.sources.tables import EXPORT_HEADER, FEATURES, Tables
from whytable.streaming.backfill import backfill, backfill_exports
from whytable.streaming.evolving import EvolvingExplanation
from whytable.streaming.ingest import ExportIngestion
from whytable.streaming.observations import ContinuousRefit, RunningPatternStats
from whytable.streaming.predictions import (
    DailyTraffic,
    PredictionScoring,
    WeeklyTopPattern,
)
from whytable.streaming.verdicts import ErrorCounts, VerdictPairing


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV exports exactly once and count accepted and rejected lines per file."""
    job = ExportIngestion(
        spark, out_dir or create_temp_folder(spark, "ingest"), EXPORT_HEADER
    )
    return backfill_exports(
        job, Tables(spark, data_dir)["observation_lines"], EXPORT_HEADER
    )


def stream_score_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each incoming prediction's error probability using the deployed table."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "live-scores")
    job = PredictionScoring(spark, folder, tables["deployed_patterns"], FEATURES)
    return backfill(job, _log(tables))


def stream_daily_pattern_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count daily predictions and expected errors per deployed pattern, separating late events."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "traffic")
    job = DailyTraffic(spark, folder, tables["deployed_patterns"], FEATURES)
    return backfill(job, _log(tables))


def stream_weekly_top_pattern(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the one- or two-feature pattern that best explains each week's positive predictions."""
    job = WeeklyTopPattern(
        spark, out_dir or create_temp_folder(spark, "weekly"), FEATURES
    )
    return backfill(job, _log(Tables(spark, data_dir)))


def stream_pattern_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running statistics for each deployed pattern and flag those that need refitting."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "live-stats")
    job = RunningPatternStats(spark, folder, tables["deployed_patterns"], FEATURES)
    return backfill(job, (tables.judged_rows(), "id"))


def stream_refit_multipliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Continuously refit the deployed patterns' multipliers on all observations seen so far."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "live-fit")
    job = ContinuousRefit(spark, folder, tables["deployed_patterns"], FEATURES)
    return backfill(job, (tables.judged_rows(), "id")).drop(*FEATURES)


def stream_join_annotations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join predictions to annotations made within a week, flagging errors as labels arrive."""
    tables = Tables(spark, data_dir)
    job = VerdictPairing(spark, out_dir or create_temp_folder(spark, "pairs"))
    return backfill(job, _log(tables), _annotation_history(tables))


def stream_upsert_error_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert error counts per feature combination as labels arrive or are corrected."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "error-counts")
    job = ErrorCounts(spark, folder, tables["prediction_log"], FEATURES)
    return backfill(job, _annotation_history(tables))


def stream_evolving_explanation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ten patterns explaining the last four weeks' errors and return all versions."""
    tables = Tables(spark, data_dir)
    folder = out_dir or create_temp_folder(spark, "evolving")
    job = EvolvingExplanation(spark, folder, tables["deployed_patterns"], FEATURES)
    return backfill(job, _log(tables), _annotation_history(tables))


def _log(tables: Tables) -> tuple[DataFrame, str]:
    return tables["prediction_log"], "received_at"


def _annotation_history(tables: Tables) -> tuple[DataFrame, str]:
    return tables["annotations"], "annotated_at"
