"""End-to-end workflows with storage I/O: file-to-file runs and resumable training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import persisted
from whytable.functions.sql_text import quote_identifiers
from whytable.operators.inputs import prepare_input
from whytable.operators.learning import Explanation, Learner, explain_prepared
from whytable.operators.table import PatternTable
from whytable.operators.training import TrainingData
from whytable.sources.batch_tables import BatchTable
from whytable.sources.csv_files import scan_csv
from whytable.sources.folders import glob_paths, touch
from whytable.sources.pattern_store import export_csv, save_patterns


def explain_file(
    spark: SparkSession,
    path: str,
    out_dir: str,
    target: str = "target",
    learner: Learner = Learner(),
    strict: bool = False,
) -> Explanation:
    """Explain a column of CSV files; write ``patterns_<target>.parquet`` and ``patterns.csv``.

    Raises ``ValueError``, and writes nothing, if the files lack the column, have no features or
    have no usable rows.
    """
    with persisted(
        prepare_input(scan_csv(spark, path), target, strict=strict)
    ) as prepared_df:
        explanation = explain_prepared(prepared_df, target, learner)
    return explanation._replace(patterns=publish(explanation.patterns, out_dir, target))


def publish(patterns_df: DataFrame, out_dir: str, outcome: str) -> DataFrame:
    """Overwrite the outcome's pattern table and the CSV report, and return the saved table."""
    saved_df = save_patterns(patterns_df, out_dir, f"patterns_{outcome}")
    export_csv(saved_df, out_dir, "patterns")
    return saved_df


def compute_fingerprint(
    df: DataFrame, features: Sequence[str], learner: Learner = Learner()
) -> str:
    """Hash the training data, features and settings, ignoring row order and ``max_patterns``."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in quote_identifiers(["id", *features, "p"])
    )
    data_checksum = tuple(
        df.selectExpr("count(*)", f"sum(hash({hash_args}) * 1BD)").first()
    )
    settings = list(features), replace(learner, max_patterns=0)
    return sha256(repr((data_checksum, settings)).encode()).hexdigest()[:32]


def learn_resumably(
    df: DataFrame,
    features: Sequence[str],
    checkpoint_dir: str,
    learner: Learner = Learner(),
) -> PatternTable:
    """Learn a pattern table, checkpointing it and its loss history (column ``kl``) after each fit.

    Rerunning with the same data and directory resumes from the latest complete checkpoint and
    gives the same result as an uninterrupted run. Raises ``ValueError`` if the directory contains
    checkpoints for different data or settings.
    """
    spark = df.sparkSession
    owner_marker = f"_owner-{compute_fingerprint(df, features, learner)}"
    if not all(
        path.endswith(owner_marker)
        for path in glob_paths(spark, checkpoint_dir, "_owner-*")
    ):
        raise ValueError(
            f"{checkpoint_dir} holds the progress of other rows or another learner"
        )
    touch(spark, f"{checkpoint_dir}/{owner_marker}")
    checkpoints = BatchTable(spark, checkpoint_dir)
    checkpoint_df = checkpoints.newest()
    table = (
        None
        if checkpoint_df is None
        else PatternTable.from_frame(checkpoint_df, features)
    )
    num_restored = 0 if table is None else len(table)
    if num_restored > learner.max_patterns:
        return table
    resumed_learner = replace(
        learner, max_patterns=learner.max_patterns - max(num_restored - 1, 0)
    )
    with TrainingData(df, features) as training_data:
        for (table,) in resumed_learner.grow(training_data, table):
            if len(table) > num_restored:
                checkpoints.write(table.to_frame(spark), batch=len(table) - 1)
    return table
