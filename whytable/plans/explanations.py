"""Jobs that train explanation tables: the root plus nine patterns, unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.cluster import new_scratch_path, persisted
from whytable.operators.binning import UNKNOWN_BIN, bin_ranges, with_quantile_bins
from whytable.operators.group_learning import explain_groups
from whytable.operators.inputs import feature_columns, prepare_input
from whytable.operators.learning import Learner, explain_outcomes
from whytable.operators.outcomes import find_version_disagreements
from whytable.operators.search import BeamSearch, ExhaustiveSearch, SampledSearch
from whytable.operators.table import PatternTable, union_pattern_tables
from whytable.sources.csv_files import restore_exports
from whytable.sources.folders import scratch_folder
from whytable.sources.pattern_store import save_named_tables, save_patterns
from whytable.sources.tables import EXPORT_HEADER, FEATURES, Tables, overwrite_table
from whytable.workflows import (
    explain_file,
    compute_fingerprint,
    learn_resumably,
    publish,
)

# Sampling high-residual rows finds rare errors, so it is used unless a job needs another strategy.
_HIGH_RESIDUAL_LEARNER = Learner(SampledSearch(prefer="high"))

_BINS = {"sharpness": "sharpness_bin", "size_kb": "size_bin"}


def explain_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain the classifier's errors and save ``patterns_target`` and ``loss_trace``."""
    out_dir = out_dir or new_scratch_path(spark, "target")
    patterns_df = _learn(Tables(spark, data_dir).judged_rows(), FEATURES, Learner())
    overwrite_table(patterns_df.select("pattern_id", "kl"), out_dir, "loss_trace")
    return save_patterns(patterns_df, out_dir, "patterns_target")


def explain_high_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain errors by sampling high-residual rows, which helps find rare patterns."""
    return _learn(
        Tables(spark, data_dir).judged_rows(), FEATURES, _HIGH_RESIDUAL_LEARNER
    )


def explain_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain errors using exhaustive search, so the result does not depend on sampling."""
    return _learn(
        Tables(spark, data_dir).judged_rows(), FEATURES, Learner(ExhaustiveSearch())
    )


def explain_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived exports as CSV files and run the file-to-file workflow on them."""
    with scratch_folder(spark) as exports_dir:
        restore_exports(
            Tables(spark, data_dir)["observation_lines"], EXPORT_HEADER, exports_dir
        )
        return explain_file(
            spark, exports_dir, out_dir or new_scratch_path(spark, "csv")
        ).patterns


def explain_each_outcome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain false positives, false negatives and predictions together; save a table for each."""
    out_dir = out_dir or new_scratch_path(spark, "each-outcome")
    tables_by_outcome = explain_outcomes(
        Tables(spark, data_dir)["observations"], ("fp", "fn", "pred")
    )
    for outcome, table in tables_by_outcome.items():
        save_patterns(table.to_frame(spark), out_dir, f"patterns_{outcome}")
    keyed_tables = [((outcome,), table) for outcome, table in tables_by_outcome.items()]
    return union_pattern_tables(
        spark, keyed_tables, StructType().add("outcome", "string")
    )


def explain_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain false negatives in two phases, resuming the second from the first one's checkpoint.

    Checkpoints are stored in ``out_dir``, so a rerun on the same data also resumes after a crash.
    """
    out_dir = out_dir or new_scratch_path(spark, "resumed")
    df = Tables(spark, data_dir).judged_rows("fn")
    state_dir = f"{out_dir}/progress/{compute_fingerprint(df, FEATURES)}"
    learn_resumably(df, FEATURES, state_dir, Learner(max_patterns=4))
    table = learn_resumably(df, FEATURES, state_dir)
    return save_patterns(table.to_frame(spark), out_dir, "patterns_fn")


def extend_deployed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the deployed table and add three patterns; save the result as ``patterns_extended``."""
    tables = Tables(spark, data_dir)
    deployed_table = PatternTable.from_frame(tables["deployed_patterns"], FEATURES)
    table = Learner(max_patterns=3).learn(
        tables.judged_rows(), FEATURES, start=deployed_table
    )
    extended_df = table.to_frame(spark, ["support", "observation", "multiplier"])
    return save_patterns(
        extended_df, out_dir or new_scratch_path(spark, "extended"), "patterns_extended"
    )


def explain_wide_concepts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain missed photos by their objects, using beam search over billions of possible patterns."""
    photos_df = Tables(spark, data_dir).judged_photos()
    patterns_df = _learn(photos_df, feature_columns(photos_df), Learner(BeamSearch()))
    return publish(
        patterns_df, out_dir or new_scratch_path(spark, "concepts"), "target"
    )


def explain_wide_sampled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain missed photos using sampled search, which considers patterns of any length."""
    photos_df = Tables(spark, data_dir).judged_photos()
    patterns_df = _learn(photos_df, feature_columns(photos_df), Learner())
    return publish(patterns_df, out_dir or new_scratch_path(spark, "wide"), "target")


def explain_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain each site's errors separately and save all tables as ``patterns_per_site``."""
    df = Tables(spark, data_dir).judged_rows().filter("site IS NOT NULL")
    patterns_df = explain_groups(
        df, [name for name in FEATURES if name != "site"], ["site"]
    )
    rounded_df = patterns_df.selectExpr(
        "* EXCEPT (gain, kl)", "round(gain, 6) gain", "round(kl, 6) kl"
    )
    return overwrite_table(
        rounded_df, out_dir or new_scratch_path(spark, "sites"), "patterns_per_site"
    )


def explain_false_negatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain false negatives among damp photos, using the raw prediction log and human labels."""
    positives_df = Tables(spark, data_dir).labelled_predictions().filter("label = 1")
    with persisted(
        prepare_input(positives_df, "fn", "prediction_id", FEATURES)
    ) as input_df:
        patterns_df = _learn(input_df, FEATURES, _HIGH_RESIDUAL_LEARNER)
    return publish(patterns_df, out_dir or new_scratch_path(spark, "misses"), "fn")


def explain_per_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain each classifier version's errors and save a separate table per version."""
    out_dir = out_dir or new_scratch_path(spark, "versions")
    version_column = "model_version"
    labelled_df = Tables(spark, data_dir).labelled_predictions(version_column)
    input_df = prepare_input(
        labelled_df, "target", "prediction_id", FEATURES, keep=[version_column]
    )
    with persisted(input_df):
        patterns_df = explain_groups(
            input_df, FEATURES, [version_column], _HIGH_RESIDUAL_LEARNER
        )
    return save_named_tables(patterns_df, out_dir, version_column)


def explain_version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain where versions ``v1`` and ``v2`` disagree. No labels are required."""
    photos_df = find_version_disagreements(
        Tables(spark, data_dir)["prediction_log"], FEATURES, "v1", "v2"
    )
    with persisted(prepare_input(photos_df)) as input_df:
        return _learn(input_df, FEATURES, _HIGH_RESIDUAL_LEARNER)


def explain_binned_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain errors with measurement quartiles as extra features, treating nulls as a category.

    ``bin_ranges`` is saved alongside ``patterns_target`` because it is needed to interpret the bins.
    """
    out_dir = out_dir or new_scratch_path(spark, "binned")
    features = [*FEATURES, *_BINS.values()]
    with persisted(Tables(spark, data_dir).labelled_predictions(*_BINS)) as labelled_df:
        binned_df = with_quantile_bins(labelled_df, _BINS, bins=4).fillna(
            UNKNOWN_BIN, list(FEATURES)
        )
        overwrite_table(bin_ranges(binned_df, _BINS), out_dir, "bin_ranges")
        input_df = prepare_input(binned_df, "target", "prediction_id", features)
        return save_patterns(
            _learn(input_df, features, _HIGH_RESIDUAL_LEARNER),
            out_dir,
            "patterns_target",
        )


def explain_late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain which line items ship over 90 days after ordering, using order and customer features."""
    tables = Tables(spark, data_dir)
    customers_df = tables["customer"].withColumnRenamed("c_custkey", "o_custkey")
    orders_df = tables["orders"].join(customers_df, "o_custkey")
    line_items_df = tables["lineitem"].withColumnRenamed("l_orderkey", "o_orderkey")
    # Force a sort-merge join: both sides grow with the data, and column pruning can make a wide
    # table look small enough to broadcast.
    shipments_df = line_items_df.join(orders_df.hint("merge"), "o_orderkey").selectExpr(
        "o_orderkey AS id",
        "o_orderpriority",
        "o_orderstatus",
        "c_mktsegment",
        "int(c_nationkey) AS c_nationkey",
        "year(o_orderdate) AS order_year",
        "l_shipdate > o_orderdate + INTERVAL 90 DAYS AS target",
    )
    return _learn(
        prepare_input(shipments_df),
        feature_columns(shipments_df),
        Learner(ExhaustiveSearch()),
    )


def _learn(df: DataFrame, features: Sequence[str], learner: Learner) -> DataFrame:
    return learner.learn(df, features).to_frame(df.sparkSession)
