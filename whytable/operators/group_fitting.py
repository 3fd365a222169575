"""Refit stored patterns, either globally or per group for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DoubleType, LongType

from whytable.cluster import get_cpu_bound_partition_count
from whytable.columns import COUNT_COLUMNS
from whytable.functions.information import logistic2
from whytable.functions.sql_text import array_literal, quote_identifiers
from whytable.operators import segments as segment_limits
from whytable.operators.editing import apply_update
from whytable.operators.fitting import (
    FITTED_COLUMNS,
    MAX_STEPS,
    THRESHOLD,
    NotConverged,
    fit_table,
    scale,
)
from whytable.operators.matching import create_matcher
from whytable.operators.relational import sum_by_key, aggregate, null_safe_join
from whytable.operators.scoring import with_divergence, sum_by_pattern, scaling_step
from whytable.operators.segments import LocalSegments, count_segments, compute_segments
from whytable.operators.table import PatternTable, TableTooLongError
from whytable.sources.workspace import Workspace, materialise

_FIT_TYPE = pa.struct(
    {
        "support": pa.list_(pa.int64()),
        "observation": pa.list_(pa.float64()),
        "multiplier": pa.list_(pa.float64()),
        "loss": pa.float64(),
    }
)
_REPORT_COLUMNS = ("support", "observation", "multiplier")


def fit_multipliers(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    threshold: float = THRESHOLD,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Refit any number of stored patterns by iterative scaling, in a single scan of the input.

    Returns the patterns with ``FITTED_COLUMNS`` and ``updates``. Raises ``NotConverged`` if the
    fit does not converge within ``max_steps``.
    """
    output_columns = [*FITTED_COLUMNS, "updates"]
    try:
        table = PatternTable.from_frame(patterns_df, features)
    except TableTooLongError:
        fitted_df = fit_by_aggregations(
            df, patterns_df, features, [], threshold, max_steps
        )
        initial_df = patterns_df.selectExpr(
            "pattern_id", *quote_identifiers(features), "multiplier AS _given"
        )
        return (
            initial_df.join(fitted_df, "pattern_id", "left")
            .withColumn("multiplier", coalesce("multiplier", "_given"))
            .fillna(0, ["support", "updates"])
            .select("pattern_id", *quote_identifiers(features), *output_columns)
        )
    fit = fit_table(table, compute_segments(df, table), threshold, max_steps)
    return fit.table.to_frame(df.sparkSession, output_columns)


def fit_multipliers_per_group(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    threshold: float = THRESHOLD,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``support``, ``observation`` and fitted ``multiplier`` per group and matching pattern.

    Rows are pre-aggregated into segments per group, so large groups do not cause task skew. If
    there are so many patterns that a group's segments might not fit in a task, this falls back to
    ``fit_by_aggregations``. A fit that does not converge fails the job.
    """
    num_patterns = patterns_df.count()
    if num_patterns << min(num_patterns, 64) > segment_limits.MAX_LOCAL_ENTRIES:
        fitted_df = fit_by_aggregations(
            df, patterns_df, features, by, threshold, max_steps
        )
        return fitted_df.select(*quote_identifiers(by), "pattern_id", *_REPORT_COLUMNS)
    table = PatternTable.from_frame(patterns_df, features)
    pattern_ids = array_literal(
        (pattern.pattern_id for pattern in table.patterns), LongType()
    )
    initial_multipliers = array_literal(table.multipliers.tolist(), DoubleType())
    return (
        fit_in_tasks(
            count_segments(df, table, by), initial_multipliers, by, threshold, max_steps
        )
        .selectExpr("*", f"posexplode({pattern_ids}) AS (_i, pattern_id)")
        .selectExpr(
            *quote_identifiers(by),
            "pattern_id",
            *(f"_fit.{c}[_i] AS {c}" for c in _REPORT_COLUMNS),
        )
        .where("support > 0")
    )


def fit_in_tasks(
    segments_df: DataFrame,
    initial_multipliers: DataFrame | str,
    by: Sequence[str],
    threshold: float,
    max_steps: int,
) -> DataFrame:
    """Fit each group on the executors and return the result in a ``_fit`` struct column.

    The struct holds the ``loss`` and arrays of per-pattern statistics and multipliers.
    ``initial_multipliers`` is either a SQL array expression shared by all groups or a DataFrame
    with each group's ``_multipliers``.
    """

    def fit_group(records: list[dict], multipliers: list[float]) -> tuple:
        segments = LocalSegments(
            (tuple(record.values()) for record in records), len(multipliers)
        )
        fitted, _ = scale(
            segments, np.array(multipliers), threshold, max_steps=max_steps
        )
        observed = segments.positives / np.maximum(segments.support, 1)
        return (
            segments.support.astype(np.int64),
            observed,
            fitted,
            segments.loss(fitted),
        )

    @arrow_udf(from_arrow_type(_FIT_TYPE))
    def fit_groups(segment_lists: pa.Array, multipliers: pa.Array) -> pa.Array:
        return pa.array(
            map(fit_group, segment_lists.to_pylist(), multipliers.to_pylist()),
            _FIT_TYPE,
        )

    segments_expr = "collect_list(struct(_positions, support, sum_p)) AS _segments"
    groups_df = aggregate(segments_df, by, segments_expr)
    if isinstance(initial_multipliers, DataFrame):
        groups_df = null_safe_join(initial_multipliers, groups_df, by, "inner")
        initial_multipliers = "_multipliers"
    # Segments are small but CPU-intensive to fit, so Spark must not coalesce their partitions.
    repartitioned_df = groups_df.repartition(
        get_cpu_bound_partition_count(segments_df.sparkSession), *quote_identifiers(by)
    )
    return repartitioned_df.withColumn(
        "_fit", fit_groups("_segments", expr(initial_multipliers))
    ).drop("_segments")


def fit_by_aggregations(
    df: DataFrame,
    patterns_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    threshold: float,
    max_steps: int,
) -> DataFrame:
    """Run distributed iterative scaling for any number of patterns, segments and groups.

    Nothing is collected to the driver, and each iteration advances all groups by one step. Returns
    each matching pattern's final ``pattern_stats`` and its number of ``updates``.
    """
    join_keys = [*by, "pattern_id"]
    matcher = create_matcher(
        patterns_df.select("pattern_id", *quote_identifiers(features)), features
    )
    with Workspace(df.sparkSession) as workspace:
        matched_df = matcher.segments(df, by).selectExpr(
            "*", "_matches.pattern_id AS _segment"
        )
        segments_df = sum_by_key(matched_df, [*by, "_segment"], COUNT_COLUMNS)
        membership_df = workspace.store(
            segments_df.selectExpr("*", "explode(_segment) AS pattern_id")
        )
        initial_df = patterns_df.selectExpr("pattern_id", "multiplier", "0 AS updates")
        model_df = workspace.store(
            membership_df.select(*quote_identifiers(join_keys))
            .distinct()
            .join(initial_df, "pattern_id")
        )
        for _ in range(max_steps + 1):
            scored_df = aggregate(
                null_safe_join(membership_df, model_df, join_keys, "inner"),
                [*by, "_segment", *COUNT_COLUMNS],
                "collect_list(struct(pattern_id, multiplier)) AS _matches",
                f"{logistic2('sum(multiplier)')} AS q",
            )
            stats_df = with_divergence(sum_by_pattern(scored_df, by))
            updated_df = apply_update(
                model_df, scaling_step(stats_df, threshold, by), by
            )
            updated_df = workspace.store(
                updated_df.withColumn("updates", expr("updates + int(updated)"))
            )
            if updated_df.where("updated").isEmpty():
                update_counts_df = model_df.select(
                    *quote_identifiers(join_keys), "updates"
                )
                return materialise(
                    null_safe_join(stats_df, update_counts_df, join_keys, "inner")
                )
            workspace.release(model_df)
            model_df = updated_df
    raise NotConverged(f"the fit did not converge in {max_steps} steps")
