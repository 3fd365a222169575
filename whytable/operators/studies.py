"""Evaluate learner hyperparameters: table size, sample size and random seed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from whytable.cluster import create_small_df
from whytable.columns import RUN_COLUMN, get_nullable_schema
from whytable.functions.sql_text import text
from whytable.operators.bitmap import Signature
from whytable.operators.candidates import score_candidates
from whytable.operators.editing import exclude_known
from whytable.operators.lattice import expand_ancestors
from whytable.operators.learning import Learner
from whytable.operators.relational import aggregate, count_outcomes, null_safe_join
from whytable.operators.sampling import DIRECTIONS, residual_sample
from whytable.operators.scoring import scored_cells
from whytable.operators.search import SampledSearch
from whytable.operators.segments import decode_segments, load_segments_per_run
from whytable.operators.training import TrainingData


def cross_validate(
    df: DataFrame, features: Sequence[str], folds: int = 3, learner: Learner = Learner()
) -> DataFrame:
    """Return each fold's mean training and test loss after each pattern is added.

    All folds are trained together. A row's ``fold`` is its integer id modulo ``folds``.
    ``multipliers`` holds all model parameters at that table size. A table has enough patterns once
    ``test_loss`` stops decreasing.
    """
    fold_expr = f"pmod(id, {folds})"
    train_outcomes = [f"if({fold_expr} = {fold}, NULL, p)" for fold in range(folds)]
    with TrainingData(df, features, train_outcomes) as data:
        history = list(learner.grow(data))
    signature = Signature(
        get_nullable_schema(df, features), [t.values for t in history[-1]], RUN_COLUMN
    )
    test_df = signature.tag(df.selectExpr("*", f"int({fold_expr}) AS {RUN_COLUMN}"))
    counts_df = count_outcomes(test_df, [RUN_COLUMN, *signature.columns])
    test_segments = load_segments_per_run(
        decode_segments(counts_df, signature, [RUN_COLUMN]), history[-1]
    )

    rows = []
    for run, segments in enumerate(test_segments):
        final_table = history[-1][run]
        train_count = final_table.patterns[0].support
        for tables, pattern in zip(
            history, final_table.patterns if train_count else ()
        ):
            multipliers = tables[run].multipliers
            loss = segments.loss(
                np.pad(multipliers, (0, len(final_table) - len(multipliers)))
            )
            mean_losses = (
                pattern.kl / train_count,
                loss / segments.rows if segments.rows else None,
            )
            rows.append(
                (
                    run,
                    pattern.pattern_id,
                    *pattern.values,
                    multipliers.tolist(),
                    *mean_losses,
                )
            )
    schema = StructType().add("fold", "integer").add("pattern_id", "long")
    schema = StructType([*schema, *get_nullable_schema(df, features)])
    schema.add("multipliers", ArrayType(DoubleType()))
    schema.add("train_loss", "double").add("test_loss", "double")
    return create_small_df(df.sparkSession, rows, schema)


def pattern_stability(
    df: DataFrame,
    features: Sequence[str],
    seeds: Sequence[int],
    search: SampledSearch = SampledSearch(),
    learner: Learner = Learner(),
) -> DataFrame:
    """Train once per seed and return each pattern's count of ``runs`` and lowest id (``first_id``)."""
    learner = replace(learner, search=replace(search, seed=tuple(seeds)))
    with TrainingData(df, features, ["p"] * len(seeds)) as data:
        tables = learner.learn_all(data)
    patterns_by_values = defaultdict(list)
    for table in tables:
        for pattern in table.patterns[1:]:
            patterns_by_values[pattern.values].append(pattern)
    rows = [
        (
            *values,
            len(group),
            min(p.pattern_id for p in group),
            group[0].support,
            group[0].observation,
        )
        for values, group in patterns_by_values.items()
    ]
    schema = (
        get_nullable_schema(df, features)
        .add("runs", "integer")
        .add("first_id", "integer")
    )
    schema.add("support", "long").add("observation", "double")
    return create_small_df(df.sparkSession, rows, schema)


def sample_size_sweep(
    df: DataFrame, patterns_df: DataFrame, features: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return the number of new ``candidates`` and their ``best_gain`` per direction and sample size.

    Smaller samples are prefixes of larger ones, so all candidates are scored in one pass.
    """
    sample_df = residual_sample(
        df, patterns_df, features, max(sizes), directions=DIRECTIONS
    )
    first_seen_df = aggregate(
        expand_ancestors(sample_df, features),
        [*features, "direction"],
        "min(position) AS position",
    )
    ancestor_stats_df = scored_cells(df, patterns_df, features).ancestors_of(sample_df)
    gains_df = score_candidates(exclude_known(ancestor_stats_df, patterns_df, features))
    candidates_df = null_safe_join(first_seen_df, gains_df, features, "inner")

    def build_summary_expr(direction: str, size: int) -> str:
        filter_clause = (
            f"FILTER (WHERE direction = {text(direction)} AND position <= {size})"
        )
        return (
            f"struct({text(direction)} AS direction, {size} AS sample_size,"
            f" count(*) {filter_clause} AS candidates, max(gain) {filter_clause} AS best_gain)"
        )

    summaries_sql = ", ".join(
        build_summary_expr(direction, size)
        for direction in DIRECTIONS
        for size in sizes
    )
    return candidates_df.selectExpr(f"array({summaries_sql}) AS _lines").selectExpr(
        "inline(_lines)"
    )
