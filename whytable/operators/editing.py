"""Operators that initialise, append to and update stored pattern tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.columns import get_nullable_schema
from whytable.functions.sql_text import (
    quote_identifier,
    quote_identifiers,
    struct_of,
    sql_type_name,
)
from whytable.operators.relational import null_safe_join, latest_per_key


def root_pattern(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Create an unfitted table with only the all-wildcard pattern, so all estimates start at 0.5."""
    return df.selectExpr(
        "0L AS pattern_id",
        *(
            f"CAST(NULL AS {sql_type_name(field.dataType)}) AS {quote_identifier(field.name)}"
            for field in get_nullable_schema(df, features)
        ),
        "count(*) AS support",
        "avg(p) AS observation",
        "0D AS multiplier",
        "0D AS gain",
    )


def exclude_known(
    candidates_df: DataFrame, patterns_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the candidates that are not already in ``patterns_df``."""
    return null_safe_join(candidates_df, patterns_df, features, "anti")


def append_pattern(patterns_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append the single row of ``new_df``, if any, with the next pattern ID.

    Columns missing from either side are filled with nulls.
    """
    next_id = patterns_df.selectExpr("coalesce(max(pattern_id) + 1, 0)").scalar()
    return patterns_df.unionByName(
        new_df.withColumn("pattern_id", next_id), allowMissingColumns=True
    )


def apply_update(
    patterns_df: DataFrame, update_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply a scaling step's ``multiplier`` and ``observation``, flagging those rows ``updated``."""
    join_keys = [*by, "pattern_id"]
    changes_df = update_df.selectExpr(
        *quote_identifiers(join_keys), "struct(observation, multiplier) AS _change"
    )
    current_observation = (
        "observation" if "observation" in patterns_df.columns else "NULL"
    )
    updated_cols = {
        "updated": expr("_change IS NOT NULL"),
        "observation": expr(f"coalesce(_change.observation, {current_observation})"),
        "multiplier": expr("coalesce(_change.multiplier, multiplier)"),
    }
    return (
        null_safe_join(patterns_df, changes_df, join_keys, "left")
        .withColumns(updated_cols)
        .drop("_change")
    )


def merge_edits(
    patterns_df: DataFrame,
    edits_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Upsert each pattern's latest edit with a non-null multiplier, and add a ``status`` column.

    An edit can change an existing pattern's multiplier but never its features, so an ID always
    refers to the same pattern. The merge is idempotent: reapplying edits changes no pattern.
    """
    join_keys = [*by, "pattern_id"]
    payload_expr = struct_of([*features, "multiplier"])
    latest_edits_df = latest_per_key(
        edits_df.filter("multiplier IS NOT NULL"), join_keys, ["edited_at", "edit_id"]
    )
    target_df = patterns_df.selectExpr(
        *quote_identifiers(join_keys), f"{payload_expr} AS _stored"
    )
    source_df = latest_edits_df.selectExpr(
        *quote_identifiers(join_keys), f"{payload_expr} AS _edit"
    )
    return target_df.join(source_df, join_keys, "full").selectExpr(
        *quote_identifiers(join_keys),
        *(
            f"coalesce(_stored, _edit).{name} AS {name}"
            for name in quote_identifiers(features)
        ),
        "coalesce(_edit, _stored).multiplier AS multiplier",
        "CASE WHEN _edit IS NULL THEN 'kept' WHEN _stored IS NULL THEN 'inserted'"
        " ELSE 'updated' END AS status",
    )
