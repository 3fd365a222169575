"""Validate and prepare an input DataFrame for the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType

from whytable.columns import NON_FEATURE_COLUMNS, validate_features
from whytable.functions.sql_text import quote_identifier, quote_identifiers


def feature_columns(frame: DataFrame, *exclude: str) -> list[str]:
    """Return all column names in schema order, except ``NON_FEATURE_COLUMNS`` and ``exclude``."""
    excluded_names = {name.lower() for name in (*NON_FEATURE_COLUMNS, *exclude)}
    return [name for name in frame.columns if name.lower() not in excluded_names]


def is_binary(frame: DataFrame, column: str) -> str:
    """Build a SQL predicate checking that a column is exactly 0 or 1; the string ``1.0`` fails."""
    literals_by_type = {StringType: "'0', '1'", BooleanType: "false, true"}
    return f"{quote_identifier(column)} IN ({literals_by_type.get(type(frame.schema[column].dataType), '0, 1')})"


def prepare_input(
    frame: DataFrame,
    target: str = "target",
    id_col: str = "id",
    features: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    strict: bool = False,
    trust_ids: bool = False,
) -> DataFrame:
    """Return the valid rows with ``id``, the features, the outcome ``p`` and the ``keep`` columns.

    A row is valid if its id is non-null and its outcome passes ``is_binary``. Invalid rows are
    dropped, or fail the job that reads them when ``strict`` is set. If ids are known to be
    non-null, ``trust_ids`` skips the null check, which avoids scanning the table's largest column.
    """
    if features is None:
        features = feature_columns(frame, target, id_col, *keep)
    missing = [
        name for name in (target, id_col, *features, *keep) if name not in frame.columns
    ]
    if missing:
        raise ValueError(
            f"the input lacks the columns {missing}; it has {frame.columns}"
        )
    if target in features:
        raise ValueError(f"the outcome {target!r} cannot also be a feature")
    validate_features(frame, features)

    is_valid = is_binary(frame, target)
    if not trust_ids:
        is_valid = f"{quote_identifier(id_col)} IS NOT NULL AND {is_valid}"
    if strict:
        is_valid = (
            f"if({is_valid}, true, raise_error('a row lacks an id or a 0/1 outcome'))"
        )
    return frame.filter(is_valid).selectExpr(
        f"{quote_identifier(id_col)} AS id",
        *quote_identifiers(features),
        f"int({quote_identifier(target)}) AS p",
        *quote_identifiers(keep),
    )
