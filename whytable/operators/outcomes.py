"""Derive the outcomes to explain from a prediction log and human annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from whytable.functions.sql_text import (
    quote_identifier,
    quote_identifiers,
    struct_of,
    text,
)
from whytable.operators.relational import aggregate, latest_per_key

_OUTCOME_CONDITIONS = {
    "fp": "{pred} = 1 AND {label} = 0",
    "fn": "{pred} = 0 AND {label} = 1",
    "error": "{pred} != {label}",
    "pred": "{pred} = 1",
}


def derive_outcome(
    df: DataFrame,
    label_col: str = "label",
    pred_col: str = "pred",
    kind: str = "error",
    name: str = "target",
) -> DataFrame:
    """Add a 0/1 outcome: false positive (``fp``), false negative (``fn``), ``error`` or ``pred``.

    The outcome is null unless every column it depends on is 0 or 1.
    """
    if kind not in _OUTCOME_CONDITIONS:
        raise ValueError(
            f"kind must be one of {list(_OUTCOME_CONDITIONS)}, not {kind!r}"
        )
    required_cols = [pred_col] if kind == "pred" else [pred_col, label_col]
    is_valid_expr = " AND ".join(
        f"{column} IN (0, 1)" for column in quote_identifiers(required_cols)
    )
    outcome_expr = _OUTCOME_CONDITIONS[kind].format(
        pred=quote_identifier(pred_col), label=quote_identifier(label_col)
    )
    return df.selectExpr(
        "*",
        f"if({is_valid_expr}, int({outcome_expr}), NULL) AS {quote_identifier(name)}",
    )


def with_error_flags(df: DataFrame) -> DataFrame:
    """Add ``fp`` and ``fn`` flags derived from the ``pred`` and ``label`` columns."""
    return derive_outcome(
        derive_outcome(df, kind="fp", name="fp"), kind="fn", name="fn"
    )


def deduplicate_predictions(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate predictions, keeping the given columns. Redelivered rows are exact duplicates."""
    return log_df.select("prediction_id", *quote_identifiers(columns)).distinct()


def get_latest_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the latest label for each photo, ignoring labels other than 0 or 1."""
    valid_df = annotations_df.filter("label IN (0, 1)").select(
        "photo_id", "annotated_at", "annotation_id", "label"
    )
    return latest_per_key(valid_df, ["photo_id"], ["annotated_at", "annotation_id"])


def labelled_predictions(
    log_df: DataFrame, annotations_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join 0/1 predictions to each photo's latest label and add the outcome columns.

    The result has ``prediction_id``, the given columns of the log, ``pred``, ``label``, ``fp``,
    ``fn`` and ``target``, which is 1 for either kind of error.
    """
    predictions_df = deduplicate_predictions(
        log_df.filter("pred IN (0, 1)"), ["photo_id", *columns, "pred"]
    )
    labels_df = get_latest_labels(annotations_df).select("photo_id", "label")
    return derive_outcome(
        with_error_flags(predictions_df.join(labels_df, "photo_id").drop("photo_id"))
    )


def find_version_disagreements(
    log_df: DataFrame, features: Sequence[str], first_version: str, second_version: str
) -> DataFrame:
    """Compare two model versions' latest predictions, returning one row per photo scored by both.

    ``target`` is 1 if they differ. ``id`` is the photo id; features come from the first version.
    """

    def latest_value_expr(version: str, value_expr: str) -> str:
        sort_key = f"if(model_version = {text(version)}, struct(predicted_at, prediction_id), NULL)"
        return f"max_by({value_expr}, {sort_key})"

    latest_df = aggregate(
        log_df.filter(
            f"pred IN (0, 1) AND model_version IN ({text(first_version)}, {text(second_version)})"
        ),
        ["photo_id"],
        f"{latest_value_expr(first_version, struct_of([*features, 'pred']))} AS _first",
        f"{latest_value_expr(second_version, 'pred')} AS _second",
    )
    return latest_df.filter("_first IS NOT NULL AND _second IS NOT NULL").selectExpr(
        "photo_id AS id",
        *(f"_first.{name}" for name in quote_identifiers(features)),
        "int(_first.pred != _second) AS target",
    )
