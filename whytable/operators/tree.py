"""A shallow decision tree, used as a baseline for explanation tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from whytable.cluster import create_small_df
from whytable.functions.information import entropy_bits, descending_sort_key
from whytable.functions.sql_text import (
    array_literal,
    number,
    quote_identifier,
    sql_type_name,
)
from whytable.operators.relational import count_outcomes, top_k, unpivot


@dataclass
class _Node:
    support: int
    positives: int
    feature: str | None = None
    code: Any = None


def fit_decision_tree(
    df: DataFrame, features: Sequence[str], max_depth: int = 3, min_gain: float = 1.0
) -> DataFrame:
    """Fit a binary tree level by level, with one scan per level that shuffles only counts.

    A split sends rows matching one code left and all other rows, including nulls, right. Its
    information gain must exceed ``min_gain`` bits. A node's ``path`` is ``T`` followed by ``L`` or
    ``R`` for each branch taken from the root.
    """
    nodes = {"T": _Node(*df.selectExpr("count(*)", "coalesce(sum(p), 0)").first())}
    leaves = ["T"]
    code_type = unpivot(df, features).schema["_code"].dataType
    while leaves and len(leaves[0]) <= max_depth:
        splits = _find_best_splits(df, features, code_type, nodes, leaves, min_gain)
        parents, leaves = [leaves[split["_leaf"]] for split in splits], []
        for path, split in zip(parents, splits):
            node = nodes[path]
            node.feature, node.code = features[split["_feature"]], split["_code"]
            left = nodes[path + "L"] = _Node(split["support"], split["sum_p"])
            nodes[path + "R"] = _Node(
                node.support - left.support, node.positives - left.positives
            )
            leaves += [path + "L", path + "R"]

    schema = StructType().add("path", "string").add("feature", "string")
    schema.add("left_codes", ArrayType(code_type))
    rows = (
        (
            path,
            node.feature,
            [node.code] if node.feature else None,
            node.support,
            node.positives,
        )
        for path, node in sorted(nodes.items())
    )
    return create_small_df(
        df.sparkSession, rows, schema.add("support", "long").add("sum_p", "long")
    ).selectExpr(
        "path",
        "feature",
        "left_codes",
        "if(feature IS NULL, NULL, false) AS null_left",
        "support",
        "try_divide(sum_p, support) AS observation",
        f"{entropy_bits('support', 'sum_p')} AS kl",
    )


def _find_best_splits(
    df: DataFrame,
    features: Sequence[str],
    code_type: DataType,
    nodes: dict[str, _Node],
    leaves: Sequence[str],
    min_gain: float,
) -> list[Row]:
    """Return the best split for each leaf, if its gain exceeds ``min_gain``."""

    def build_leaf_index_expr(path: str) -> str:
        node = nodes[path]
        if node.feature is None:
            return str(leaves.index(path)) if path in leaves else "-1"
        value = f"CAST({quote_identifier(node.feature)} AS {sql_type_name(code_type)})"
        branches = (
            f"{build_leaf_index_expr(path + 'L')}, {build_leaf_index_expr(path + 'R')}"
        )
        return f"if({value} <=> {array_literal([node.code], code_type)}[0], {branches})"

    leaf_rows_df = df.selectExpr("*", f"{build_leaf_index_expr('T')} AS _leaf").filter(
        "_leaf >= 0"
    )
    leaf_support = (
        f"{array_literal((nodes[path].support for path in leaves), LongType())}[_leaf]"
    )
    leaf_positives = f"{array_literal((nodes[path].positives for path in leaves), LongType())}[_leaf]"
    right_entropy = entropy_bits(
        f"{leaf_support} - support", f"{leaf_positives} - sum_p"
    )
    gain = f"{entropy_bits(leaf_support, leaf_positives)} - {entropy_bits('support', 'sum_p')} - {right_entropy}"
    values_df = unpivot(leaf_rows_df, features).filter("_code IS NOT NULL")
    splits_df = count_outcomes(values_df, ["_leaf", "_feature", "_code"])
    sort_keys = [descending_sort_key("gain"), "_feature", "_code"]
    best_df = top_k(
        splits_df.selectExpr("*", f"{gain} AS gain"), sort_keys, 1, ["_leaf"]
    )
    return best_df.filter(f"gain > {number(min_gain)}").collect()
