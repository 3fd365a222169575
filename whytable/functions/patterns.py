"""Predicates and sort keys for patterns.

A pattern has one value per feature: null is a wildcard, anything else is a *constant*. In a data
row null means unknown, and an unknown value matches only a wildcard. Patterns and rows are passed
as one SQL expression per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from whytable.functions.information import descending_sort_key
from whytable.functions.sql_text import combine


def matches(pattern: Sequence[str], row: Sequence[str]) -> str:
    """Return a predicate that is true when the row matches every constant in the pattern."""
    return combine(
        "AND", (f"({a} IS NULL OR {a} <=> {b})" for a, b in zip(pattern, row))
    )


def same_pattern(left: Sequence[str], right: Sequence[str]) -> str:
    """Compare two patterns with null-safe equality, so a wildcard equals only a wildcard."""
    return combine("AND", (f"{a} <=> {b}" for a, b in zip(left, right)))


def lca(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Return the lowest common ancestor of two rows: the most specific pattern matching both."""
    return [f"if({a} = {b}, {a}, NULL)" for a, b in zip(left, right)]


def constants(pattern: Sequence[str]) -> str:
    """Count the non-wildcard features in the pattern."""
    return combine("+", (f"int({value} IS NOT NULL)" for value in pattern))


def nulls_last_sort_keys(pattern: Sequence[str]) -> list[str]:
    """Return ascending sort keys for each feature in order, with nulls (wildcards) last."""
    return [key for value in pattern for key in (f"{value} IS NULL", value)]


def gain_sort_keys(gain: str, pattern: Sequence[str]) -> list[str]:
    """Return ascending sort keys: highest gain, fewest constants, then ``nulls_last_sort_keys``."""
    return [
        descending_sort_key(gain),
        constants(pattern),
        *nulls_last_sort_keys(pattern),
    ]
