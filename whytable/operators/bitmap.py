"""Comparing every row with a short list of patterns, without a join.

Pattern ``i`` of the list is bit ``i`` of a bit set. For each feature, a lookup table gives the
patterns that accept a value. The patterns that match a row are then the intersection of one lookup
per feature, however many patterns there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from whytable.functions.sql_text import (
    array_literal,
    combine,
    quote_identifier,
    quote_identifiers,
)

# The sign bit of a word stays unused.
WORD_BITS = 63

# Longer lists of patterns are matched by joins.
MAX_INDEXED_PATTERNS = 8 * WORD_BITS


class Signature:
    """The set of patterns that match a row, kept in the integer ``columns``.

    Several lists can be indexed together; the expression ``selector`` says which one applies to a
    row. The lookup tables are constant arrays, so new patterns do not need new generated code.
    """

    def __init__(
        self,
        fields: StructType,
        pattern_lists: Sequence[Sequence[Sequence[Any]]],
        selector: str = "0",
    ):
        self._fields = fields
        self._pattern_lists = pattern_lists
        self._selector = selector
        longest = max(map(len, pattern_lists), default=0)
        self.columns = [
            f"_signature{word}" for word in range(max(1, -(-longest // WORD_BITS)))
        ]
        # Spare slots let a table grow for a while under the same generated code.
        self._slots = min(12 * (longest // 12 + 1), WORD_BITS * len(self.columns))

    def tag(self, frame: DataFrame) -> DataFrame:
        """Add the signature columns to rows or cells."""

        def word(number: int) -> str:
            slots = (
                f"coalesce(array_position(_index.values{i}, {quote_identifier(name)}), 0)"
                for i, name in enumerate(self._fields.names)
            )
            return combine(
                "&", (f"_index.sets{i}_{number}[{s}]" for i, s in enumerate(slots))
            )

        words = (
            f"{word(number)} AS {name}" for number, name in enumerate(self.columns)
        )
        indexed = frame.selectExpr(
            "*", f"{self._lookup_tables()}[{self._selector}] AS _index"
        )
        return indexed.selectExpr(*quote_identifiers(frame.columns), *words)

    def bit(self, position: int) -> str:
        """1 if the pattern at this position matches, else 0."""
        word, bit = divmod(position, WORD_BITS)
        return f"(shiftright({self.columns[word]}, {bit}) & 1)"

    def contains(self, position: str) -> str:
        """Whether the pattern matches whose position an expression gives."""
        words = " ".join(f"WHEN {i} THEN {name}" for i, name in enumerate(self.columns))
        word = f"CASE {position} div {WORD_BITS} {words} END"
        if len(self.columns) == 1:
            return f"getbit({self.columns[0]}, {position}) = 1"
        return f"getbit({word}, {position} % {WORD_BITS}) = 1"

    def count(self) -> str:
        """How many patterns match."""
        return combine("+", (f"bit_count({word})" for word in self.columns))

    def positions(self) -> str:
        """The ascending array of the matching patterns' positions."""
        return f"filter(sequence(0, {self._slots - 1}), i -> {self.contains('i')})"

    def log_odds(self, multiplier_lists: Sequence[Sequence[float]]) -> str:
        """The sum of the matching patterns' multipliers."""
        terms = []
        for slot in range(self._slots):
            values = (
                float(ms[slot]) if slot < len(ms) else 0.0 for ms in multiplier_lists
            )
            # Equal arrays would share code, which would then change as the table fills its slots.
            multiplier = (
                f"{array_literal([*values, slot], DoubleType())}[{self._selector}]"
            )
            terms.append(f"{self.bit(slot)} * {multiplier}")
        return combine("+", terms)

    def _lookup_tables(self) -> str:
        words = range(len(self.columns))
        layout = StructType()
        tables: list[list] = [[] for _ in self._pattern_lists]
        for i, field in enumerate(self._fields):
            layout.add(f"values{i}", ArrayType(field.dataType))
            for word in words:
                layout.add(f"sets{i}_{word}", ArrayType(LongType()))
            for table, patterns in zip(tables, self._pattern_lists):
                values, sets = _build_match_bitmaps(
                    [pattern[i] for pattern in patterns]
                )
                table += [
                    values,
                    *([_extract_word(bits, word) for bits in sets] for word in words),
                ]
        return array_literal(tables, layout)


def _build_match_bitmaps(column: Sequence[Any]) -> tuple[list[Any], list[int]]:
    """A feature's constants, and the accepting patterns: first of any other value, then of each."""
    wildcards = 0
    equal: dict[Any, int] = {}
    not_a_number = float("nan")
    for position, value in enumerate(column):
        if value is None:
            wildcards |= 1 << position
        else:
            key = value if value == value else not_a_number
            equal[key] = equal.get(key, 0) | 1 << position
    return list(equal), [wildcards, *(bits | wildcards for bits in equal.values())]


def _extract_word(bits: int, word: int) -> int:
    return bits >> (word * WORD_BITS) & ((1 << WORD_BITS) - 1)
