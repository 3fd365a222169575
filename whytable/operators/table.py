"""In-memory representation of an explanation table, used during fitting and training."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from whytable.cluster import collect_if_small, create_small_df
from whytable.columns import get_nullable_schema

# Maximum number of patterns collected to the driver to extend or prune a table. Larger tables can
# still be matched, scored, measured and refitted.
MAX_TABLE_PATTERNS = 2000

REPORT_COLUMNS = ("support", "observation", "multiplier", "gain", "kl")

_COLUMN_TYPES = {
    "pattern_id": LongType(),
    "support": LongType(),
    "updates": IntegerType(),
}


class TableTooLongError(ValueError):
    """Raised when a table has more than ``MAX_TABLE_PATTERNS`` patterns."""


@dataclass(frozen=True)
class Pattern:
    """One row of an explanation table.

    ``gain`` is the pattern's divergence at selection time and ``kl`` is the total loss after
    fitting it. ``updates`` counts the iterations of the last fit that changed its multiplier.
    """

    pattern_id: int
    values: tuple[Any, ...]
    multiplier: float = 0.0
    support: int = 0
    observation: float | None = None
    estimate: float | None = None
    gain: float | None = None
    kl: float | None = None
    updates: int = 0

    @property
    def is_root(self) -> bool:
        return all(value is None for value in self.values)


@dataclass(frozen=True)
class PatternTable:
    """Patterns over the feature schema ``fields``, ordered by id.

    ``last_id`` is the highest id the table has ever held, which prevents ids from being reused.
    """

    fields: StructType
    patterns: tuple[Pattern, ...]
    last_id: int = -1

    def __post_init__(self) -> None:
        if self.patterns and self.patterns[-1].pattern_id > self.last_id:
            object.__setattr__(self, "last_id", self.patterns[-1].pattern_id)

    @classmethod
    def root(cls, fields: StructType) -> PatternTable:
        """Create the initial table, whose only pattern predicts 0.5 for every row."""
        return cls(fields, (Pattern(0, (None,) * len(fields), gain=0.0),))

    @classmethod
    def from_frame(
        cls, patterns_df: DataFrame, features: Sequence[str]
    ) -> PatternTable:
        """Load a table from a DataFrame. Of ``REPORT_COLUMNS``, only ``multiplier`` is needed."""
        rows = collect_if_small(patterns_df, MAX_TABLE_PATTERNS)
        if rows is None:
            raise TableTooLongError(
                f"this needs a table of at most {MAX_TABLE_PATTERNS} patterns"
            )
        available_columns = [
            name for name in REPORT_COLUMNS if name in patterns_df.columns
        ]
        patterns = (
            Pattern(
                row["pattern_id"],
                tuple(row[name] for name in features),
                **{name: row[name] for name in available_columns},
            )
            for row in sorted(rows, key=lambda row: row["pattern_id"])
        )
        return cls(get_nullable_schema(patterns_df, features), tuple(patterns))

    def __len__(self) -> int:
        return len(self.patterns)

    @property
    def values(self) -> list[tuple[Any, ...]]:
        return [pattern.values for pattern in self.patterns]

    @property
    def multipliers(self) -> np.ndarray:
        return np.array([pattern.multiplier for pattern in self.patterns], dtype=float)

    def with_patterns(self, patterns: Iterable[Pattern]) -> PatternTable:
        """Return a copy of this table with its patterns replaced."""
        return replace(self, patterns=tuple(patterns))

    def plus(self, candidate: Row) -> PatternTable:
        """Return a copy of this table with a scored candidate appended under the next id."""
        values = tuple(candidate[name] for name in self.fields.names)
        new_pattern = Pattern(
            self.last_id + 1, values, candidate["multiplier"], gain=candidate["gain"]
        )
        return self.with_patterns([*self.patterns, new_pattern])

    def to_frame(
        self, spark: SparkSession, attributes: Sequence[str] = REPORT_COLUMNS
    ) -> DataFrame:
        """Return a DataFrame of ``pattern_id``, the features and the given pattern attributes."""
        columns = ["pattern_id", *self.fields.names, *attributes]
        return union_pattern_tables(spark, [((), self)], StructType(), columns)


def union_pattern_tables(
    spark: SparkSession,
    keyed_tables: Sequence[tuple[Sequence[Any], PatternTable]],
    key_fields: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union tables with the same features into one DataFrame, with the key columns first."""
    fields = keyed_tables[0][1].fields
    columns = columns or ["pattern_id", *fields.names, *REPORT_COLUMNS]
    types = _COLUMN_TYPES | {field.name: field.dataType for field in fields}
    schema = StructType(
        [
            *key_fields,
            *(StructField(name, types.get(name, DoubleType())) for name in columns),
        ]
    )

    def to_row(pattern: Pattern) -> list[Any]:
        values_by_column = vars(pattern) | dict(zip(fields.names, pattern.values))
        return [values_by_column[name] for name in columns]

    rows = (
        (*key, *to_row(pattern))
        for key, table in keyed_tables
        for pattern in table.patterns
    )
    return create_small_df(spark, rows, schema)
