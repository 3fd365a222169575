"""Match rows against a pattern table of any size.

A small pattern table is embedded in the query plan as a bitmap index, so matching is a projection.
A large one is matched with equi-joins. ``create_matcher`` selects the strategy by table size.

Rows that match the same patterns form a *segment*. Most pattern statistics need only per-segment
counts, which take one scan and a very small shuffle to compute.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from whytable.cluster import collect_if_small
from whytable.columns import get_nullable_schema
from whytable.functions.information import logistic2
from whytable.functions.patterns import constants
from whytable.functions.sql_text import (
    array_literal,
    prevent_inlining,
    quote_identifiers,
    struct_of,
)
from whytable.operators import bitmap
from whytable.operators.cells import Cells
from whytable.operators.lattice import generalise_to_prefixes, split_into_stages
from whytable.operators.relational import aggregate, count_outcomes, null_safe_join


class Matcher(ABC):
    """Base class for matching rows against patterns with a ``pattern_id`` and a ``multiplier``.

    ``tag`` provides the ``keys`` columns. Rows with equal keys match the same patterns.
    """

    features: Sequence[str]
    keys: Sequence[str]

    @abstractmethod
    def tag(self, df: DataFrame) -> DataFrame:
        """Ensure the DataFrame has the ``keys`` columns. Also supports streaming DataFrames."""

    @abstractmethod
    def resolve(self, tagged_df: DataFrame) -> DataFrame:
        """Add ``_matches``: matching patterns sorted by ID, each with its ``constants`` count."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the match count ``matched``, the estimate ``q`` and ``main_pattern_id``.

        The main pattern is the non-root match with the largest absolute multiplier.
        """

    def score_cells(self, cells_df: DataFrame) -> Cells:
        """Score aggregated cells, adding ``sum_q`` (``support * q``) as a measure."""
        columns = (*quote_identifiers(cells_df.columns), "support * q AS sum_q")
        return Cells.of(self.score(cells_df).selectExpr(*columns), self.features)

    def pair(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching pattern, adding ``pattern_id``."""
        return self.resolve(self.tag(df)).selectExpr(
            *quote_identifiers(df.columns), "explode(_matches.pattern_id) AS pattern_id"
        )

    def segments(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Group by ``by`` and ``keys``, returning ``_matches``, ``support`` and ``sum_p``."""
        group_keys = list(dict.fromkeys([*by, *self.keys]))
        return self.resolve(count_outcomes(self.tag(df), group_keys))


def create_matcher(patterns: DataFrame, features: Sequence[str]) -> Matcher:
    """Return a ``BitmapMatcher`` if the patterns fit in a bitmap index, else a ``JoinMatcher``."""
    enriched_df = patterns.selectExpr(
        "pattern_id",
        *quote_identifiers(
            name for name in patterns.columns if name not in ("pattern_id", "constants")
        ),
        f"{constants(quote_identifiers(features))} AS constants",
    )
    pattern_rows = collect_if_small(enriched_df, bitmap.MAX_INDEXED_PATTERNS)
    if pattern_rows is None:
        return JoinMatcher(enriched_df, features)
    return BitmapMatcher(enriched_df, pattern_rows, features)


def match_patterns(
    df: DataFrame, patterns: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per matching pattern, adding ``pattern_id``."""
    return create_matcher(
        patterns.select("pattern_id", *quote_identifiers(features)), features
    ).pair(df)


def sum_multipliers(matches_expr: str = "_matches") -> str:
    """Build a SQL expression that sums the matching patterns' multipliers into log-odds."""
    return f"aggregate({matches_expr}, 0D, (total, item) -> total + item.multiplier)"


def with_estimate(resolved_df: DataFrame) -> DataFrame:
    """Add the estimate ``q``, computed from the multipliers in ``_matches``."""
    return resolved_df.selectExpr("*", f"{logistic2(sum_multipliers())} AS q")


class BitmapMatcher(Matcher):
    """Match a small set of patterns using bitmap index lookups."""

    def __init__(
        self, patterns: DataFrame, rows: Sequence[Row], features: Sequence[str]
    ):
        self.features = features
        self._schema = patterns.schema
        self._patterns = sorted(rows, key=lambda row: row["pattern_id"])
        self._values = [[row[name] for name in features] for row in self._patterns]
        self._signature = bitmap.Signature(
            get_nullable_schema(patterns, features), [self._values]
        )
        self.keys = self._signature.columns

    def tag(self, df: DataFrame) -> DataFrame:
        return self._signature.tag(df)

    def resolve(self, tagged_df: DataFrame) -> DataFrame:
        patterns_expr = array_literal(self._patterns, self._schema)
        matches_expr = (
            f"transform({self._signature.positions()}, i -> {patterns_expr}[i])"
        )
        return tagged_df.selectExpr(
            "*", f"{prevent_inlining(matches_expr)} AS _matches"
        )

    def pair(self, df: DataFrame) -> DataFrame:
        pattern_ids = (row["pattern_id"] for row in self._patterns)
        pattern_ids = array_literal(pattern_ids, self._schema["pattern_id"].dataType)
        return (
            self.tag(df)
            .selectExpr("*", f"posexplode({pattern_ids}) AS (_position, pattern_id)")
            .filter(self._signature.contains("_position"))
            .drop("_position", *self.keys)
        )

    def score(self, df: DataFrame) -> DataFrame:
        signature = self._signature
        multipliers = [row["multiplier"] for row in self._patterns]
        ranked_patterns = sorted(
            enumerate(self._patterns), key=lambda item: -abs(item[1]["multiplier"])
        )
        candidate_exprs = [
            f"if({signature.bit(position)} = 1, {int(row['pattern_id'])}L, NULL)"
            for position, row in ranked_patterns
            if row["constants"]
        ]
        return self.tag(df).selectExpr(
            *quote_identifiers(df.columns),
            f"{signature.count()} AS matched",
            f"{logistic2(signature.log_odds([multipliers]))} AS q",
            f"coalesce({', '.join([*candidate_exprs, 'bigint(NULL)'])}) AS main_pattern_id",
        )


class JoinMatcher(Matcher):
    """Match any number of patterns by joining them to the lattice ancestors of distinct rows."""

    def __init__(self, patterns: DataFrame, features: Sequence[str]):
        self.features = self.keys = features
        self._patterns = patterns

    def tag(self, df: DataFrame) -> DataFrame:
        return df

    def resolve(self, tagged_df: DataFrame) -> DataFrame:
        features = self.features
        columns = quote_identifiers(self.features)
        ancestors_df = tagged_df.select(*columns).distinct()
        ancestors_df = ancestors_df.selectExpr("*", f"{struct_of(features)} AS _cell")
        for stage, processed_features in split_into_stages(features):
            ancestors_df = generalise_to_prefixes(
                ancestors_df, stage, processed_features, self._patterns
            )
        patterns_df = self._patterns.selectExpr(*columns, "struct(*) AS _pattern")
        matches_df = aggregate(
            null_safe_join(ancestors_df, patterns_df, features, "inner"),
            ["_cell"],
            "sort_array(collect_list(_pattern)) AS _found",
        ).select("_cell.*", "_found")
        return null_safe_join(tagged_df, matches_df, features, "left").selectExpr(
            *quote_identifiers(tagged_df.columns),
            "coalesce(_found, array()) AS _matches",
        )

    def score(self, df: DataFrame) -> DataFrame:
        candidates_expr = (
            "transform(filter(_matches, m -> m.constants > 0),"
            " m -> struct(-abs(m.multiplier) AS weight, bigint(m.pattern_id) AS pattern_id))"
        )
        return with_estimate(self.resolve(df)).selectExpr(
            *quote_identifiers(df.columns),
            "size(_matches) AS matched",
            "q",
            f"array_min({candidates_expr}).pattern_id AS main_pattern_id",
        )
