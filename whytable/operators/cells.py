"""Aggregate measures for many patterns in a single pass over the cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.cluster import truncate_lineage
from whytable.columns import MEASURE_COLUMNS, get_nullable_schema
from whytable.functions.patterns import constants, matches
from whytable.functions.sql_text import array_literal, quote_identifiers
from whytable.functions.vectors import gain_upper_bounds
from whytable.operators.blocks import (
    BlockFunction,
    to_arrow_column,
    map_blocks,
    persisted_for_passes,
    with_columns,
)
from whytable.operators.combiner import encode_groups, partial_cube
from whytable.operators.lattice import roll_up
from whytable.operators.relational import sum_by_key, aggregate, null_safe_join

# A pattern list is broadcast only if it is within both limits; otherwise it is joined.
MAX_BROADCAST_PATTERNS = 60_000
MAX_SHIPPED_ANCESTORS = 4_000_000


@dataclass(frozen=True)
class Cells:
    """A DataFrame of cells, with methods to sum its ``measures`` per pattern and ``by`` group."""

    frame: DataFrame
    fields: StructType
    measures: Sequence[str] = MEASURE_COLUMNS
    by_fields: StructType = StructType()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        measures: Sequence[str] = MEASURE_COLUMNS,
        by: Sequence[str] = (),
    ) -> Cells:
        """Create an instance from a DataFrame of cells."""
        return cls(
            df, get_nullable_schema(df, features), measures, get_nullable_schema(df, by)
        )

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def features(self) -> list[str]:
        return self.fields.names

    @property
    def by(self) -> list[str]:
        return self.by_fields.names

    @property
    def keys(self) -> list[str]:
        return [*self.by, *self.features]

    @contextmanager
    def persisted(self) -> Iterator[Cells]:
        """Persist the cells for repeated passes within a ``with`` block."""
        with persisted_for_passes(self.frame) as cached_df:
            yield replace(self, frame=cached_df)

    def combine(
        self,
        func: BlockFunction,
        extra_keys: Sequence[str] = (),
        together: str | None = None,
    ) -> DataFrame:
        """Merge the partial sums that ``func`` yields for each block.

        ``extra_keys`` names additional grouping columns of type long.
        """
        schema = StructType([*self.by_fields, *self.fields])
        for name in (*self.measures, *extra_keys):
            schema.add(name, "double" if name == "sum_q" else "long")
        partial_df = map_blocks(self.frame, func, schema, together)
        return sum_by_key(partial_df, [*self.keys, *extra_keys], self.measures)

    def short_patterns(self, max_constants: int | None = None) -> DataFrame:
        """Aggregate matching patterns with up to ``max_constants`` constants, including the root."""
        features = self.features
        measures = self.measures
        by = self.by
        return self.combine(
            lambda block: partial_cube(
                block, features, measures, by, max_constants=max_constants
            )
        )

    def refinements(
        self, parents: Sequence[Sequence[Any]], extra_constants: int
    ) -> DataFrame:
        """Aggregate, per parent, every pattern that adds up to ``extra_constants`` constants to it.

        ``parents`` is inlined in the query plan, so it should be small.
        """
        features = self.features
        measures = self.measures
        by = self.by
        columns = quote_identifiers(features)
        explode_expr = (
            f"posexplode({array_literal(parents, self.fields)}) AS (_number, _parent)"
        )
        matched_df = self.frame.selectExpr("*", explode_expr).filter(
            matches([f"_parent.{name}" for name in columns], columns)
        )

        def refine_block(block: pa.Table) -> Iterator[pa.Table]:
            parent_ids = block["_number"].to_numpy()
            for parent_id in np.unique(parent_ids).tolist():
                wildcard_cols = [
                    name
                    for name, value in zip(features, parents[parent_id])
                    if value is None
                ]
                group_cols = [
                    *by,
                    *(name for name in features if name not in wildcard_cols),
                ]
                parent_cells = block.filter(parent_ids == parent_id)
                for table in partial_cube(
                    parent_cells,
                    wildcard_cols,
                    measures,
                    group_cols,
                    None,
                    extra_constants,
                ):
                    yield with_columns(table, _number=parent_id)

        refined_df = replace(self, frame=matched_df.drop("_parent")).combine(
            refine_block, ["_number"]
        )
        return refined_df.drop("_number")

    def can_ship(self, count: int) -> bool:
        """Return whether a list of ``count`` probes or patterns is small enough to broadcast."""
        return count << len(self.features) <= MAX_SHIPPED_ANCESTORS

    def ancestors_of(self, probes_df: DataFrame) -> DataFrame:
        """Aggregate every pattern that matches both a cell and a probe, with its probe count.

        ``probes_df`` may be any size.
        """
        probe_table = self._fetch(probes_df)
        if probe_table is not None:
            return self.ancestors_of_few(probe_table.columns)
        counts_df = aggregate(probes_df, self.keys, "count(*) AS probes")
        ancestors_df = truncate_lineage(
            roll_up(counts_df, self.features, ["probes"], self.by)
        )
        return null_safe_join(
            self._measure_by_joins(ancestors_df), ancestors_df, self.keys, "inner"
        )

    def ancestors_of_few(self, columns: Sequence[Sequence[Any]]) -> DataFrame:
        """Compute ``ancestors_of`` for a broadcastable probe list, given as one column per key."""
        return self.combine(self._ancestor_sums(columns, only_listed=False), ["probes"])

    def measure(self, patterns_df: DataFrame) -> DataFrame:
        """Aggregate the measures of each given pattern that matches a cell.

        ``patterns_df`` may be any size but must not contain duplicates.
        """
        pattern_table = self._fetch(patterns_df)
        if pattern_table is None:
            return self._measure_by_joins(
                truncate_lineage(patterns_df.select(*quote_identifiers(self.keys)))
            )
        return self.combine(
            self._ancestor_sums(pattern_table.columns, only_listed=True)
        )

    def heavy_patterns(self, max_error: float) -> DataFrame:
        """Find frequent patterns, undercounting each by less than ``max_error`` of all rows.

        A block emits a pattern only if it matches at least that fraction of the block's rows.
        ``_covered`` is the total row count of the blocks that emitted the pattern.
        """
        return self._reported(
            lambda block: {"_weight": block["support"].to_numpy()}, max_error
        )

    def promising_patterns(self, bits_per_row: float) -> DataFrame:
        """Like ``heavy_patterns``, but each block prunes patterns by an upper bound on their gain.

        One-sided divergence is convex, so the divergence of a set of cells is at most the sum over
        the cells that deviate in that direction. That sum is an upper bound for a pattern and its
        refinements. Blocks that do not emit a pattern contribute less than ``bits_per_row`` per row
        to its gain.
        """

        def compute_upper_bounds(block: pa.Table) -> dict[str, np.ndarray]:
            sums = (block[name].to_numpy() for name in MEASURE_COLUMNS)
            return dict(zip(("_excess", "_deficit"), gain_upper_bounds(*sums)))

        return self._reported(compute_upper_bounds, bits_per_row)

    def _reported(
        self,
        weight_func: Callable[[pa.Table], dict[str, np.ndarray]],
        min_weight_per_row: float,
    ) -> DataFrame:
        features = self.features
        measures = self.measures
        by = self.by

        def aggregate_block(block: pa.Table) -> Iterator[pa.Table]:
            row_count = int(block["support"].to_numpy().sum())
            weights = weight_func(block)

            def meets_threshold(sums):
                return (
                    np.max([sums[name] for name in weights], axis=0)
                    >= min_weight_per_row * row_count
                )

            weighted_block = with_columns(block, **weights)
            for table in partial_cube(
                weighted_block, features, [*measures, *weights], by, meets_threshold
            ):
                yield with_columns(table, _covered=row_count)

        return replace(self, measures=[*measures, "_covered"]).combine(aggregate_block)

    def _ancestor_sums(
        self, columns: Sequence[Sequence[Any]], only_listed: bool
    ) -> BlockFunction:
        """Build a block function that sums measures for the given patterns and their ancestors.

        Ancestors are omitted if ``only_listed`` is set. Patterns with no matching rows are dropped.
        """
        features = self.features
        measures = self.measures
        by = self.by
        keys = self.keys

        def aggregate_block(block: pa.Table) -> Iterator[pa.Table]:
            # Append the patterns as zero-support cells so that their ancestors are not pruned.
            cells = with_columns(block.select([*keys, *measures]), probes=0)
            arrays = [
                to_arrow_column(column, block[key].type)
                for key, column in zip(keys, columns)
            ]
            pattern_table = pa.table(arrays, keys)
            probes = with_columns(pattern_table, **dict.fromkeys(measures, 0), probes=1)
            combined = pa.concat_tables(
                [cells, probes], promote_options="permissive"
            ).combine_chunks()
            sum_cols = [*measures, "probes"]
            for table in partial_cube(
                combined, features, sum_cols, by, lambda sums: sums["probes"] > 0
            ):
                table = table.filter(table["support"].to_numpy() > 0)
                if only_listed:
                    codes = encode_groups(
                        pa.concat_tables([table.select(keys), pattern_table]), keys
                    ).values
                    table = table.filter(
                        np.isin(codes[: len(table)], codes[len(table) :])
                    )
                yield table

        return aggregate_block

    def _fetch(self, df: DataFrame) -> pa.Table | None:
        """Collect patterns as an Arrow table, or return None if they exceed a broadcast limit.

        A pattern with ``n`` constants counts as ``2^n`` ancestors.
        """
        ancestor_count_expr = (
            f"pow(2, {constants(quote_identifiers(self.features))}) AS _ancestors"
        )
        counts_df = df.selectExpr(*quote_identifiers(self.keys), ancestor_count_expr)
        table = counts_df.limit(MAX_BROADCAST_PATTERNS + 1).toArrow()
        within_ancestor_limit = (
            table["_ancestors"].to_numpy().sum() <= MAX_SHIPPED_ANCESTORS
        )
        return (
            table.select(self.keys)
            if within_ancestor_limit and len(table) <= MAX_BROADCAST_PATTERNS
            else None
        )

    def _measure_by_joins(self, patterns_df: DataFrame) -> DataFrame:
        cells_df = self.frame.select(*quote_identifiers([*self.keys, *self.measures]))
        return roll_up(
            cells_df, self.features, self.measures, self.by, only=patterns_df
        )
