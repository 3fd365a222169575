"""Map-side combiner for the pattern cube.

Spark's built-in ``cube`` emits all ``2^d`` ancestors of a row before aggregating and cannot prune
branches of the lattice. This combiner runs within a task on a bounded block of cells, splits it one
feature at a time, and prunes a pattern and all its refinements as soon as its sums fail a
predicate. It emits partial sums, which Spark shuffles and merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from whytable.operators.blocks import RESULT_ROWS

# Frontiers are merged up to this many entries in total; larger ones are processed separately.
_BULK = 250_000

# Pruning predicate that maps pattern sums to a mask of the patterns to keep. It must be
# anti-monotone: if it rejects a pattern, it must reject all of that pattern's refinements.
Test = Callable[[Mapping[str, np.ndarray]], np.ndarray]


def partial_cube(
    block: pa.Table,
    features: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    predicate: Test | None = None,
    max_constants: int | None = None,
) -> Iterator[pa.Table]:
    """Yield the block's sums, per ``by`` group, for each pattern that satisfies ``predicate``.

    Each output table has fewer than ``2 * RESULT_ROWS`` rows, regardless of the number of patterns.
    """

    def prune(groups: _GroupAggregates) -> _GroupAggregates:
        return (
            groups.only(predicate(dict(zip(measures, groups.sums))))
            if predicate
            else groups
        )

    def to_table(batches: Sequence[_PatternBatch]) -> pa.Table:
        row_indices, constant_mask, sums = map(np.concatenate, zip(*batches))
        columns = {name: block[name].take(row_indices) for name in by}
        for name, is_constant in zip(features, constant_mask.T):
            columns[name] = block[name].take(pa.array(row_indices, mask=~is_constant))
        for name, values in zip(measures, sums.T):
            columns[name] = pa.array(values).cast(block[name].type)
        return pa.table(columns)

    weights = np.array([block[name].to_numpy() for name in measures], dtype=float)
    codes = [_dictionary_encode(block[name]) for name in features]
    buffer, row_count = [], 0
    max_depth = max_constants or len(features)
    for batch in _enumerate_patterns(
        encode_groups(block, by), codes, weights, prune, max_depth
    ):
        for start in range(0, len(batch.rows), RESULT_ROWS):
            buffer.append(
                _PatternBatch(
                    *(values[start : start + RESULT_ROWS] for values in batch)
                )
            )
            row_count += len(buffer[-1].rows)
            if row_count >= RESULT_ROWS:
                yield to_table(buffer)
                buffer, row_count = [], 0
    if row_count:
        yield to_table(buffer)


def encode_groups(block: pa.Table, by: Sequence[str]) -> _Codes:
    """Return an integer group ID for each row, with an exclusive upper bound on the IDs."""
    single_group = _Codes(np.zeros(len(block), dtype=np.int64), 1)
    return reduce(
        _Codes.paired, (_dictionary_encode(block[name]) for name in by), single_group
    )


def _enumerate_patterns(
    group_codes: _Codes,
    codes: Sequence[_Codes],
    weights: np.ndarray,
    prune: Callable[[_GroupAggregates], _GroupAggregates],
    max_constants: int,
) -> Iterator[_PatternBatch]:
    """Enumerate patterns feature by feature, extending each with a wildcard or a constant."""
    roots = prune(_GroupAggregates.of(group_codes, weights))
    constant_mask = np.zeros((len(roots.numbers), len(codes)), dtype=bool)
    yield _PatternBatch(roots.examples, constant_mask, roots.sums.T)

    # suffix_codes[i] encodes the value combinations of the features after feature i.
    suffix_codes = [*accumulate(reversed(codes[1:]), _Codes.paired)][::-1]
    stack = (
        [
            (
                0,
                roots.frontier(
                    np.arange(len(group_codes.values)), weights, constant_mask
                ),
            )
        ]
        if codes
        else []
    )
    while stack:
        feature_idx, parents = stack.pop()
        groups = parents.split(codes[feature_idx])
        groups = prune(
            groups.only(codes[feature_idx].values[parents.rows[groups.examples]] > 0)
        )
        constant_mask = parents.fixed[parents.patterns[groups.examples]]
        constant_mask[:, feature_idx] = True
        yield _PatternBatch(parents.rows[groups.examples], constant_mask, groups.sums.T)

        if feature_idx + 1 < len(codes):
            can_refine = constant_mask.sum(axis=1) < max_constants
            children = groups.only(can_refine).frontier(
                parents.rows, parents.weights, constant_mask[can_refine]
            )
            non_empty = (
                frontier for frontier in (parents, children) if len(frontier.rows)
            )
            frontiers = [
                frontier.collapsed(suffix_codes[feature_idx]) for frontier in non_empty
            ]
            if (
                len(frontiers) == 2
                and sum(len(frontier.rows) for frontier in frontiers) <= _BULK
            ):
                frontiers = [_Frontier.merged(*frontiers)]
            stack += [(feature_idx + 1, frontier) for frontier in frontiers]


class _PatternBatch(NamedTuple):
    """Patterns, each stored as a matching cell's index, a mask of constant features, and sums."""

    rows: np.ndarray
    fixed: np.ndarray
    sums: np.ndarray


class _Codes(NamedTuple):
    """Categorical values encoded as integers in ``[0, size)``."""

    values: np.ndarray
    size: int

    def paired(self, other: _Codes) -> _Codes:
        """Return composite codes for value pairs, re-encoded if too sparse for array indexing."""
        pairs = _Codes(self.values * other.size + other.values, self.size * other.size)
        is_sparse = pairs.size > 2 * len(pairs.values)
        return (
            _dictionary_encode(pa.chunked_array([pairs.values])) if is_sparse else pairs
        )


class _GroupAggregates(NamedTuple):
    """Grouped entries, with each group's code, representative entry index, and sums."""

    codes: _Codes
    numbers: np.ndarray
    examples: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, codes: _Codes, weights: np.ndarray) -> _GroupAggregates:
        representatives = np.full(codes.size, -1)
        representatives[codes.values] = np.arange(len(codes.values))
        group_ids = np.flatnonzero(representatives >= 0)
        sums = np.array(
            [
                np.bincount(codes.values, measure, codes.size)[group_ids]
                for measure in weights
            ]
        )
        return cls(codes, group_ids, representatives[group_ids], sums)

    def only(self, mask: np.ndarray) -> _GroupAggregates:
        sums = self.sums.compress(mask, axis=1)
        return _GroupAggregates(
            self.codes, self.numbers[mask], self.examples[mask], sums
        )

    def frontier(
        self, row_indices: np.ndarray, weights: np.ndarray, constant_mask: np.ndarray
    ) -> _Frontier:
        """Build a frontier from these groups' entries, with one pattern to refine per group."""
        group_to_pattern = np.full(self.codes.size, -1)
        group_to_pattern[self.numbers] = np.arange(len(self.numbers))
        pattern_ids = (
            group_to_pattern[self.codes.values] if len(self.numbers) else self.numbers
        )
        selected = np.flatnonzero(pattern_ids >= 0)
        return _Frontier(
            row_indices[selected],
            pattern_ids[selected],
            weights.take(selected, axis=1),
            constant_mask,
        )


class _Frontier(NamedTuple):
    """Patterns to refine. Entry ``i`` links cell ``rows[i]`` to matching pattern ``patterns[i]``.

    ``weights`` holds each entry's measures, and ``fixed`` marks each pattern's constant features.
    """

    rows: np.ndarray
    patterns: np.ndarray
    weights: np.ndarray
    fixed: np.ndarray

    def split(self, codes: _Codes) -> _GroupAggregates:
        pattern_codes = _Codes(self.patterns, len(self.fixed))
        return _GroupAggregates.of(
            pattern_codes.paired(_Codes(codes.values[self.rows], codes.size)),
            self.weights,
        )

    def collapsed(self, suffix_codes: _Codes) -> _Frontier:
        """Pre-aggregate each pattern's entries by the remaining features.

        Skipped when the possible groups outnumber the entries, since it may not reduce them.
        """
        if len(self.fixed) * suffix_codes.size > len(self.rows):
            return self
        groups = self.split(suffix_codes)
        representatives = groups.examples
        return _Frontier(
            self.rows[representatives],
            self.patterns[representatives],
            groups.sums,
            self.fixed,
        )

    def merged(self, other: _Frontier) -> _Frontier:
        return _Frontier(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.patterns, other.patterns + len(self.fixed)]),
            np.concatenate([self.weights, other.weights], axis=1),
            np.concatenate([self.fixed, other.fixed]),
        )


def _dictionary_encode(column: pa.ChunkedArray) -> _Codes:
    """Dictionary-encode a column with codes starting at 1, reserving 0 for null."""
    encoded = column.combine_chunks().dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    return _Codes(codes, len(encoded.dictionary) + 1)
