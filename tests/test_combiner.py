"""Property-based tests of partition-local and segment-level operations on generated cells."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from pytest import approx

from tests.brute_force import BruteForceDataset, ancestors
from whytable.cluster import create_small_df
from whytable.operators import combiner
from whytable.operators.bitmap import Signature
from whytable.operators.fitting import scale
from whytable.operators.segments import LocalSegments

FEATURES = ["a", "b", "c", "d"]

values = st.sampled_from([None, 0, 1, 2])
patterns = st.tuples(values, values, values, values)
general_patterns = st.tuples(values, values, st.none(), st.none())


def to_arrow_block(cells, **extra_columns):
    columns = {
        name: [cell[i] for cell in cells] for i, name in enumerate(FEATURES)
    } | extra_columns
    return pa.table(
        {name: pa.array(column, pa.int64()) for name, column in columns.items()}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(values, patterns, st.integers(1, 5)), max_size=80),
    st.integers(1, 12),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([1, 20, 10_000]),
)
def test_partial_cube_matches_brute_force_iceberg_cube(
    cells, min_support, max_constants, bulk_size
):
    expected = Counter()
    for group, cell, support in cells:
        expected.update(
            {(group, *pattern): support for pattern in ancestors(cell, max_constants)}
        )
    groups, features, supports = zip(*cells) if cells else ((), (), ())
    block = to_arrow_block(features, group=groups, support=supports)

    def meets_min_support(sums):
        return sums["support"] >= min_support

    with mock.patch.object(combiner, "_BULK", bulk_size):
        tables = combiner.partial_cube(
            block, FEATURES, ["support"], ["group"], meets_min_support, max_constants
        )
        actual = [tuple(row.values()) for table in tables for row in table.to_pylist()]
    assert Counter(actual) == Counter(
        (*key, n) for key, n in expected.items() if n >= min_support
    )


@settings(deadline=None, max_examples=25)
@given(
    st.lists(patterns, min_size=1), st.lists(st.lists(patterns, max_size=5), min_size=1)
)
def test_signature_matches_each_cell_against_assigned_pattern_list(
    spark, cells, pattern_lists
):
    schema = StructType.fromDDL(", ".join(f"{name} long" for name in FEATURES))
    rows = [(*cell, i % len(pattern_lists)) for i, cell in enumerate(cells)]
    signature = Signature(schema, pattern_lists, "chosen")
    cells_df = create_small_df(
        spark, rows, StructType([*schema]).add("chosen", "integer")
    )
    tagged_df = signature.tag(cells_df).selectExpr(
        *cells_df.columns, signature.positions()
    )
    for *cell, list_index, positions in tagged_df.collect():
        matches = set(ancestors(cell))
        assert positions == [
            i
            for i, pattern in enumerate(pattern_lists[list_index])
            if pattern in matches
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(patterns, st.integers(0, 1), st.integers(1, 30)),
        min_size=1,
        max_size=20,
    ),
    st.lists(st.tuples(general_patterns, st.floats(-4, 4)), max_size=5),
)
def test_scaling_converges_and_each_update_reduces_loss_by_at_least_one_bit(
    cells, model
):
    rows = [
        dict(zip(FEATURES, cell), id=0, p=p) for cell, p, n in cells for _ in range(n)
    ]
    reference = BruteForceDataset(rows, FEATURES)
    model_patterns = [pattern for pattern, _ in model]
    segment_counts = [
        (
            [
                i
                for i, pattern in enumerate(model_patterns)
                if pattern in set(ancestors(cell))
            ],
            n,
            n * p,
        )
        for cell, p, n in cells
    ]
    segments = LocalSegments(segment_counts, len(model))
    multipliers, updates = scale(
        segments, np.array([multiplier for _, multiplier in model])
    )

    fitted_model = list(zip(model_patterns, multipliers))
    assert all(
        reference.misfit(pattern, reference.estimates(fitted_model)) <= 1 + 1e-6
        for pattern in model_patterns
    )
    assert segments.loss(multipliers) == approx(reference.loss(fitted_model), abs=1e-6)
    assert (
        reference.loss(fitted_model)
        <= reference.loss(model) - 0.99 * updates.sum() + 1e-9
    )
