"""Tests for the scalar formulas, especially boundary cases where a logarithm is infinite."""

import datetime
import decimal
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests import brute_force
from whytable.cluster import create_small_df
from whytable.functions import information, patterns, sampling, vectors
from whytable.functions.sql_text import text

LOG3 = math.log2(3)

# (p, q) -> (divergence over 8 rows, scaling step, initial multiplier, per-row log loss)
BOUNDARY_CASES = {
    (0.0, 0.0): (0, 0, 0, 0),
    (1.0, 1.0): (0, 0, 0, 0),
    (0.25, 0.25): (0, 0, 0, 9),
    (0.0, 1.0): (8, -9, -9, 9),
    (0.0, 0.75): (16, -9, -9, 2),
    (1.0, 0.0): (8, 9, 9, 9),
    (1.0, 0.25): (16, 9, 2, 2),
    (0.5, 0.0): (32, 9, 9, 9),
    (0.5, 1.0): (32, -9, -1, 9),
    (0.75, 0.25): (4 * LOG3, 2 * LOG3, LOG3, 9),
}

rates = st.one_of(st.sampled_from([0.0, 1.0]), st.floats(1e-9, 1 - 1e-9))


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_information_measures_at_boundary_values(spark):
    cases_df = create_small_df(
        spark, BOUNDARY_CASES, StructType.fromDDL("p double, q double")
    )
    actual_df = cases_df.selectExpr(
        "p",
        "q",
        information.divergence("8", "p", "q"),
        information.rescale_multiplier("0", "p", "q"),
        information.initial_multiplier("p", "q"),
        information.row_log_loss("p", "q"),
    )
    for p, q, *measures in actual_df.collect():
        assert measures == pytest.approx(BOUNDARY_CASES[p, q]), (p, q)


def test_logistic_saturates_without_nan_for_extreme_log_odds(spark):
    log_odds = ("-1100", "0", "1", "1100", "1e308D")
    assert evaluate(spark, *map(information.logistic2, log_odds)) == [
        0,
        0.5,
        2 / 3,
        1,
        1,
    ]


@given(rates, rates)
def test_vectorized_divergence_matches_brute_force(p, q):
    (actual,) = vectors.divergence(np.array([8]), np.array([p]), np.array([q]))
    assert actual == pytest.approx(brute_force.divergence(8, p, q), abs=1e-9)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 9), rates), min_size=1, max_size=6
    )
)
def test_gain_of_cell_union_does_not_exceed_upper_bound(cells):
    positives, negatives, q = np.array(cells).T
    support = np.maximum(positives + negatives, 1)
    excess, deficit = vectors.gain_upper_bounds(support, positives, support * q)
    row_count = support.sum()
    gain = brute_force.divergence(
        row_count, positives.sum() / row_count, support @ q / row_count
    )
    assert gain <= max(excess.sum(), deficit.sum()) + 1e-5


def test_pattern_predicates_treat_null_as_wildcard_and_as_unknown(spark):
    assert evaluate(
        spark,
        patterns.matches(["NULL", "1"], ["NULL", "1"]),
        patterns.matches(["0", "1"], ["NULL", "1"]),
        patterns.same_pattern(["NULL", "1"], ["NULL", "1"]),
        patterns.same_pattern(["NULL", "1"], ["0", "1"]),
        *patterns.lca(["1", "1", "NULL"], ["1", "2", "NULL"]),
    ) == [True, False, True, False, 1, None, None]


def test_random_draws_are_determined_by_seed_and_id(spark):
    draws = (
        sampling.hash_to_uniform(sampling.hash_prefix("3", row_id))
        for row_id in ("-7", "'é'")
    )
    assert evaluate(spark, *draws) == [
        brute_force.draw(3, -7),
        brute_force.draw(3, "é"),
    ]


def test_create_small_df_round_trips_scalar_types(spark):
    timestamp = datetime.datetime(2025, 3, 30, 1, 2, 3, 456789)
    values = {
        "string": 'it\'s \\ "${spark.app.name}" \n é 😀',
        "long": -(2**63),
        "double": 5e-324,
        "float": math.inf,
        "boolean": False,
        "binary": b"\x00\xff",
        "decimal(30,10)": decimal.Decimal("12345678901234567890.0123456789"),
        "date": timestamp.date(),
        "timestamp": timestamp,
        "timestamp_ntz": timestamp,
    }
    schema = StructType.fromDDL(
        ", ".join(f"`a {data_type}` {data_type}" for data_type in values)
    )
    rows = [tuple(values.values()), (None,) * len(values)]
    assert [
        tuple(row) for row in create_small_df(spark, rows, schema).collect()
    ] == rows
