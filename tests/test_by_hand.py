"""Check operators against hand-computed results on eight synthetic rows.

The model has even odds at the root, triples them where ``a`` is 1, and divides them by three where
``b`` is 1. So the four combinations of ``a`` and ``b`` below have q = 1/2, 3/4, 1/4 and 1/2.
"""

from math import log2

import pytest

from whytable import pattern_stats, total_kl
from whytable.operators import diagnostics, monitoring, profiling, scoring

FEATURES = ["a", "b"]
LOG_3 = log2(3)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql(
        "VALUES (1, 1, 1, 1, 1), (2, 1, 1, 2, 0), (3, 1, 0, 1, 1), (4, 1, 0, 2, 1),"
        " (5, 0, 1, 1, 0), (6, 0, 1, 2, 0), (7, 0, NULL, 1, 1), (8, 0, NULL, 2, 0)"
        " AS t(id, a, b, week, p)"
    )


@pytest.fixture(scope="module")
def model(spark):
    return spark.sql(
        "VALUES ('m', 0L, NULL, NULL, 0D), ('m', 1L, 1, NULL, log2(3)),"
        " ('m', 2L, NULL, 1, -log2(3)) AS t(name, pattern_id, a, b, multiplier)"
    )


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_signatures(rows, model):
    assert_rows(
        diagnostics.match_signatures(rows, model, FEATURES),
        ("0", 2, 1, 1 / 2),
        ("0,1", 2, 2, 3 / 4),
        ("0,1,2", 2, 1, 1 / 2),
        ("0,2", 2, 0, 1 / 4),
    )


def test_stats_and_loss(rows, model):
    weighted_kl = 3 * log2(6 / 5) + log2(2 / 3)
    assert_rows(
        pattern_stats(rows, model, FEATURES).drop("multiplier"),
        (0, 8, 1 / 2, 1 / 2, 0),
        (1, 4, 3 / 4, 5 / 8, weighted_kl),
        (2, 4, 1 / 4, 3 / 8, weighted_kl),
    )
    assert_rows(total_kl(rows, model, FEATURES), (3, 4 + 4 * (2 - LOG_3), 0))


def test_overlap(rows, model):
    assert_rows(
        diagnostics.pattern_overlap(rows, model, FEATURES),
        (0, 1, 4, 3 / 4, 1 / 2, "b_in_a"),
        (0, 2, 4, 1 / 4, 1 / 2, "b_in_a"),
        (1, 2, 2, 1 / 2, 1 / 3, "overlap"),
    )


def test_ablation(rows, model):
    # With either non-root pattern removed, its four rows have losses of 2 - log2(3), 2, 1 and 1 bits.
    loss_delta = (6 - LOG_3) - (2 + 2 * (2 - LOG_3))
    ablation_df = diagnostics.pattern_ablation(rows, model, FEATURES)
    assert_rows(ablation_df, (0, 8, 2, 0), (1, 4, 2, loss_delta), (2, 4, 2, loss_delta))


def test_ranking_quality(rows, model):
    # Two errors outrank all four correct rows; the other two outrank two and tie with two.
    assert_rows(
        scoring.ranking_quality(rows, model, FEATURES, ["name"]), ("m", 4, 4, 14 / 16)
    )


def test_calibration(rows, model):
    assert_rows(
        diagnostics.calibration_table(rows, model, FEATURES),
        (2, 2, 0, 1 / 4, 1 / 16),
        (5, 4, 1 / 2, 1 / 2, 1 / 4),
        (7, 2, 1, 3 / 4, 1 / 16),
    )


def test_examples_and_drill_down(rows, model):
    examples_df = diagnostics.pattern_examples(rows, model, FEATURES, k=3).filter(
        "position = 3"
    )
    assert_rows(
        examples_df, (0, 3, 7, 1, 1 / 2), (1, 3, 3, 1, 3 / 4), (2, 3, 5, 0, 1 / 4)
    )
    drill_down_df = diagnostics.pattern_drill_down(rows, model, FEATURES).filter(
        "pattern_id > 0"
    )
    assert_rows(
        drill_down_df,
        (1, "b", 0, 2, 1, 2 * (2 - LOG_3)),
        (2, "a", 0, 2, 0, 2 * (2 - LOG_3)),
    )


def test_drift(rows, model):
    assert_rows(
        monitoring.pattern_drift(rows, model, FEATURES, "week"),
        (0, 1, 4, 3 / 4, None, None),
        (0, 2, 4, 1 / 4, 3 / 4, 2 * LOG_3),
        (1, 1, 2, 1, None, None),
        (1, 2, 2, 1 / 2, 1, None),
        (2, 1, 2, 1 / 2, None, None),
        (2, 2, 2, 0, 1 / 2, 2),
    )


def test_confusion_matrix(rows, model):
    labelled_df = rows.selectExpr("a", "b", "p AS label", "int(id <= 3) AS pred")
    assert_rows(
        monitoring.confusion_by_pattern(labelled_df, model, FEATURES),
        (0, 2, 1, 2, 3, 1 / 4, 1 / 2),
        (1, 2, 1, 1, 0, 1, 1 / 3),
        (2, 1, 1, 0, 2, 1 / 3, 0),
    )


def test_feature_dependence(rows):
    # Of the six rows where both features are non-null, two each are (1, 1), (1, 0) and (0, 1).
    assert_rows(
        profiling.feature_dependence(rows, FEATURES), ("a", "b", 6, 4, LOG_3 - 4 / 3)
    )
