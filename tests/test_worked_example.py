"""Worked example that learns one pattern from eight rows, one operator at a time."""

from itertools import product

import pytest
from pytest import approx

import whytable
from whytable.cluster import truncate_lineage

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Eight input rows whose outcome is 1 exactly when ``a`` and ``b`` are both 1."""
    data = [
        (i, *v, int(v[:2] == (1, 1)))
        for i, v in enumerate(product((1, 2), repeat=3), 1)
    ]
    df = spark.createDataFrame(data, "id long, a int, b int, c int, target int")
    return whytable.prepare_input(truncate_lineage(df))


@pytest.fixture(scope="module")
def fitted_root(rows):
    root_df = whytable.root_pattern(rows, FEATURES)
    stats_df = whytable.pattern_stats(rows, root_df, FEATURES)
    assert tuple(stats_df.first()) == approx((0, 0, 8, 0.25, 0.5, 1.509775))
    return truncate_lineage(
        whytable.apply_update(root_df, whytable.scaling_step(stats_df)).drop("updated")
    )


def test_root_converges_in_one_scaling_step(rows, fitted_root):
    assert fitted_root.first().multiplier == approx(-1.584963)
    scored_df = whytable.estimate(rows, fitted_root, FEATURES)
    assert [row.q for row in scored_df.collect()] == approx([0.25] * 8)
    assert whytable.scaling_step(
        whytable.pattern_stats(rows, fitted_root, FEATURES)
    ).isEmpty()
    assert whytable.total_kl(rows, fitted_root, FEATURES).first().kl == approx(6.490225)


def test_recovers_true_pattern_from_two_sampled_rows(rows, fitted_root):
    sample_df = rows.filter("id IN (1, 8)")
    root_filter = "coalesce(a, b, c) IS NULL"
    cells_df = whytable.scored_cells(rows, fitted_root, FEATURES)
    ancestors_df = truncate_lineage(whytable.lca_patterns(cells_df, sample_df))
    assert sorted(row.pairs for row in ancestors_df.collect()) == [1] * 14 + [2]
    assert whytable.expand_ancestors(ancestors_df, FEATURES).count() == 53

    rollup_df = truncate_lineage(whytable.rollup_candidates(ancestors_df, FEATURES))
    assert (rollup_df.count(), rollup_df.filter(root_filter).first().pairs) == (15, 16)

    corrected_df = whytable.correct_counts(rollup_df, sample_df, FEATURES)
    scored_df = truncate_lineage(whytable.score_candidates(corrected_df))
    gains = {
        (row.a, row.b, row.c): (row.support, row.gain) for row in scored_df.collect()
    }
    assert gains[None, None, None] == approx((8, 0), abs=1e-9)
    assert gains[1, 1, 1] == approx((1, 2))
    assert gains[2, None, None] == gains[None, 2, None] == approx((4, 1.660150))

    best_df = whytable.top_candidates(scored_df, fitted_root, FEATURES).select(
        fitted_root.columns[1:]
    )
    patterns_df = truncate_lineage(whytable.append_pattern(fitted_root, best_df))
    assert tuple(patterns_df.filter("pattern_id = 1").first()) == approx(
        (1, 1, 1, None, 2, 1, 2, 4)
    )

    refitted = whytable.fit_multipliers(rows, patterns_df, FEATURES).collect()
    assert [row.multiplier for row in refitted] == approx([-1.584963, 11])
    trace = whytable.kl_trace(rows, patterns_df, FEATURES).collect()
    assert [row.kl for row in trace] == approx([6.490225, 2.494449])


def test_explain_matches_step_by_step_result(rows):
    patterns_df, trace_df = whytable.explain(
        rows, "p", learner=whytable.Learner(max_patterns=1)
    )
    assert [tuple(row) for row in patterns_df.collect()] == [
        approx((0, None, None, None, 8, 0.25, -1.584963, 0, 6.490225)),
        approx((1, 1, 1, None, 2, 1, 11, 4, 2.494449)),
    ]
    assert trace_df.columns == ["pattern_id", "kl"]
