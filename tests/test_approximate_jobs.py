"""Check that the approximate jobs stay within their documented error bounds."""

from collections import Counter
from itertools import combinations

import pytest

from tests.brute_force import BruteForceDataset
from tests.support import collect_as_dicts, run_sql
from whytable.plans import discovery, profiles, suggestions
from whytable.plans.loading_sql import USABLE_OBSERVATIONS
from whytable.plans.shared_sql import PREDICTIONS
from whytable.sources.tables import FEATURES

pytestmark = pytest.mark.also_on("sf0.001", "empty")


def test_pattern_space(spark, data_dir):
    rows = run_sql(data_dir, USABLE_OBSERVATIONS)
    results = profiles.approx_pattern_space(spark, data_dir).collect()
    estimates = {estimate.features: estimate for estimate in results}
    subsets = [
        subset for size in range(1, 7) for subset in combinations(FEATURES, size)
    ]
    assert len(estimates) == len(subsets)
    for subset in subsets:
        distinct_values = {tuple(row[name] for name in subset) for row in rows}
        exact_count = sum(None not in values for values in distinct_values)
        estimate = estimates[",".join(subset)]
        assert (estimate.constants, estimate.patterns) == (
            len(subset),
            pytest.approx(exact_count, rel=0.04),
        )


def test_bin_edges(spark, data_dir):
    edges = profiles.approx_bin_edges(spark, data_dir).collect()
    for name in ("sharpness", "size_kb"):
        valid_rows = run_sql(
            data_dir, f"SELECT {name} AS v FROM {PREDICTIONS} WHERE NOT isnan(v)"
        )
        values = [row["v"] for row in valid_rows]
        deciles = sorted(
            (row for row in edges if row.measurement == name),
            key=lambda row: row.decile,
        )
        assert [row.decile for row in deciles] == (list(range(1, 10)) if values else [])
        assert [row.edge for row in deciles] == sorted(row.edge for row in deciles)
        for row in deciles:
            assert row.known == len(values) and row.edge in values
            assert sum(v < row.edge for v in values) <= (row.decile / 10 + 0.001) * len(
                values
            )
            assert sum(v <= row.edge for v in values) >= (
                row.decile / 10 - 0.001
            ) * len(values)


def test_suggestion_rates(spark, data_dir):
    reference = BruteForceDataset(run_sql(data_dir, USABLE_OBSERVATIONS), FEATURES)
    suggestion_rows = run_sql(
        data_dir, "FROM suggested_patterns ORDER BY suggestion_id"
    )
    estimates = sorted(suggestions.approx_suggestion_rates(spark, data_dir).collect())
    assert [row.suggestion_id for row in estimates] == [
        row["suggestion_id"] for row in suggestion_rows
    ]
    for estimate, suggestion in zip(estimates, suggestion_rows):
        support, observed_rate, _ = reference.rates(
            reference.pattern_of(suggestion), reference.p
        )
        expected_coverage = support / max(len(reference.ids), 1)
        assert estimate.coverage == pytest.approx(expected_coverage)
        assert (estimate.observation is None) == (estimate.coverage == 0)
        assert estimate.observation == pytest.approx(observed_rate)


def test_heavy_error_patterns(spark, data_dir):
    error_rows = run_sql(
        data_dir, "SELECT * EXCLUDE (id, target) FROM concept_flags WHERE target = 1"
    )
    exact_counts = Counter()
    for photo in error_rows:
        active_flags = [name for name, value in photo.items() if value == 1]
        for size in range(1, len(active_flags) + 1):
            exact_counts.update(map(",".join, combinations(active_flags, size)))
    results = discovery.approx_heavy_error_patterns(spark, data_dir).collect()
    assert {row.flags for row in results} >= {
        f for f, n in exact_counts.items() if n >= 0.02 * len(error_rows)
    }
    for row in results:
        assert row.constants == row.flags.count(",") + 1
        assert exact_counts[row.flags] >= 0.02 * len(error_rows)
        assert row.misses == exact_counts[row.flags]


def test_best_wide_pattern(spark, data_dir):
    result_df = discovery.approx_best_wide_pattern(spark, data_dir)
    photos = run_sql(
        data_dir, "SELECT *, target AS p FROM concept_flags WHERE p IN (0, 1)"
    )
    reference = BruteForceDataset(
        photos, [name for name in result_df.columns if name.startswith("has_")]
    )
    results = collect_as_dicts(result_df)
    assert len(results) == bool(photos)
    for row in results:
        model = [[reference.root, 0.0]]
        reference.fit(model)
        pattern = reference.pattern_of(row)
        q = reference.estimates(model)
        assert (row["support"], row["observation"]) == pytest.approx(
            reference.rates(pattern, q)[:2]
        )
        assert row["gain"] == pytest.approx(reference.misfit(pattern, q))
        assert (
            row["gain"]
            >= max(reference.all_gains(model, max_constants=3).values()) - 1e-6
        )
