"""Check the multiplier fitting jobs against the brute-force fit or optimality conditions."""

import copy
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import BruteForceDataset, entropy
from tests.support import collect_as_dicts, assert_same_rows, run_sql
from whytable.plans import fits, streams, yardsticks
from whytable.plans.loading_sql import USABLE_OBSERVATIONS
from whytable.sources.tables import FEATURES

pytestmark = pytest.mark.also_on("sf0.001", "empty")


@pytest.fixture
def rows(data_dir):
    return BruteForceDataset(run_sql(data_dir, USABLE_OBSERVATIONS), FEATURES)


@pytest.fixture
def deployed(data_dir):
    return run_sql(data_dir, "FROM deployed_patterns ORDER BY pattern_id")


def expected_fit_rows(dataset, deployed, model):
    q = dataset.estimates(model)
    return [
        {"pattern_id": deployed_row["pattern_id"]}
        | dict(zip(("support", "observation", "estimate"), dataset.rates(pattern, q)))
        | {"multiplier": multiplier}
        for deployed_row, (pattern, multiplier) in zip(deployed, model)
    ]


def refitted_model(dataset, deployed, fit_rows):
    multipliers = {row["pattern_id"]: row["multiplier"] for row in fit_rows}
    return [
        [dataset.pattern_of(row), multipliers[row["pattern_id"]]] for row in deployed
    ]


def test_iterative_scaling(spark, data_dir, rows, deployed):
    model = rows.model_of(deployed)
    updates = rows.fit(model)
    fit_rows = expected_fit_rows(rows, deployed, model)
    expected = [row | {"updates": count} for row, count in zip(fit_rows, updates)]
    assert_same_rows(collect_as_dicts(fits.fit_multipliers(spark, data_dir)), expected)


def test_iterative_scaling_per_site(spark, data_dir, deployed):
    rows_by_site, expected = defaultdict(list), []
    for row in run_sql(data_dir, f"{USABLE_OBSERVATIONS} WHERE site IS NOT NULL"):
        rows_by_site[row["site"]].append(row)
    for site, site_rows in rows_by_site.items():
        dataset = BruteForceDataset(site_rows, FEATURES)
        model = dataset.model_of(deployed)
        dataset.fit(model)
        for fit_row in expected_fit_rows(dataset, deployed, model):
            if fit_row.pop("estimate") is not None:
                expected.append({"site": site} | fit_row)
    assert_same_rows(
        collect_as_dicts(fits.fit_multipliers_per_site(spark, data_dir)), expected
    )


def test_loss_trace(spark, data_dir, rows, deployed):
    model, expected = [], []
    for deployed_row, entry in zip(deployed, rows.model_of(deployed)):
        model.append(entry)
        steps = sum(rows.fit(model))
        expected.append(
            {
                "pattern_id": deployed_row["pattern_id"],
                "updates": steps,
                "kl": rows.loss(model),
            }
        )
    assert_same_rows(collect_as_dicts(fits.loss_trace(spark, data_dir)), expected)


def test_pruning(spark, data_dir, rows, deployed):
    model = dict(zip((row["pattern_id"] for row in deployed), rows.model_of(deployed)))
    rows.fit(list(model.values()))
    expected = []
    while rows.ids:
        trials = []
        for dropped_id in (
            i for i, (pattern, _) in model.items() if pattern != rows.root
        ):
            trial = {
                i: copy.copy(entry) for i, entry in model.items() if i != dropped_id
            }
            rows.fit(list(trial.values()))
            trials.append((round(rows.loss(trial.values()), 6), dropped_id, trial))
        if (
            not trials
            or min(trials)[0] - rows.loss(model.values())
            >= math.log2(len(rows.ids)) / 2
        ):
            break
        _, dropped_id, model = min(trials)
        expected.append(
            {
                "pattern_id": dropped_id,
                "dropped_in": len(expected) + 1,
                "multiplier": None,
            }
        )
    expected += [
        {"pattern_id": i, "dropped_in": None, "multiplier": m}
        for i, (_, m) in model.items()
    ]
    assert_same_rows(collect_as_dicts(fits.prune_patterns(spark, data_dir)), expected)


def test_maximum_likelihood_matches_observed_rates(spark, data_dir, rows, deployed):
    actual = collect_as_dicts(fits.fit_maximum_likelihood(spark, data_dir))
    assert_same_rows(
        actual,
        expected_fit_rows(rows, deployed, refitted_model(rows, deployed, actual)),
    )
    for row in actual:
        assert math.isfinite(row["multiplier"])
        if row["support"]:
            assert row["estimate"] == pytest.approx(row["observation"], abs=1e-6)
        else:
            assert row["multiplier"] == 0


def test_streaming_refit_converges_on_full_dataset(spark, data_dir, rows, deployed):
    actual = collect_as_dicts(streams.stream_refit_multipliers(spark, data_dir))
    model = refitted_model(rows, deployed, actual)
    assert_same_rows(actual, expected_fit_rows(rows, deployed, model))
    for deployed_row, (pattern, multiplier) in zip(deployed, model):
        assert rows.misfit(pattern, rows.estimates(model)) <= 1
        assert rows.cover(pattern).any() or multiplier == deployed_row["multiplier"]


def test_tree_selects_best_single_category_split_at_each_node(spark, data_dir, rows):
    nodes = {
        node["path"]: node
        for node in collect_as_dicts(yardsticks.tree_baseline(spark, data_dir))
    }
    candidates = [
        pattern
        for pattern in rows.all_gains([], max_constants=1)
        if pattern != rows.root
    ]

    def check_subtree(path, node_mask):
        def impurity(mask):
            return entropy(rows.p[mask].tolist())

        def split_gain(left_mask):
            return (
                impurity(node_mask)
                - impurity(node_mask & left_mask)
                - impurity(node_mask & ~left_mask)
            )

        node = nodes.pop(path)
        assert (node["support"], node["kl"]) == (
            node_mask.sum(),
            pytest.approx(impurity(node_mask)),
        )
        best_gain = max(
            (split_gain(rows.cover(pattern)) for pattern in candidates), default=0
        )
        if node["feature"] is None:
            assert len(path) == 4 or best_gain <= 1
            return
        (code,) = node["left_codes"]
        left_mask = rows.cover(
            tuple(code if name == node["feature"] else None for name in FEATURES)
        )
        assert (
            split_gain(left_mask) == pytest.approx(best_gain) and not node["null_left"]
        )
        check_subtree(path + "L", node_mask & left_mask)
        check_subtree(path + "R", node_mask & ~left_mask)

    check_subtree("T", rows.cover(rows.root))
    assert not nodes


def test_additive_model_is_near_optimal(spark, data_dir, rows):
    weights = collect_as_dicts(yardsticks.additive_baseline(spark, data_dir))
    patterns = [
        tuple(w["code"] if f == w["feature"] else None for f in FEATURES)
        for w in weights
    ]
    assert set(patterns) == {rows.root, *rows.all_gains([], max_constants=1)}
    design = np.array([rows.cover(pattern) for pattern in patterns], dtype=float).T
    assert [weight["support"] for weight in weights] == design.sum(axis=0).tolist()
    penalty_mask = np.array(
        [weight["feature"] != "all" for weight in weights], dtype=float
    )

    def objective(multipliers):
        return (
            rows.loss(list(zip(patterns, multipliers)))
            + penalty_mask @ multipliers**2 / 2
        )

    optimum = np.zeros(len(patterns))
    for _ in range(25 if rows.ids else 0):
        q = 1 / (1 + 2 ** -(design @ optimum))
        hessian = math.log(2) * (design.T * q * (1 - q)) @ design + np.diag(
            penalty_mask
        )
        optimum += np.linalg.solve(
            hessian, design.T @ (rows.p - q) - penalty_mask * optimum
        )
    actual = np.array([weight["multiplier"] for weight in weights])
    assert objective(actual) <= objective(optimum) * 1.0003 + 0.3
