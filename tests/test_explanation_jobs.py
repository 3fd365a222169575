"""Check that the explanation table jobs match the brute-force reference implementation."""

import bisect
import csv
import math
from collections import defaultdict

import pytest

from tests.brute_force import BruteForceDataset, divergence, draw
from tests.support import collect_as_dicts, assert_same_rows, run_sql
from whytable.operators import group_learning
from whytable.plans import explanations, yardsticks
from whytable.plans.loading_sql import READ_OBSERVATION_CSV
from whytable.plans.shared_sql import LABELLED
from whytable.sources.pattern_store import load_named_table, load_patterns
from whytable.sources.tables import FEATURES


def load_valid_observations(data_dir, outcome="target"):
    return run_sql(
        data_dir, f"SELECT *, {outcome} AS p FROM observations WHERE p IN (0, 1)"
    )


def load_labelled_predictions(data_dir):
    return run_sql(
        data_dir, f"SELECT *, prediction_id AS id, fp + fn AS p FROM {LABELLED}"
    )


def assert_saved_patterns(spark, output_dir, name, expected):
    assert_same_rows(
        collect_as_dicts(load_patterns(spark, str(output_dir), name)), expected
    )


def assert_report_matches(output_dir, expected):
    (report,) = (output_dir / "patterns.csv").glob("*.csv")
    header, *rows = csv.reader(report.read_text().split("\n")[:-1])
    assert header == list(expected[0])
    assert [int(row[0]) for row in rows] == list(range(len(expected)))


@pytest.mark.also_on("sf0.001", "empty")
def test_explain_target(spark, data_dir, tmp_path):
    expected = BruteForceDataset(load_valid_observations(data_dir), FEATURES).learn()
    assert_same_rows(
        collect_as_dicts(explanations.explain_target(spark, data_dir, str(tmp_path))),
        expected,
    )
    assert_saved_patterns(spark, tmp_path, "patterns_target", expected)
    trace = [{"pattern_id": row["pattern_id"], "kl": row["kl"]} for row in expected]
    assert_saved_patterns(spark, tmp_path, "loss_trace", trace)


def test_explain_high_residuals(spark, data_dir):
    expected = BruteForceDataset(load_valid_observations(data_dir), FEATURES).learn(
        prefer="high"
    )
    assert_same_rows(
        collect_as_dicts(explanations.explain_high_residuals(spark, data_dir)), expected
    )


def test_explain_exhaustive(spark, data_dir):
    expected = BruteForceDataset(load_valid_observations(data_dir), FEATURES).learn(
        exhaustive=True
    )
    assert_same_rows(
        collect_as_dicts(explanations.explain_exhaustive(spark, data_dir)), expected
    )


@pytest.mark.also_on("empty")
def test_explain_csv_files(spark, data_dir, tmp_path):
    valid_filter = "id IS NOT NULL AND target IN ('0', '1')"
    rows = run_sql(
        data_dir,
        f"SELECT *, target::int AS p FROM ({READ_OBSERVATION_CSV}) WHERE {valid_filter}",
    )
    if not rows:
        with pytest.raises(ValueError):
            explanations.explain_csv_files(spark, data_dir, str(tmp_path))
        assert not list(tmp_path.iterdir())
        return
    expected = BruteForceDataset(rows, FEATURES).learn()
    patterns_df = explanations.explain_csv_files(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_as_dicts(patterns_df), expected)
    assert_saved_patterns(spark, tmp_path, "patterns_target", expected)
    assert_report_matches(tmp_path, expected)


def test_explain_each_outcome(spark, data_dir, tmp_path):
    actual = collect_as_dicts(
        explanations.explain_each_outcome(spark, data_dir, str(tmp_path))
    )
    expected = []
    for outcome in ("fp", "fn", "pred"):
        patterns = BruteForceDataset(
            load_valid_observations(data_dir, outcome), FEATURES
        ).learn()
        assert_saved_patterns(spark, tmp_path, f"patterns_{outcome}", patterns)
        expected += [{"outcome": outcome} | row for row in patterns]
    assert_same_rows(actual, expected)


def test_explain_resume_after_stop(spark, data_dir, tmp_path):
    expected = BruteForceDataset(
        load_valid_observations(data_dir, "fn"), FEATURES
    ).learn()
    patterns_df = explanations.explain_resume_after_stop(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_as_dicts(patterns_df), expected)
    assert_saved_patterns(spark, tmp_path, "patterns_fn", expected)


def test_extend_deployed_table(spark, data_dir):
    dataset = BruteForceDataset(load_valid_observations(data_dir), FEATURES)
    deployed = run_sql(data_dir, "FROM deployed_patterns ORDER BY pattern_id")
    model = dataset.model_of(deployed)
    dataset.learn(3, start=model)
    ids = [row["pattern_id"] for row in deployed]
    ids += [max(ids, default=-1) + offset for offset in (1, 2, 3)]
    expected = [
        {"pattern_id": ids[i]} | dataset.line(model, i) for i in range(len(model))
    ]
    assert_same_rows(
        collect_as_dicts(explanations.extend_deployed_table(spark, data_dir)), expected
    )


def test_explain_wide_concepts(spark, data_dir, tmp_path):
    df = explanations.explain_wide_concepts(spark, data_dir, str(tmp_path))
    actual = sorted(collect_as_dicts(df), key=lambda row: row["pattern_id"])
    photos = run_sql(
        data_dir, "SELECT *, target AS p FROM concept_flags WHERE p IN (0, 1)"
    )
    dataset = BruteForceDataset(
        photos, [name for name in df.columns if name.startswith("has_")]
    )
    assert len({dataset.pattern_of(row) for row in actual}) == (10 if photos else 1)

    model = [[dataset.root, 0.0]]
    dataset.fit(model)
    for row in actual[1:]:
        pattern = dataset.pattern_of(row)
        q = dataset.estimates(model)
        assert row["gain"] == pytest.approx(dataset.misfit(pattern, q))
        assert (
            row["gain"]
            >= max(dataset.all_gains(model, max_constants=2).values()) - 1e-6
        )
        support, observed, estimated = dataset.rates(pattern, q)
        assert (row["support"], row["observation"]) == (
            support,
            pytest.approx(observed),
        )
        model.append([pattern, math.log2(observed / estimated) if observed else -9])
        dataset.fit(model)
        assert row["kl"] == pytest.approx(dataset.loss(model))
    assert [row["multiplier"] for row in actual] == pytest.approx([m for _, m in model])
    assert_report_matches(tmp_path, actual)


def test_explain_false_negatives(spark, data_dir, tmp_path):
    positive_rows = [
        row for row in load_labelled_predictions(data_dir) if row["label"] == 1
    ]
    expected = BruteForceDataset(positive_rows, FEATURES).learn(prefer="high")
    patterns_df = explanations.explain_false_negatives(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_as_dicts(patterns_df), expected)
    assert_saved_patterns(spark, tmp_path, "patterns_fn", expected)
    assert_report_matches(tmp_path, expected)


def test_explain_per_version(spark, data_dir, tmp_path):
    actual = collect_as_dicts(
        explanations.explain_per_version(spark, data_dir, str(tmp_path))
    )
    rows_by_version = defaultdict(list)
    for row in load_labelled_predictions(data_dir):
        rows_by_version[row["model_version"]].append(row)
    expected = []
    for version, rows in rows_by_version.items():
        patterns = BruteForceDataset(rows, FEATURES).learn(prefer="high")
        patterns = [
            {"model_version": version} | pattern_row for pattern_row in patterns
        ]
        assert_same_rows(
            collect_as_dicts(load_named_table(spark, str(tmp_path), version)), patterns
        )
        expected += patterns
    assert_same_rows(actual, expected)


def test_explain_version_disagreement(spark, data_dir):
    query = (
        "FROM prediction_log WHERE pred IN (0, 1) ORDER BY predicted_at, prediction_id"
    )
    latest = {
        (row["photo_id"], row["model_version"]): row for row in run_sql(data_dir, query)
    }
    photos = [
        row | {"id": photo_id, "p": int(row["pred"] != latest[photo_id, "v2"]["pred"])}
        for (photo_id, version), row in latest.items()
        if version == "v1" and (photo_id, "v2") in latest
    ]
    expected = BruteForceDataset(photos, FEATURES).learn(prefer="high")
    assert_same_rows(
        collect_as_dicts(explanations.explain_version_disagreement(spark, data_dir)),
        expected,
    )


def test_explain_binned_measurements(spark, data_dir, tmp_path):
    rows, values_by_bin = load_labelled_predictions(data_dir), defaultdict(list)
    for column, bin_column in (("sharpness", "sharpness_bin"), ("size_kb", "size_bin")):
        valid_rows = [
            row
            for row in rows
            if row[column] is not None and not math.isnan(row[column])
        ]
        values = sorted(row[column] for row in valid_rows)
        for row in valid_rows:
            row[bin_column] = 4 * bisect.bisect_left(values, row[column]) // len(values)
            values_by_bin[bin_column, row[bin_column]].append(row[column])
    features = [*FEATURES, "sharpness_bin", "size_bin"]
    rows = [
        row | {name: -1 for name in features if row.get(name) is None} for row in rows
    ]

    patterns_df = explanations.explain_binned_measurements(
        spark, data_dir, str(tmp_path)
    )
    assert_same_rows(
        collect_as_dicts(patterns_df),
        BruteForceDataset(rows, features).learn(prefer="high"),
    )
    ranges = (
        load_patterns(spark, str(tmp_path), "bin_ranges").filter("bin >= 0").collect()
    )
    assert {(row.feature, row.bin): (row.lowest, row.highest) for row in ranges} == {
        key: (min(values), max(values)) for key, values in values_by_bin.items()
    }


def test_explain_late_shipments(spark, data_dir):
    line_items = run_sql(
        data_dir,
        """SELECT *, 0 AS id, year(o_orderdate) AS order_year,
                  (l_shipdate - o_orderdate > INTERVAL 90 DAY)::int AS p
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey
           JOIN customer ON o_custkey = c_custkey WHERE p IS NOT NULL""",
    )
    features = [
        "o_orderpriority",
        "o_orderstatus",
        "c_mktsegment",
        "c_nationkey",
        "order_year",
    ]
    expected = BruteForceDataset(line_items, features).learn(exhaustive=True)
    assert_same_rows(
        collect_as_dicts(explanations.explain_late_shipments(spark, data_dir)), expected
    )


def test_cross_validation(spark, data_dir):
    rows = load_valid_observations(data_dir)
    expected = []
    for fold in range(3):
        train = BruteForceDataset(
            [row for row in rows if row["id"] % 3 != fold], FEATURES
        )
        test = BruteForceDataset(
            [row for row in rows if row["id"] % 3 == fold], FEATURES
        )
        model = [[train.root, 0.0]]
        for size in range(10 if train.ids else 0):
            train.learn(min(size, 1), start=model, prefer="high")
            expected.append(
                {
                    "fold": fold,
                    "pattern_id": size,
                    **dict(zip(FEATURES, model[size][0])),
                }
                | {
                    "multipliers": pytest.approx(
                        [multiplier for _, multiplier in model]
                    )
                }
                | {"train_loss": pytest.approx(train.loss(model) / len(train.ids))}
                | {"test_loss": pytest.approx(test.loss(model) / len(test.ids))}
            )
    actual = collect_as_dicts(yardsticks.cross_validate_table_size(spark, data_dir))
    assert sorted(actual, key=lambda row: (row["fold"], row["pattern_id"])) == expected


def test_pattern_stability(spark, data_dir):
    dataset = BruteForceDataset(load_valid_observations(data_dir), FEATURES)
    rows_by_pattern = defaultdict(list)
    for seed in range(5):
        for row in dataset.learn(seed=seed)[1:]:
            rows_by_pattern[dataset.pattern_of(row)].append(row)
    expected = [
        dict(zip(FEATURES, pattern))
        | {"runs": len(rows), "first_round": min(row["pattern_id"] for row in rows)}
        | {"support": rows[0]["support"], "observation": rows[0]["observation"]}
        for pattern, rows in rows_by_pattern.items()
    ]
    assert_same_rows(
        collect_as_dicts(yardsticks.pattern_stability(spark, data_dir)), expected
    )


@pytest.mark.also_on("empty")
def test_explain_per_site(spark, data_dir, tmp_path, monkeypatch):
    rows_by_site = defaultdict(list)
    for row in load_valid_observations(data_dir):
        rows_by_site[row["site"]].append(row)
    rows_by_site.pop(None, None)
    max_site_rows = max(map(len, rows_by_site.values()), default=3)
    monkeypatch.setattr(group_learning, "ROWS_PER_SLICE", max_site_rows // 3)
    expected = [
        {"site": site}
        | pattern_row
        | {name: round(pattern_row[name], 6) for name in ("gain", "kl")}
        for site, rows in rows_by_site.items()
        for pattern_row in BruteForceDataset(rows, FEATURES[1:]).learn()
    ]
    explanations.explain_per_site(spark, data_dir, str(tmp_path))
    assert_saved_patterns(spark, tmp_path, "patterns_per_site", expected)


def test_explain_wide_sampled(spark, data_dir, tmp_path, monkeypatch):
    """Use at most nine flags to keep brute force feasible, but force the twenty-flag code path."""
    photos_df = spark.read.parquet(f"{data_dir}/concept_flags.parquet")
    flags = photos_df.columns[1:-1][:9]
    photos_df.select("id", *flags, "target").write.parquet(
        f"{tmp_path}/concept_flags.parquet"
    )
    rows = run_sql(
        data_dir, "SELECT *, target AS p FROM concept_flags WHERE p IN (0, 1)"
    )
    expected = BruteForceDataset(rows, flags).learn()
    monkeypatch.setattr("whytable.operators.cells.MAX_SHIPPED_ANCESTORS", 0)
    explanations.explain_wide_sampled(spark, str(tmp_path), str(tmp_path))
    assert_saved_patterns(spark, tmp_path, "patterns_target", expected)
    assert_report_matches(tmp_path, expected)


@pytest.mark.also_on("empty")
def test_pattern_significance(spark, data_dir):
    rows = load_valid_observations(data_dir)
    dataset = BruteForceDataset(rows, FEATURES)
    null_gains = []
    expected = []
    base_rate = dataset.p.mean() if rows else 0
    for seed in range(1, 20) if rows else ():
        null_dataset = BruteForceDataset(
            [row | {"p": draw(seed, row["id"]) < base_rate} for row in rows], FEATURES
        )
        log_odds = math.log2(null_dataset.p.sum() / (1 - null_dataset.p).sum())
        null_gains.append(null_dataset.all_gains([[null_dataset.root, log_odds]]))
    for pattern_row in run_sql(data_dir, "FROM deployed_patterns"):
        pattern = dataset.pattern_of(pattern_row)
        support, observation, _ = dataset.rates(pattern, dataset.p)
        if support and pattern != dataset.root:
            gain, wildcards = round(
                divergence(support, observation, base_rate), 6
            ), pattern.count(None)
            max_null_gains = [
                round(
                    max(
                        g
                        for other, g in gains.items()
                        if other.count(None) >= wildcards
                    ),
                    6,
                )
                for gains in null_gains
            ]
            stats = (
                sum(max_null_gains) / 19,
                (1 + sum(g >= gain for g in max_null_gains)) / 20,
            )
            expected.append(
                (pattern_row["pattern_id"], support, observation, gain, *stats)
            )
    actual_df = yardsticks.pattern_significance(spark, data_dir)
    columns = ["pattern_id", "support", "observation", "gain", "chance_gain", "p_value"]
    assert_same_rows(
        collect_as_dicts(actual_df), [dict(zip(columns, values)) for values in expected]
    )
