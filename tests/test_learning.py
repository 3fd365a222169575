"""Tests for pattern learning: input validation, edge cases and invariance properties."""

import datetime
import decimal
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import Row

from tests.brute_force import BruteForceDataset
from tests.support import collect_as_dicts, assert_same_rows
from whytable import (
    BeamSearch,
    ExhaustiveSearch,
    Learner,
    NotConverged,
    SampledSearch,
    derive_outcome,
    estimate,
    explain,
    explain_groups,
    feature_columns,
    fit_multipliers,
    fit_multipliers_per_group,
    prepare_input,
)
from whytable.operators import group_learning, wide_search
from whytable.operators.search import _collect_top_candidates, rank_with_ties

SEARCH_STRATEGIES = [
    SampledSearch(),
    SampledSearch(prefer="high"),
    ExhaustiveSearch(),
    BeamSearch(),
]


def table(spark, **columns):
    ids = range(len(next(iter(columns.values()))))
    return spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())} | columns))


@pytest.mark.parametrize(
    "columns",
    [
        {"a": [1]},
        {"target": [1], "pred": [1]},
        {"a": [1, 2], "target": [2, None]},
        {"Gain": [1], "target": [1]},
        {"_a": [1], "target": [1]},
        {"a": [[1]], "target": [1]},
    ],
    ids=[
        "no outcome",
        "no features",
        "no usable rows",
        "reserved",
        "underscore",
        "nested",
    ],
)
def test_rejects_invalid_input(spark, columns):
    with pytest.raises(ValueError):
        explain(table(spark, **columns))


def test_outcome_columns_are_excluded_from_features(spark):
    df = table(
        spark, **{name: [1] for name in ("b", "fp", "fn", "pred", "target", "a", "y")}
    )
    assert feature_columns(df) == ["b", "a", "y"]
    assert prepare_input(df, "y").columns == ["id", "b", "a", "p"]


def test_outcomes_must_be_exactly_zero_or_one(spark):
    df = table(spark, a=[1] * 6, target=["0", "1", "1.0", " 1", "yes", None])
    assert [row.p for row in prepare_input(df).collect()] == [0, 1]
    with pytest.raises(SparkRuntimeException, match="0/1 outcome"):
        prepare_input(df, strict=True).collect()


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("fp", [0, 0, 1, 0, None]),
        ("fn", [0, 1, 0, 0, None]),
        ("error", [0, 1, 1, 0, None]),
        ("pred", [0, 0, 1, 1, 1]),
    ],
)
def test_derived_outcomes(spark, kind, expected):
    df = table(spark, pred=[0, 0, 1, 1, 1], label=[0, 1, 0, 1, 2])
    assert [row.target for row in derive_outcome(df, kind=kind).collect()] == expected


@pytest.mark.parametrize(
    ("outcomes", "multiplier"), [([0] * 8, -9), ([1] * 8, 9), ([0, 1] * 4, 0)]
)
def test_root_pattern_for_constant_or_balanced_outcome(spark, outcomes, multiplier):
    df = table(spark, a=[1] * 8, target=outcomes)
    (root,) = explain(df, learner=Learner(max_patterns=0)).patterns.collect()
    assert (root.support, root.observation, root.multiplier) == (
        8,
        sum(outcomes) / 8,
        multiplier,
    )


@pytest.mark.parametrize("search", SEARCH_STRATEGIES, ids=repr)
def test_learning_stops_when_candidates_are_exhausted(spark, search):
    df = table(spark, a=[1, 1, 2, None], target=[1, 1, 0, 0])
    patterns_df = explain(df, learner=Learner(search)).patterns
    assert [row.a for row in patterns_df.collect()] == [None, 1, 2]


def test_beam_search_increases_depth_when_short_patterns_are_exhausted(spark):
    df = table(spark, a=[1], b=[1], c=[1], target=[1])
    assert explain(df, learner=Learner(BeamSearch(1))).patterns.count() == 8


@pytest.mark.parametrize("search", SEARCH_STRATEGIES, ids=repr)
def test_ties_are_broken_by_pattern_length_then_feature_order(spark, search):
    values = [1, 1, 2, 2, 2, 2]
    df = table(spark, same=[0] * 6, a=values, copy=values, target=[1, 1, 0, 0, 0, 0])
    _, first = explain(df, learner=Learner(search, max_patterns=1)).patterns.collect()
    assert (first.same, first.a, first["copy"]) == (None, 2, None)


@pytest.mark.parametrize("search", SEARCH_STRATEGIES[1:], ids=repr)
def test_supports_special_feature_names_and_mixed_types(spark, search):
    timestamp = datetime.datetime(2025, 6, 1, 12, 0, 0, 5)
    choices = {
        "room type": ["it's", "${x}", ""],
        "a.b": [True, False],
        "back`tick": [timestamp.date(), datetime.date(1999, 1, 1)],
        "seen": [timestamp.astimezone(datetime.timezone.utc), None],
        "price": [decimal.Decimal("1.10"), decimal.Decimal("2.25")],
        "ratio": [0.1, 1e300],
        "tag": [b"\x00", b"\xff"],
    }
    rng = random.Random(1)
    columns = {
        name: [rng.choice(values) for _ in range(90)]
        for name, values in choices.items()
    }
    df = table(spark, **columns, target=[rng.random() < 0.4 for _ in range(90)])
    dataset = BruteForceDataset(
        [row | {"p": row["target"]} for row in collect_as_dicts(df)], choices
    )

    patterns_df = explain(df, learner=Learner(search, max_patterns=3)).patterns
    actual = collect_as_dicts(patterns_df)
    if not isinstance(search, BeamSearch):
        assert_same_rows(actual, dataset.learn(3, exhaustive=True))
    assert actual[-1]["kl"] == pytest.approx(dataset.loss(dataset.model_of(actual)))
    scores = [row.q for row in estimate(df, patterns_df, list(choices)).collect()]
    assert scores == pytest.approx(dataset.estimates(dataset.model_of(actual)))


def test_floating_point_error_does_not_break_ties_between_equivalent_patterns():
    def make_candidate(a, b, noise, sum_p=10**10):
        return Row(
            a=a, b=b, support=10**11, sum_p=sum_p, sum_q=4e9 - noise, gain=5e9 + noise
        )

    candidates = [
        make_candidate(3, 3, 0.002, sum_p=1),
        make_candidate(1, 2, 0.001),
        make_candidate(1, None, 0),
    ]
    assert [row[:2] for row in rank_with_ties(candidates, ["a", "b"])] == [
        (3, 3),
        (1, None),
        (1, 2),
    ]


def test_nan_is_a_category_and_negative_zero_is_normalized(spark):
    df = table(spark, a=[float("nan")] * 4 + [-0.0] * 6, target=[1] * 4 + [0] * 6)
    actual = explain(df).patterns.collect()
    assert [(str(row.a), row.support) for row in actual] == [
        ("None", 10),
        ("0.0", 6),
        ("nan", 4),
    ]


def test_recovers_ground_truth_patterns_regardless_of_partitioning(spark):
    features = (
        f"int(pmod(xxhash64(id, {i}), 4)) AS {name}" for i, name in enumerate("abcde")
    )
    rate = "if(a = 1 AND b = 2, 85, if(c = 0 AND d = 3, 60, if(e = 2, 30, 8)))"
    df = spark.range(6000).selectExpr("id", *features)
    df = df.selectExpr("*", f"pmod(xxhash64(id, 'draw'), 100) < {rate} AS target")
    learner = Learner(SampledSearch(prefer="high"), max_patterns=3)
    actual = collect_as_dicts(explain(df, learner=learner).patterns)
    patterns = [
        {name: row[name] for name in "abcde" if row[name] is not None} for row in actual
    ]
    assert patterns == [{}, {"a": 1, "b": 2}, {"c": 0, "d": 3}, {"e": 2}]
    repartitioned_df = df.repartition(5, "e").sortWithinPartitions("b")
    assert_same_rows(
        collect_as_dicts(explain(repartitioned_df, learner=learner).patterns), actual
    )


def test_beam_search_finds_pattern_beyond_enumeration_depth(spark, awkward_dir):
    photos_df = spark.read.parquet(f"{awkward_dir}/concept_flags.parquet")
    _, first = explain(
        photos_df, learner=Learner(BeamSearch(), max_patterns=1)
    ).patterns.collect()
    assert first[1:5] == (1, 1, 0, 1)


def test_sampled_search_matches_brute_force_on_sixteen_features(spark, monkeypatch):
    monkeypatch.setattr(wide_search, "DENSE_FEATURES", 14)
    rng = random.Random(4)
    flags = {f"f{i:02}": rng.choices([0, 1, None], [1, 1, 3], k=150) for i in range(16)}
    rates = (0.9 if a == b else 0.2 for a, b in zip(flags["f00"], flags["f15"]))
    target = [int(rng.random() < rate) for rate in rates]
    df = table(spark, **flags, target=target)
    patterns_df = explain(df, learner=Learner(max_patterns=2)).patterns
    assert_same_rows(
        collect_as_dicts(patterns_df),
        BruteForceDataset(collect_as_dicts(prepare_input(df)), flags).learn(2),
    )


def test_tie_break_order_is_preserved_when_ties_exceed_fetch_limit(spark):
    # All 200 patterns cover the same rows; floating-point noise ranks the expected top one last.
    scored_df = spark.range(200).selectExpr(
        "id AS a",
        "1000L AS support",
        "900L AS sum_p",
        "100D AS sum_q",
        "1e9D + id * 1e-5D AS gain",
    )
    assert [row.a for row in _collect_top_candidates(scored_df, ["a"], 3)] == [0, 1, 2]


def test_groups_split_into_slices_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(group_learning, "ROWS_PER_SLICE", 7)
    rng = random.Random(2)
    teams = [rng.choice(["x", "", None]) for _ in range(60)]
    df = table(
        spark, team=teams, a=rng.choices(range(3), k=60), p=rng.choices((0, 1), k=60)
    )
    expected = [
        {"team": team} | pattern_row
        for team in set(teams)
        for pattern_row in BruteForceDataset(
            [row for row in collect_as_dicts(df) if row["team"] == team], "a"
        ).learn(1)
    ]
    patterns_df = explain_groups(df, ["a"], ["team"], Learner(max_patterns=1))
    assert_same_rows(collect_as_dicts(patterns_df), expected)


@pytest.mark.parametrize("prefer", ["low", "high"])
def test_groups_are_not_reshuffled_per_pattern(
    spark, monkeypatch, shuffled_rows, prefer
):
    monkeypatch.setattr(group_learning, "ROWS_PER_SLICE", 1000)
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "id",
        "if(id < 4000, NULL, id % 40) AS team",
        "nullif(string(pmod(hash(id), 4)), '3') AS a",
        "pmod(hash(id, 1), 5) AS b",
        "int(pmod(hash(id, 2), 9) < pmod(hash(id, 1), 5)) AS p",
    )
    rows_by_team = {}
    for row in collect_as_dicts(df):
        rows_by_team.setdefault(row["team"], []).append(row)
    expected = [
        {"team": team} | pattern_row
        for team, rows in rows_by_team.items()
        for pattern_row in BruteForceDataset(rows, "ab").learn(
            2, size=5, seed=3, prefer=prefer
        )
    ]
    patterns_df = explain_groups(
        df, ["a", "b"], ["team"], Learner(SampledSearch(5, 3, prefer), 2)
    )
    assert_same_rows(collect_as_dicts(patterns_df), expected)
    assert 2000 <= sum(shuffled_rows) < 3000


def test_fit_recovers_from_saturated_estimate(spark):
    # Near q = 1, 1-q has only a few bits of precision, so intermediate steps can vary.
    # Check only the final estimate.
    df = table(spark, a=[1] * 40, p=[1] * 10 + [0] * 30)
    patterns_df = spark.sql("SELECT 0L AS pattern_id, 1L AS a, 1100D AS multiplier")
    (fitted,) = fit_multipliers(df, patterns_df, ["a"]).collect()
    assert fitted.estimate == pytest.approx(0.25, abs=0.02)
    with pytest.raises(NotConverged):
        fit_multipliers(df, patterns_df, ["a"], max_steps=5)
    single_group_df = df.selectExpr("*", "0 AS team")
    with pytest.raises(PythonException, match="did not converge"):
        fit_multipliers_per_group(
            single_group_df, patterns_df, ["a"], ["team"], max_steps=5
        ).collect()
