import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    replace_random_words,
    create_documents_df,
    generate_text,
    get_data_dir,
    with_invalid_ids,
)
from whytable.llm import jobs
from whytable.llm.components import EDGE_SCHEMA, find_connected_components
from whytable.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from whytable.llm.set_sketch import JointLikelihood, compute_sketches
from whytable.sources.workspace import Workspace


def sketch_sets(*sets):
    return compute_sketches(
        np.concatenate(sets).astype(np.uint64), np.array([*map(len, sets)]), 160
    )


def test_sketches_merge_and_ignore_duplicates():
    a, b = np.arange(300), np.arange(200, 1000)
    left, right, empty, union = sketch_sets(a, b, a[:0], np.concatenate([b, a]))
    assert (np.maximum(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "only_a, common, only_b", [(50, 300, 50), (0, 30, 10), (400, 100, 20)]
)
def test_joint_estimate_and_band_collisions(only_a, common, only_b):
    starts = range(0, 400_000, 1000)
    jaccard = common / (only_a + common + only_b)
    a = sketch_sets(*(start + np.arange(only_a + common) for start in starts))
    b = sketch_sets(*(start + only_a + np.arange(common + only_b) for start in starts))
    sizes = (np.full(len(a), common + n_exclusive) for n_exclusive in (only_a, only_b))
    estimates = JointLikelihood(a, b, *sizes).estimate()
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(jaccard * (1 - jaccard) / 160)
    assert (a == b).reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        jaccard**4, abs=0.015
    )


def test_connected_components_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 60)
    edges = [
        (max(pair), min(pair)) for i, pair in enumerate(zip(nodes, nodes[1:])) if i % 25
    ]
    edges += [(1000 + i, nodes[5]) for i in range(30)] + edges[:5]
    labels = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        roots = find_connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), workspace, per_task=20
        ).collect()
    assert sorted(roots) == sorted(
        edge for edge in labels.items() if edge[0] != edge[1]
    )


def test_edge_case_documents(spark):
    words = [f"w{i}" for i in range(44)]
    long_text = generate_text(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(words),
        " ".join(words[:34]),
        " ".join(words[11:]),
        "Three Short\twords",
        " three short  WORDS\n",
        "É short",
        "é short",
        long_text,
        replace_random_words(long_text, 1, 500),
        long_text[:100_000] + generate_text(2, 15_000),
    ]
    texts = {(5 - i) * 10**12: text for i, text in enumerate(texts)}
    docs = with_invalid_ids(
        create_documents_df(spark, texts, digest="1", n_shingles="2", component="3")
    )
    assert collect_by_id(group_near_duplicates(docs)) == plain.near_duplicate_groups(
        texts
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_large_sparse_group_preserves_edges_across_blocks(spark, crowd):
    base = generate_text(0, 120)
    rng = random.Random(1)
    variants = [
        replace_random_words(base, seed, rng.randint(1, 7)) for seed in range(120)
    ]
    texts = (
        variants
        + [replace_random_words(text, 500 + i, 3) for i, text in enumerate(variants)]
        + [base] * 100
    )
    texts += [text[: rng.randint(550, 750)] for text in variants[:40]]
    rng.shuffle(texts)
    expected = plain.near_duplicate_groups(dict(enumerate(texts)))
    assert 20 < sum(row[3] for row in expected.values()) < 160
    config = SimilarityConfig(block_shingles=2000, crowd=crowd)
    assert (
        collect_by_id(group_near_duplicates(create_documents_df(spark, texts), config))
        == expected
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_likelihood = JointLikelihood

    def likelihood_spy(a, *args):
        comparison_count.add(len(a))
        return original_likelihood(a, *args)

    monkeypatch.setattr("whytable.llm.set_sketch.JointLikelihood", likelihood_spy)
    template = generate_text(0, 164)
    docs = create_documents_df(
        spark, [f"{template} {generate_text(i, 35)}" for i in range(1, 1501)]
    )
    assert group_near_duplicates(docs).filter("kept").count() == 1500
    assert 1500 < comparison_count.value < 20 * 1500


def test_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_report_near_duplicates_matches_reference(spark):
    expected = plain.near_duplicate_groups(read_column_by_id(get_data_dir("sf0.01")))
    assert (
        collect_by_id(jobs.report_near_duplicates(spark, get_data_dir("sf0.01")))
        == expected
    )
