import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.samples import read_column_by_id, get_data_dir
from whytable.llm import graph_search, jobs, neighbour_graph
from whytable.llm.graph_search import find_nearest_neighbours
from whytable.llm.neighbour_graph import NNDescentConfig, build_neighbour_graph
from whytable.operators.fitting import NotConverged

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_id, k=5):
    query = np.array(vectors[query_id])
    similarities = {
        i: query @ vector / (np.linalg.norm(query) * np.linalg.norm(vector))
        for i, vector in vectors.items()
        if i != query_id
    }
    return sorted(similarities, key=lambda i: (-similarities[i], i))[:k], similarities


def recall(rows, vectors, query_ids):
    """Return recall against exact k-NN, asserting that every row's rank and score are correct."""
    assert {row.query_id for row in rows} == set(query_ids)
    hits = []
    for query_id in query_ids:
        query_rows = sorted(row for row in rows if row.query_id == query_id)
        true_neighbours, similarities = brute_force_knn(vectors, query_id)
        assert [row["rank"] for row in query_rows] == [
            *range(1, len(true_neighbours) + 1)
        ]
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(similarities[row.vec_id], abs=1e-14)
            for row in query_rows
        )
        hits += [row.vec_id in true_neighbours for row in query_rows]
    return np.mean(hits)


def test_invalid_vectors_are_excluded(spark):
    valid = {
        -50: [1.0, 0.0],
        1: [2.0, 0.0],
        2: [1.0, 0.0],
        3: [-1.0, 0.0],
        4: [1e-30, 1e-30],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (1, [2.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "'x' AS node", "0 AS unit"
    )
    neighbours = find_nearest_neighbours(build_neighbour_graph(df), df).collect()
    assert recall(neighbours, valid, valid) == 1


def test_recall_with_duplicates_clusters_and_unindexed_queries(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "_SHARD_BYTES", 20_000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3030, 16))
    points[:1000] = points[0]
    points[1000:1500] = points[1000] + 0.02 * rng.normal(size=(500, 16))
    indexed = dict(enumerate(points[:3000].tolist()))
    df = spark.createDataFrame(list(enumerate(points.tolist())), EMBEDDING_SCHEMA)
    graph = build_neighbour_graph(
        df.filter("vec_id < 3000"), NNDescentConfig(degree=16)
    )
    assert graph.rows.count() == 3000
    assert graph.nodes.selectExpr("count(*)", "max(size(links))").first() == (2001, 32)
    queries_df = df.filter("vec_id % 50 = 0 OR vec_id >= 3000")
    rows = find_nearest_neighbours(graph, queries_df, beam_width=32).collect()
    assert (
        recall(
            [row for row in rows if row.query_id < 3000], indexed, range(0, 3000, 50)
        )
        > 0.97
    )
    unindexed_recalls = [
        recall(
            [row for row in rows if row.query_id == i], indexed | {i: points[i]}, [i]
        )
        for i in range(3000, 3030)
    ]
    assert np.mean(unindexed_recalls) > 0.9


@pytest.fixture(scope="module")
def scattered(spark):
    """Return random vectors, their DataFrame, and a graph too sparse for a narrow beam search."""
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(1000, 64)).tolist()))
    df = spark.createDataFrame(list(vectors.items()), EMBEDDING_SCHEMA)
    return vectors, df, build_neighbour_graph(df, NNDescentConfig(degree=8))


@pytest.mark.filterwarnings("error:recall stays")
def test_narrow_beam_is_widened_for_all_queries(scattered, monkeypatch):
    monkeypatch.setattr(graph_search, "_SHARD_BYTES", 100_000)
    monkeypatch.setattr(graph_search, "_PROBES", 50)
    vectors, df, graph = scattered
    rows = find_nearest_neighbours(
        graph, df.filter("vec_id % 10 = 0"), beam_width=24
    ).collect()
    assert recall(rows, vectors, range(0, 1000, 10)) >= 0.9


def test_finds_neighbours_unreachable_in_graph(scattered, monkeypatch):
    monkeypatch.setattr(graph_search, "_SHARD_BYTES", 100_000)
    vectors, df, graph = scattered
    isolated_nodes_df = graph.nodes.selectExpr(
        "node", "unit", "slice(links, 1, 0) AS links"
    )
    with pytest.warns(UserWarning, match="recall stays"):
        neighbours_df = find_nearest_neighbours(
            replace(graph, nodes=isolated_nodes_df), df.filter("vec_id < 20")
        )
    assert recall(neighbours_df.collect(), vectors, range(20)) == 1


def test_nn_descent_runs_until_convergence(scattered, monkeypatch):
    new_edge_counts = []
    original_neighbourhoods = neighbour_graph._neighbourhoods

    def neighbourhoods_spy(adjacency_df, width):
        new_edge_counts.append(
            sum(sum(row.is_new) for row in adjacency_df.select("is_new").collect())
        )
        return original_neighbourhoods(adjacency_df, width)

    monkeypatch.setattr(neighbour_graph, "_neighbourhoods", neighbourhoods_spy)
    vectors, df, _ = scattered
    build_neighbour_graph(df, NNDescentConfig(degree=8, settled=0.01))
    assert new_edge_counts[-1] <= 0.01 * 8 * len(vectors) < new_edge_counts[5]


def test_nn_descent_raises_if_not_converged(scattered):
    _, df, _ = scattered
    with pytest.raises(NotConverged, match="did not settle"):
        build_neighbour_graph(df, NNDescentConfig(degree=8, max_turns=1))


@pytest.mark.parametrize(
    "spread, degree", [(0.02, 3), (100.0, 1)], ids=["crowded", "lonely"]
)
def test_every_node_has_edges(spark, spread, degree):
    points = 1 + spread * np.random.default_rng(2).normal(size=(1024, 16))
    df = spark.createDataFrame(list(enumerate(points.tolist())), EMBEDDING_SCHEMA)
    graph = build_neighbour_graph(df, NNDescentConfig(degree=degree))
    assert graph.nodes.filter("size(links) > 0").count() == len(points)
    assert graph.entries.filter(f"size(links) > {2 * degree}").isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(1)
    assert find_nearest_neighbours(build_neighbour_graph(df), df).collect() == []


def test_find_nearest_embeddings_schema_and_recall(spark):
    vectors = read_column_by_id(get_data_dir("sf0.1"), "embeddings", "embedding")
    neighbours_df = jobs.find_nearest_embeddings(spark, get_data_dir("sf0.1"))
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(neighbours_df.collect(), vectors, [i for i in vectors if i % 50 == 0])
        > 0.95
    )
