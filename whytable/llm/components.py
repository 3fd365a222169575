"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from whytable.llm.corpus import aggregate_by_key
from whytable.operators.relational import aggregate
from whytable.sources.workspace import Workspace

EDGE_SCHEMA = "high long, low long"


def find_connected_components(
    edges: DataFrame, workspace: Workspace, per_task: int = 1_000_000
) -> DataFrame:
    """Reduce edges with ``high`` > ``low`` to one edge from each node to its component's minimum.

    Tasks first run local path compression on chunks of ``per_task`` edges. The star steps then
    converge in a logarithmic number of iterations and never collect a node's full adjacency list.
    """
    edges = workspace.store(edges)
    partitioned = edges.repartition(edges.count() // per_task + 1, "high", "low")
    edges = workspace.store(
        partitioned.mapInArrow(partial(_compress_paths, limit=per_task), EDGE_SCHEMA),
        edges,
    )
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)), edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    node_stats = aggregate(
        endpoints, ["node"], "max(is_leaf) AS is_leaf", "count(*) AS degree"
    )
    return node_stats.filter("is_leaf = 1 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(edges, "high", "min(low)").toDF("low", "smallest")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(aggregate_by_key(edges, "high", "min(low) AS smallest"), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _compress_paths(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["high"].to_numpy(), batch["low"].to_numpy()]]
        )
        while buffer.shape[1] >= limit:
            yield _to_star_edges(buffer[:, :limit])
            buffer = buffer[:, limit:]
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})
