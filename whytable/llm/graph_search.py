"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes visited so far. Each iteration expands the nodes that
just entered the beam, and the search ends when no beam changes. The graph stays distributed:
query vectors are shuffled to the shards that hold their candidates.

The required beam width depends on the vectors and grows with their number. A sample of queries, the
*probes*, is therefore also searched by brute force, and all beams are widened until the probes
reach the target recall.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from whytable.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    chunk_by_weight,
    concat_ranges,
    run_offsets,
)
from whytable.llm.neighbour_graph import (
    NO_FLOOR,
    NeighbourGraph,
    dot_product,
    in_few_files,
    unpack_unit_vectors,
    filter_valid_vectors,
)
from whytable.operators.relational import aggregate, global_top_k, top_k
from whytable.sources.workspace import Workspace, materialise

_BEAM = "query_id long, node long, similarity float, is_open boolean"
_SHARD_BYTES = 1 << 20
_CANDIDATES_AT_ONCE = 1 << 14
_PAIRS_AT_ONCE = 1 << 20
_PROBES = 512
_STANDARD_ERRORS = 3

# The search uses single precision, so cosine similarities within this tolerance count as ties.
_TIE = 1e-6

_ShardHandler = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 256,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id, and the row with the query's own
    id is excluded.

    Beams start at ``beam_width`` and double until the probes' recall exceeds ``min_recall`` by three
    standard errors. If doubling does not improve recall, the missing neighbours are considered
    unreachable: the search warns and falls back to brute force for all queries.

    Queries are cleaned in the same way as indexed vectors. Invalid queries and those with the wrong
    dimension produce no rows. If there are fewer than ``k`` candidates, all of them are returned.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("min_recall must be between 0 and 1")
    rerank_size = 4 * (k + 1)
    width = max(beam_width, rerank_size)
    valid_queries = filter_valid_vectors(queries).filter(
        f"size(embedding) = {graph.cells.dimension}"
    )
    n_shards = graph.nodes.count() * graph.cells.dimension * 4 // _SHARD_BYTES + 1
    with Workspace(queries.sparkSession) as workspace:
        valid_queries = workspace.store(
            graph.cells.place(valid_queries.withColumnRenamed("vec_id", "query_id"))
        )
        n_queries = valid_queries.count()
        rerank = partial(_rank_results, asked=valid_queries, graph=graph, k=k)
        brute_force = partial(
            _brute_force_search, graph=graph, n_shards=n_shards, width=rerank_size
        )
        probes = global_top_k(
            valid_queries, ["xxhash64(query_id)", "query_id"], _PROBES
        )
        exact_results = workspace.store(rerank(brute_force(probes)))
        ground_truth = _scores(exact_results)

        def search(
            frontier: DataFrame, beam: DataFrame | None, width: int
        ) -> DataFrame:
            """Expand the frontier repeatedly until no new node enters any beam."""
            while True:
                visited = _expand_frontier(
                    frontier, valid_queries, graph, n_shards, width
                )
                if beam is not None:
                    visited = visited.union(
                        beam.selectExpr("query_id", "node", "similarity", "false")
                    )
                beam = workspace.store(
                    in_few_files(_prune_beams(visited, width), n_queries * width), beam
                )
                if beam.filter("is_open").isEmpty():
                    return beam
                frontier = _with_links(beam.filter("is_open"), graph)

        no_floor_expr = f"{NO_FLOOR}F AS floor"
        query_cells = valid_queries.selectExpr(
            "query_id", "explode(cells) AS cell", no_floor_expr
        )
        frontier, beam, prev_recall = (
            query_cells.join(graph.entries, "cell"),
            None,
            -1.0,
        )
        while True:
            beam = search(frontier, beam, width)
            results = materialise(rerank(beam.filter(f"position <= {rerank_size}")))
            recalls = _compute_recalls(
                _scores(results.join(exact_results, "query_id", "semi")), ground_truth
            )
            if not ground_truth or _recall_lower_bound(recalls) >= min_recall:
                return results
            if recalls.mean() <= prev_recall:
                warnings.warn(
                    f"recall stays at {prev_recall:.3f}; comparing queries with all vectors"
                )
                return materialise(rerank(brute_force(valid_queries)))
            prev_recall, width = recalls.mean(), 2 * width
            frontier = _with_links(
                beam.selectExpr("query_id", "node", no_floor_expr), graph
            )


def _scores(results: DataFrame) -> dict[int, list[float]]:
    """Collect each query's result scores to the driver. Intended for small sets of queries."""
    scores = {}
    for query_id, score in results.select("query_id", "score").collect():
        scores.setdefault(query_id, []).append(score)
    return scores


def _compute_recalls(
    found: dict[int, list[float]], ground_truth: dict[int, list[float]]
) -> np.ndarray:
    """Compute the recall of each probe. A result tied with a true neighbour counts as a hit."""
    return np.array(
        [
            sum(score >= min(true_scores) - _TIE for score in found.get(probe_id, ()))
            / len(true_scores)
            for probe_id, true_scores in ground_truth.items()
        ]
    )


def _recall_lower_bound(recalls: np.ndarray) -> float:
    """Return a lower confidence bound on overall recall, allowing for probe sampling error."""
    return recalls.mean() - _STANDARD_ERRORS * recalls.std() / np.sqrt(len(recalls))


def _with_links(nodes: DataFrame, graph: NeighbourGraph) -> DataFrame:
    return nodes.join(graph.nodes.select("node", "links"), "node")


def _shard_expr(n_shards: int) -> str:
    return f"pmod(xxhash64(node), {n_shards}) AS shard"


def _expand_frontier(
    frontier: DataFrame,
    asked: DataFrame,
    graph: NeighbourGraph,
    n_shards: int,
    width: int,
) -> DataFrame:
    """Score the neighbours in the frontier's ``links`` and keep those above its ``floor``."""
    by_query = frontier.select("query_id", "floor", "links").repartition("query_id")
    candidates = by_query.selectExpr("query_id", "floor", "explode(links) AS node")
    candidates = candidates.selectExpr("*", _shard_expr(n_shards))
    requests = aggregate(
        candidates, ["query_id", "shard", "floor"], "collect_set(node) AS candidates"
    )
    shard_requests = requests.join(asked.select("query_id", "unit"), "query_id")

    def score_requests(
        requests: pa.RecordBatch, shard: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(
            flatten_lists(requests["candidates"])[1], _CANDIDATES_AT_ONCE
        ):
            yield _score(requests[chunk], shard, width)

    return _map_shards(shard_requests, graph, n_shards, score_requests)


def _brute_force_search(
    asked: DataFrame, graph: NeighbourGraph, n_shards: int, width: int
) -> DataFrame:
    """Return each query's top ``width`` nodes by scanning every shard, without graph traversal."""
    all_shards_expr = f"explode(sequence(0L, {n_shards - 1}L)) AS shard"

    def score_requests(
        requests: pa.RecordBatch, shard: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        nodes = shard["node"].to_numpy()
        unit_vectors = unpack_unit_vectors(shard["unit"])
        for chunk in chunk_by_weight(
            np.full(len(requests), len(shard)), _PAIRS_AT_ONCE
        ):
            similarities = unpack_unit_vectors(requests[chunk]["unit"]) @ unit_vectors.T
            top_idx = np.argsort(-similarities, axis=1, kind="stable")[:, :width]
            yield pa.record_batch(
                {
                    "query_id": requests[chunk]["query_id"]
                    .to_numpy()
                    .repeat(top_idx.shape[1]),
                    "node": nodes[top_idx].ravel(),
                    "similarity": np.take_along_axis(
                        similarities, top_idx, axis=1
                    ).ravel(),
                    "is_open": np.zeros(top_idx.size, bool),
                }
            )

    scored = _map_shards(
        asked.selectExpr("query_id", "unit", all_shards_expr),
        graph,
        n_shards,
        score_requests,
    )
    return top_k(scored, ["-similarity", "node"], width, by=["query_id"])


def _map_shards(
    shard_requests: DataFrame,
    graph: NeighbourGraph,
    n_shards: int,
    handler: _ShardHandler,
) -> DataFrame:
    """Group requests and graph nodes by ``shard`` and apply ``handler`` to each group."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the shard's nodes, which sort first, then stream its requests to the handler."""
        shard_nodes = None
        for batch in batches:
            if n_nodes := batch["query_id"].null_count:
                shard_nodes = (
                    pa.concat_batches([shard_nodes, batch[:n_nodes]])
                    if shard_nodes
                    else batch[:n_nodes]
                )
            if shard_nodes:
                yield from handler(batch[n_nodes:], shard_nodes)

    return (
        graph.nodes.selectExpr(_shard_expr(n_shards), "node", "unit")
        .unionByName(shard_requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "query_id", "node")
        .groupBy("shard")
        .applyInArrow(process_shard, _BEAM)
    )


def _score(
    requests: pa.RecordBatch, shard: pa.RecordBatch, width: int
) -> pa.RecordBatch:
    nodes, counts = flatten_lists(requests["candidates"])
    request_idx = lengths_to_run_ids(counts)
    unit_vectors = unpack_unit_vectors(shard["unit"])[
        np.searchsorted(shard["node"].to_numpy(), nodes)
    ]
    similarities = np.einsum(
        "ij,ij->i", unit_vectors, unpack_unit_vectors(requests["unit"])[request_idx]
    )
    match_idx = np.flatnonzero(similarities > requests["floor"].to_numpy()[request_idx])
    match_idx = match_idx[
        np.lexsort(
            (nodes[match_idx], 4.0 * request_idx[match_idx] - similarities[match_idx])
        )
    ]
    match_counts = np.bincount(request_idx[match_idx], minlength=len(counts))
    match_idx = match_idx[
        concat_ranges(
            lengths_to_offsets(match_counts)[:-1], np.minimum(match_counts, width)
        )
    ]
    return pa.record_batch(
        {
            "query_id": requests["query_id"].to_numpy()[request_idx[match_idx]],
            "node": nodes[match_idx],
            "similarity": similarities[match_idx],
            "is_open": np.ones(len(match_idx), bool),
        }
    )


def _prune_beams(seen: DataFrame, width: int) -> DataFrame:
    """Keep each query's top ``width`` nodes and add ``floor``, the similarity new nodes must exceed.

    This threshold never decreases, so a node evicted from a beam cannot re-enter it.
    """
    dedup_exprs = ("max(similarity) AS similarity", "min(is_open) AS is_open")
    deduplicated = aggregate(
        seen.repartition("query_id"), ["query_id", "node"], *dedup_exprs
    )
    top_nodes = top_k(deduplicated, ["-similarity", "node"], width, by=["query_id"])
    floor_expr = f"max(if(position = {width}, similarity, {NO_FLOOR}F)) OVER (PARTITION BY query_id)"
    return top_nodes.selectExpr("*", f"{floor_expr} AS floor")


def _rank_results(
    found: DataFrame, asked: DataFrame, graph: NeighbourGraph, k: int
) -> DataFrame:
    """Map candidate nodes to their indexed rows and return the top ``k`` for each query.

    Among duplicate vectors, only the ``k + 1`` smallest ids can appear in the results.
    """
    eligible_rows = top_k(graph.rows, ["vec_id"], k + 1, by=["node"]).drop("position")
    pairs = (
        found.select("query_id", "node")
        .join(eligible_rows, "node")
        .filter("vec_id != query_id")
        .join(asked.selectExpr("query_id", "embedding AS query"), "query_id")
    )
    norms_expr = " * ".join(
        f"sqrt({dot_product(name, name)})" for name in ("query", "embedding")
    )
    cosine_expr = f"{dot_product('query', 'embedding')} / ({norms_expr}) AS score"
    scored = pairs.selectExpr("query_id", "vec_id", cosine_expr)
    ranked = top_k(scored, ["-score", "vec_id"], k, ["query_id"])
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
