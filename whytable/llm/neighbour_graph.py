"""Build a k-NN graph with NN-descent (Dong, Charikar and Li, 2011) using iterative Spark joins.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each iteration joins
every node's adjacent nodes (its *neighbourhood*) to their vectors, compares them pairwise, and keeps
the best candidates for each node. Neighbourhood size is capped, so the cost of an iteration is
linear in the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, arrow_udf, broadcast, expr, isnull

from whytable.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
)
from whytable.llm.corpus import aggregate_by_key, deduplicate_by_id
from whytable.operators.blocks import rebatch_by_key
from whytable.operators.fitting import NotConverged
from whytable.operators.relational import aggregate, global_top_k, top_k
from whytable.sources.workspace import Workspace, materialise

_LISTS = "node long, near array<long>, similarity array<float>, is_new array<boolean>, unit binary"
_PROJECTIONS = 2
_TURNS_PER_DOUBLING = 4
_VALUES_PER_FILE = 1 << 22

# Sentinel below any cosine similarity, used as the threshold until a node's or query's list is full.
NO_FLOOR = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for NN-descent graph construction.

    Each node keeps ``degree`` neighbours and takes the top ``offers`` candidates per neighbourhood.
    The graph converges when the fraction of new edges is at most ``settled``. ``NotConverged`` is
    raised after ``max_turns`` iterations, by default four per doubling of the node count.
    """

    degree: int = 24
    offers: int = 6
    max_turns: int | None = None
    settled: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions vectors into small cells that provide initial neighbours and query entry points.

    Each vector is assigned to one cell per set of random hyperplanes, plus one chosen by hashing
    its components, which connects the separate regions of the graph.
    """

    dimension: int
    count: int
    seed: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``unit`` (the L2-normalised ``embedding`` as packed floats) and ``cells``."""
        n_bits = self.count.bit_length() - 1

        @arrow_udf("unit binary, cells array<long>")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            vectors = flatten_lists(embeddings)[0].reshape(-1, self.dimension)
            unit_vectors = (
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            ).astype(np.float32)
            rng = np.random.default_rng(self.seed)
            hyperplanes = rng.normal(size=(_PROJECTIONS, self.dimension, n_bits))
            signatures = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(n_bits))
            cells = signatures.T * _PROJECTIONS + range(_PROJECTIONS)
            offsets = np.arange(len(unit_vectors) + 1)
            packed = binary_array(unit_vectors.ravel(), offsets * self.dimension)
            cell_lists = list_array(cells.ravel(), offsets * _PROJECTIONS)
            return pa.StructArray.from_arrays([packed, cell_lists], ["unit", "cells"])

        assignment = assign_cells("embedding")
        hash_cell = expr(f"-1 - pmod(xxhash64(embedding), {self.count})")
        cells = array_append(assignment["cells"], hash_cell)
        return df.withColumns({"unit": assignment["unit"], "cells": cells})


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of all valid vectors. Identical vectors share a node, keyed by their smallest id."""

    cells: CellPartitioner
    rows: DataFrame
    """``vec_id``, ``embedding`` and ``node``."""
    nodes: DataFrame
    """``node``, ``unit`` and ``links`` (its nearest forward and reverse neighbours)."""
    entries: DataFrame
    """``cell`` and ``links`` (a sample of its nodes, used as search entry points)."""


def build_neighbour_graph(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index the ``embedding`` of every ``vec_id`` for cosine similarity search.

    Vectors that are null, zero, or have a null or non-finite component are excluded, as are those
    whose dimension is not the most common one (the smallest on a tie). Rows with a null id are
    dropped, duplicate ids keep the maximum vector, and other columns are ignored. Empty input
    produces an empty graph.
    """
    valid_df = filter_valid_vectors(embeddings)
    dimension_counts = aggregate(
        valid_df.selectExpr("size(embedding) AS size"), ["size"], "count(*) AS n"
    )
    dimension, _ = global_top_k(dimension_counts, ["-n", "size"], 1).first() or (0, 0)
    valid_df = valid_df.where(f"size(embedding) = {dimension}")
    node_ids = aggregate_by_key(valid_df, "embedding", "min(vec_id) AS node")
    vectors = materialise(valid_df.join(node_ids, "embedding"))
    distinct_vectors = vectors.where("vec_id = node")
    n_nodes = distinct_vectors.count()
    width = 2 * config.degree
    partitioner = CellPartitioner(
        dimension, max(n_nodes // config.degree, 1), config.seed
    )
    max_iterations = config.max_turns
    if max_iterations is None:
        max_iterations = _TURNS_PER_DOUBLING * max(n_nodes.bit_length(), 1)

    with Workspace(embeddings.sparkSession) as workspace:
        compact = partial(in_few_files, values=n_nodes * (dimension + width))
        nodes = workspace.store(
            partitioner.place(distinct_vectors).select("node", "unit", "cells")
        )
        cell_members = nodes.selectExpr(
            "explode(cells) AS hub", "node", "true AS is_new"
        )
        seeds = _split_large_cells(cell_members, width)
        empty_list_exprs = (
            f"array() AS {name}" for name in ("near", "similarity", "is_new")
        )
        lists = nodes.selectExpr("node", *empty_list_exprs, "unit")
        lists = workspace.store(
            compact(_refine_neighbour_lists(lists, seeds, config.degree, config.degree))
        )
        isolated_nodes = lists.where("size(near) = 0")
        if not isolated_nodes.isEmpty():
            seeds = _seed_isolated_nodes(isolated_nodes, nodes, config.degree)
            reseeded = _refine_neighbour_lists(
                lists, seeds, config.degree, config.degree
            )
            reseeded = reseeded.withColumn(
                "is_new", expr("array_repeat(true, size(near))")
            )
            lists = workspace.store(compact(reseeded), replacing=lists)
        for _ in range(max_iterations):
            refined = _refine_neighbour_lists(
                lists, _neighbourhoods(lists, width), config.degree, config.offers
            )
            lists = workspace.store(compact(refined), replacing=lists)
            (n_new_edges,) = lists.selectExpr(
                "sum(size(array_remove(is_new, false)))"
            ).first()
            if (n_new_edges or 0) <= config.settled * config.degree * n_nodes:
                break
        else:
            raise NotConverged(
                f"the neighbour graph did not settle in {max_iterations} turns"
            )
        adjacency = _members(_neighbourhoods(lists, width), "node")
        graph_nodes = nodes.select("node", "unit").join(adjacency, "node", "left")
        entry_points = _members(
            top_k(cell_members, ["xxhash64(hub, node)"], width, by=["hub"]), "cell"
        )
        return NeighbourGraph(
            partitioner,
            vectors,
            materialise(compact(graph_nodes)),
            materialise(compact(entry_points)),
        )


def in_few_files(frame: DataFrame, values: int) -> DataFrame:
    """Evenly repartition a repeatedly scanned DataFrame based on how many values it holds."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(parallelism, values // _VALUES_PER_FILE))


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Cast ``embedding`` to doubles, deduplicate by ``vec_id`` and keep finite, non-zero vectors."""
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    has_valid_norm = (
        f"abs(log({dot_product('embedding', 'embedding')})) < double('infinity')"
    )
    return deduplicate_by_id(typed_df, "vec_id", "embedding").where(has_valid_norm)


def dot_product(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, term) -> total + term)"


def unpack_unit_vectors(packed: pa.Array) -> np.ndarray:
    return byte_view(packed)[0].view(np.float32).reshape(len(packed), -1)


def _members(neighbourhoods: DataFrame, name: str) -> DataFrame:
    return aggregate(neighbourhoods, ["hub"], "collect_list(node)").toDF(name, "links")


def _split_large_cells(cell_members: DataFrame, width: int) -> DataFrame:
    """Salt cells with more than ``width`` nodes into groups of about ``width / 2``."""
    large_cells = aggregate_by_key(cell_members, "hub", "count(*) AS n").where(
        f"n > {width}"
    )
    salt_expr = f"pmod(xxhash64(hub, node), coalesce(ceil(2 * n / {width}), 1))"
    with_sizes = cell_members.join(large_cells, "hub", "left")
    return with_sizes.selectExpr(f"xxhash64(hub, {salt_expr}) AS hub", "node", "is_new")


def _seed_isolated_nodes(
    isolated_nodes: DataFrame, nodes: DataFrame, degree: int
) -> DataFrame:
    """Build an initial neighbourhood for each node that shares no cell with another node."""
    sampled_nodes = global_top_k(nodes.select("node"), ["xxhash64(node)"], degree + 1)
    broadcast_sample = broadcast(
        sampled_nodes.selectExpr("collect_list(node) AS others")
    )
    members_expr = "explode(array_union(others, array(node))) AS node"
    return isolated_nodes.crossJoin(broadcast_sample).selectExpr(
        "node AS hub", members_expr, "true AS is_new"
    )


def _neighbourhoods(lists: DataFrame, width: int) -> DataFrame:
    """Return each ``hub``'s nearest forward and reverse neighbours, capped before the shuffle."""
    edges = lists.selectExpr("node", "inline(arrays_zip(near, similarity, is_new))")
    bidirectional_expr = "stack(2, node, near, near, node) AS (hub, node)"
    rank_expr = (
        "dense_rank() OVER (PARTITION BY hub ORDER BY similarity DESC, node) AS place"
    )
    ranked = edges.selectExpr(bidirectional_expr, "similarity", "is_new").selectExpr(
        "*", rank_expr
    )
    return aggregate(
        ranked.where(f"place <= {width}"), ["hub", "node"], "min(is_new) AS is_new"
    )


def _refine_neighbour_lists(
    lists: DataFrame, neighbourhoods: DataFrame, degree: int, offers: int
) -> DataFrame:
    """Run a local join in each neighbourhood and merge the candidates into the neighbour lists."""
    threshold_expr = (
        f"float(coalesce(get(similarity, {degree - 1}), {NO_FLOOR}F)) AS floor"
    )
    members = neighbourhoods.join(
        lists.selectExpr("node", "unit", threshold_expr), "node"
    )
    by_hub = members.repartition("hub").sortWithinPartitions("hub", "node")
    candidates = by_hub.mapInArrow(
        partial(_local_join, degree=degree, offers=offers), _LISTS
    )
    existing = lists.withColumn("is_new", expr("array_repeat(false, size(near))"))
    combined = candidates.unionByName(existing).repartition("node")
    sorted_df = combined.sortWithinPartitions("node", isnull("unit"))
    return sorted_df.mapInArrow(partial(_merge, degree=degree), _LISTS)


def _local_join(
    batches: Iterable[pa.RecordBatch], degree: int, offers: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's top candidates per neighbourhood that are closer than its worst neighbour.

    Pairs whose edges are both old are skipped because they have already been compared.
    """
    for batch in rebatch_by_key(batches, "hub"):
        hub_offsets = run_offsets(batch["hub"].to_numpy())
        padded_idx = hub_offsets[:-1, None] + np.arange(np.diff(hub_offsets).max())
        is_valid = padded_idx < hub_offsets[1:, None]
        padded_idx[~is_valid] = 0
        unit_vectors = unpack_unit_vectors(batch["unit"])[padded_idx]
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        hub_idx = lengths_to_run_ids(np.diff(hub_offsets))
        cosines = (unit_vectors @ unit_vectors.transpose(0, 2, 1))[is_valid]
        candidate_idx = padded_idx[hub_idx]
        is_candidate = is_valid[hub_idx] & (
            is_new[:, None] | is_new[padded_idx][hub_idx]
        )
        is_candidate &= candidate_idx != np.arange(len(batch))[:, None]
        is_candidate &= cosines > batch["floor"].to_numpy()[:, None]
        cosines = np.where(is_candidate, cosines, np.float32(NO_FLOOR))
        is_candidate &= cosines >= np.sort(cosines, axis=1)[:, -offers:][:, :1]
        nodes = batch["node"].to_numpy()
        neighbours = nodes[candidate_idx[is_candidate]]
        counts = is_candidate.sum(axis=1)
        candidates = (neighbours, cosines[is_candidate], np.ones(len(neighbours), bool))
        merged = _merge_neighbour_lists(
            nodes[counts > 0], counts[counts > 0], *candidates, degree
        )
        yield merged.append_column("unit", pa.nulls(len(merged), pa.binary()))


def _merge(batches: Iterable[pa.RecordBatch], degree: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        neighbours, counts = flatten_lists(batch["near"])
        cosines = flatten_lists(batch["similarity"])[0]
        is_new = flatten_lists(batch["is_new"])[0]
        merged = _merge_neighbour_lists(
            batch["node"].to_numpy(), counts, neighbours, cosines, is_new, degree
        )
        yield merged.append_column("unit", batch["unit"].drop_null())


def _merge_neighbour_lists(
    nodes: np.ndarray,
    counts: np.ndarray,
    near: np.ndarray,
    cosines: np.ndarray,
    is_new: np.ndarray,
    degree: int,
) -> pa.RecordBatch:
    """Merge lists into one per node, nearest first, keeping the first of any duplicate edges."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    node_idx = inverse.repeat(counts)
    edge_idx = np.flatnonzero(
        ~pd.Series(mix64(near.view(np.uint64)).view(np.int64) + node_idx).duplicated()
    )
    edge_idx = edge_idx[
        np.argsort(4.0 * node_idx[edge_idx] - cosines[edge_idx], kind="stable")
    ]
    edge_counts = np.bincount(node_idx[edge_idx], minlength=len(nodes))
    sizes = np.minimum(edge_counts, degree)
    edge_idx, offsets = edge_idx[
        concat_ranges(lengths_to_offsets(edge_counts)[:-1], sizes)
    ], lengths_to_offsets(sizes)
    columns = {"near": near, "similarity": cosines, "is_new": is_new}
    return pa.record_batch(
        {
            "node": nodes,
            **{
                name: list_array(items[edge_idx], offsets)
                for name, items in columns.items()
            },
        }
    )
