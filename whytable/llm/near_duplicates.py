"""Near-duplicate detection using SetSketch LSH banding, a likelihood test and exact verification.

1. Exact duplicates are reduced to one representative document.
2. Representatives whose registers match across a whole band share an LSH *bucket*.
3. Each member is compared with its bucket's leader (the smallest id). This takes linear time and
   resolves a cluster of near-identical documents of any size.
4. If a bucket still spans several components, the members outside its largest component are
   compared with all the others, in *tiles* of bounded size. Buckets are therefore never truncated,
   and no edge within a bucket is lost. Large buckets, such as those caused by page templates, are
   first pruned of members that provably match no other member.

Each comparison estimates Jaccard similarity from the two sketches, then intersects the full shingle
sets unless the likelihood test rejects the pair. Tasks emit only edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from whytable.llm import set_sketch
from whytable.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    chunk_by_weight,
    concat_ranges,
    run_offsets,
)
from whytable.llm.components import EDGE_SCHEMA, find_connected_components
from whytable.llm.corpus import (
    select_document_texts,
    aggregate_by_key,
    with_text_metrics,
)
from whytable.llm.words import WordSpans
from whytable.operators.blocks import rebatch_by_key
from whytable.operators.relational import aggregate
from whytable.sources.workspace import Workspace, materialise

# Per-document overhead added to the shingle count when sizing tiles.
_ROW_WEIGHT = 100
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2.5e-7, and
    is even less likely to fail the likelihood test. More similar pairs are missed far less often.
    ``block_shingles`` (the weight of one side of a tile) and ``crowd`` (the bucket size above
    which pruning applies) affect performance only.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 4
    max_log_likelihood_ratio: float = 15.0
    block_shingles: int = 200_000
    crowd: int = 64


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    has one shingle. Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in its component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts that are null or have no words match nothing. The threshold is inclusive, and long texts
    are not truncated. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Empty input produces an empty result.
    """
    texts = select_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketch_fn = partial(_sketch_texts, similarity=similarity)
        sketched = with_text_metrics(
            texts, sketch_fn, "n_shingles long, registers binary"
        )
        digest_expr = "unhex(sha2(text, 256)) AS digest"
        sketches = workspace.store(
            sketched.selectExpr("doc_id", "n_shingles", "registers", digest_expr)
        )
        dedup_exprs = (
            "min(doc_id) AS doc_id",
            "first(n_shingles) AS n",
            "first(registers) AS registers",
        )
        distinct_docs = workspace.store(
            aggregate(sketches.where("n_shingles > 0"), ["digest"], *dedup_exprs)
        )
        roots = _cluster_distinct_documents(
            distinct_docs.drop("digest"), texts, similarity, workspace
        )
        digest_components = _with_component(distinct_docs, roots).select(
            "digest", "component"
        )
        grouped = sketches.join(digest_components, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        return materialise(grouped.selectExpr("*", "doc_id = component_id AS kept"))


def _cluster_distinct_documents(
    distinct_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return an edge from each non-root document to its component's root (the smallest id)."""
    band_bytes = similarity.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    bands = distinct_docs.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    bucketed = bands.selectExpr(bucket_expr, "band", "doc_id", "n")
    bucket_stats = aggregate_by_key(
        bucketed, "bucket", "min(doc_id) AS leader", "count(*) AS size"
    )
    members = workspace.store(bucketed.join(bucket_stats.where("size > 1"), "bucket"))
    candidates = distinct_docs.join(members.select("doc_id").distinct(), "doc_id")
    candidate_docs = workspace.store(texts.join(candidates, "doc_id"))

    find_edges = partial(_find_edges_in_tiles, similarity=similarity)
    roots = find_connected_components(
        _leader_tiles(members, candidate_docs).mapInArrow(find_edges, EDGE_SCHEMA),
        workspace,
    )
    labelled = workspace.store(_with_component(members, roots), replacing=members)
    bucket_flags = aggregate_by_key(
        labelled, "bucket", "min(component) < max(component) AS mixed"
    )
    unresolved = workspace.store(
        labelled.join(bucket_flags.where("mixed"), "bucket", "semi"), labelled
    )
    assignments = _remaining_tiles(
        _prune_large_buckets(unresolved, candidate_docs, similarity, workspace),
        similarity,
    )
    tiles = (
        assignments.join(candidate_docs, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return find_connected_components(
        roots.union(tiles.mapInArrow(find_edges, EDGE_SCHEMA)), workspace
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.selectExpr(*df.columns, "coalesce(root, doc_id) AS component")


def _leader_tiles(members: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Build a tile of two adjacent rows for each distinct (member, bucket leader) pair."""
    pairs = members.where("doc_id != leader").select("doc_id", "leader").distinct()
    doc_structs = candidate_docs.selectExpr("doc_id", "struct(*) AS row")
    joined = pairs.join(doc_structs, "doc_id").join(
        doc_structs.toDF("leader", "leading"), "leader"
    )
    unpivot_expr = "stack(2, true, row, false, leading) AS (is_left, row)"
    return joined.selectExpr(
        "xxhash64(doc_id, leader) AS tile", "0 AS band", unpivot_expr
    ).selectExpr(
        "tile",
        "is_left",
        "NOT is_left AS is_right",
        "band",
        "row.doc_id AS component",
        "row.*",
    )


def _prune_large_buckets(
    members: DataFrame,
    candidate_docs: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Drop members of large buckets that have too many unshared shingles to match another member.

    A match at threshold ``t`` needs an overlap of ``t / (1 + t)`` times the sum of the set sizes.
    The smaller document must therefore share enough shingles to match one of its own size, and the
    larger must share enough to match the smallest such document in the bucket. Both conditions are
    checked in linear time by counting shingles.
    """
    large_buckets = members.where(f"size > {similarity.crowd}")
    percent = similarity.percent
    if large_buckets.isEmpty():
        return members

    def compute_shingles(texts: pa.Array) -> dict[str, pa.Array]:
        shingles, counts = _shingle_hashes(texts, similarity.shingle_words)
        return {
            "shingles": list_array(shingles.view(np.int64), lengths_to_offsets(counts))
        }

    texts = candidate_docs.join(large_buckets, "doc_id", "semi")
    shingled = with_text_metrics(texts, compute_shingles, "shingles array<long>")
    doc_frequencies = aggregate(
        shingled.selectExpr("doc_id", "explode_outer(shingles) AS shingle"),
        ["shingle"],
        "min(doc_id) AS doc_id",
        "count(*) AS holders",
    )
    unshared_counts = aggregate(
        doc_frequencies.where("holders = 1"), ["doc_id"], "count(*) AS own"
    )
    max_size_expr = (
        f"(n - coalesce(own, 0)) * {100 + percent} div {percent} - n AS largest_partner"
    )
    with_bounds = workspace.store(
        large_buckets.join(unshared_counts, "doc_id", "left").selectExpr(
            *members.columns, max_size_expr
        )
    )
    min_sizes = aggregate_by_key(
        with_bounds.where("largest_partner >= n"), "bucket", "min(n) AS smallest"
    )
    eligible = with_bounds.join(min_sizes, "bucket").where(
        f"largest_partner >= smallest AND 100 * largest_partner >= {percent} * n"
    )
    small_buckets = members.where(f"size <= {similarity.crowd}")
    return workspace.store(small_buckets.union(eligible.select(members.columns)))


def _remaining_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign members to tiles pairing each block outside the largest component with every block."""
    component_weights = aggregate(
        members, ["bucket", "component"], f"sum(n + {_ROW_WEIGHT}) AS weight"
    )
    block_counts = aggregate_by_key(
        component_weights,
        "bucket",
        "max_by(component, struct(weight, component)) AS main",
        f"ceil(max(weight) / {similarity.block_shingles}) AS main_blocks",
        f"ceil((sum(weight) - max(weight)) / {similarity.block_shingles}) AS other_blocks",
    ).where("other_blocks > 0")
    in_main = "component = main"
    hash_expr = "xxhash64(doc_id)"
    block_expr = f"if({in_main}, other_blocks + pmod({hash_expr}, main_blocks), pmod({hash_expr}, other_blocks))"
    partners_expr = f"sequence(0, other_blocks + if({in_main}, 0, main_blocks) - 1)"
    return (
        members.join(block_counts, "bucket")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "block <= partner AS is_left",
            "block >= partner AS is_right",
            "band",
            "component",
            "doc_id",
        )
    )


def _shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], counts)
    ends = words.first[1:].repeat(counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        word_idx = starts + offset
        shingles = shingles * GOLDEN_RATIO_64 + words.hashes.take(
            word_idx, mode="clip"
        ) * (word_idx < ends)
    is_duplicate = pd.Series(shingles + ends.view(np.uint64)).duplicated().to_numpy()
    return shingles[~is_duplicate], counts - words.per_text(starts[is_duplicate])


def _sketch_texts(
    texts: pa.Array, similarity: SimilarityConfig
) -> dict[str, np.ndarray | pa.Array]:
    shingles, counts = _shingle_hashes(texts, similarity.shingle_words)
    n_registers = similarity.bands * similarity.band_registers
    registers = set_sketch.compute_sketches(shingles, counts, n_registers).ravel()
    packed = binary_array(registers, np.arange(len(texts) + 1) * n_registers)
    return {"n_shingles": counts, "registers": packed}


def _find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        weights = np.add.reduceat(batch["n"].to_numpy(), tile_offsets[:-1])
        for chunk in chunk_by_weight(weights, similarity.block_shingles):
            sub_batch = batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            yield _verify_pairs(
                sub_batch, _find_candidate_pairs(sub_batch, similarity), similarity
            )


def _find_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield each tile's (left, right) id pairs that span two components and pass the sketch test."""
    ids, sizes, band, component, is_left, is_right = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "n", "band", "component", "is_left", "is_right")
    )
    registers = (
        byte_view(batch["registers"])[0]
        .view(set_sketch.REGISTER_DTYPE)
        .reshape(len(batch), -1)
    )
    bands = registers.view(f"S{similarity.band_registers * registers.itemsize}")
    tile_idx = lengths_to_run_ids(np.diff(run_offsets(batch["tile"].to_numpy())))
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    starts = np.searchsorted(tile_idx[right_rows], tile_idx[left_rows])
    counts = (
        np.searchsorted(tile_idx[right_rows], tile_idx[left_rows], "right") - starts
    )
    threshold = similarity.percent / 100
    for chunk in chunk_by_weight(counts, _PAIR_BATCH_SIZE):
        a = left_rows[chunk].repeat(counts[chunk])
        b = right_rows[concat_ranges(starts[chunk], counts[chunk])]
        min_size = np.minimum(sizes[a], sizes[b])
        max_size = np.maximum(sizes[a], sizes[b])
        is_candidate = (component[a] != component[b]) & (
            100 * min_size >= similarity.percent * max_size
        )
        is_candidate &= ~is_right[a] | (a < b)
        a, b = a[is_candidate], b[is_candidate]
        # A pair that collides in several bands is compared only in the first one.
        is_candidate = np.argmax(bands[a] == bands[b], axis=1) >= band[a]
        a, b = a[is_candidate], b[is_candidate]
        likelihood = set_sketch.JointLikelihood(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        max_log_likelihood = likelihood.log_at(
            np.minimum(likelihood.estimate(), threshold)
        )
        is_candidate = (
            max_log_likelihood - likelihood.log_at(threshold)
            <= similarity.max_log_likelihood_ratio
        )
        yield from zip(ids[a[is_candidate]].tolist(), ids[b[is_candidate]].tolist())


def _verify_pairs(
    batch: pa.RecordBatch,
    pairs: Iterable[tuple[int, int]],
    similarity: SimilarityConfig,
) -> pa.RecordBatch:
    """Return component edges for the pairs whose exact Jaccard similarity meets the threshold."""
    ids = batch["doc_id"].to_numpy().tolist()
    row_by_id = dict(zip(ids, range(len(ids))))
    component_by_id = dict(zip(ids, batch["component"].to_numpy().tolist()))
    parents: dict[int, int] = {}

    @cache
    def get_shingles(doc_id: int) -> set[bytes]:
        words = batch["text"][row_by_id[doc_id]].as_py().encode().lower().split()
        shifted = (words[i:] for i in range(min(similarity.shingle_words, len(words))))
        return set(map(b" ".join, zip(*shifted)))

    def find_root(doc_id: int) -> int:
        while component_by_id[doc_id] in parents:
            component_by_id[doc_id] = parents[component_by_id[doc_id]]
        return component_by_id[doc_id]

    for a, b in pairs:
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            overlap = len(get_shingles(a) & get_shingles(b))
            if 100 * overlap >= similarity.percent * (
                len(get_shingles(a)) + len(get_shingles(b)) - overlap
            ):
                parents[high] = low
    edges = np.array([*parents.items()], np.int64).reshape(-1, 2)
    return pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})
