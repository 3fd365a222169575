"""Exact substring deduplication using suffix arrays over a corpus partitioned by content.

A *window* is a string of ``length`` bytes, and its *anchor* (minimizer) is its shorter substring
with the lowest hash. Equal windows have equal anchors, so each anchor's suffix array can be built
independently. Adjacent windows usually share an anchor and are shuffled as one *segment*.

1. Count anchors without shuffling their text. A unique anchor cannot be part of a duplicate.
2. Deduplicate identical segments before the shuffle, reducing any number of copies to one.
3. Suffix-sort each anchor's segments so that equal windows are adjacent, and keep the first.
4. Split skewed anchors, which have too many distinct segments, by running those segments through
   the same steps once more with the whole window as the anchor.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whytable.llm.arrays import (
    byte_view,
    sliding_uint64,
    mix64,
    lengths_to_run_ids,
    chunk_by_weight,
    run_offsets,
)
from whytable.llm.corpus import (
    aggregate_by_key,
    limit_arrow_batch_bytes,
    deduplicate_by_id,
)
from whytable.llm.spans import gaps, let, merged
from whytable.llm.suffix_array import build_suffix_arrays
from whytable.operators.blocks import rebatch_by_key
from whytable.operators.relational import aggregate
from whytable.sources.workspace import Workspace, materialise

_TEXT_BYTES_EXPR = "binary(coalesce(string(text), ''))"
_SEGMENT_SCHEMA = (
    "anchor long, doc_id long, origin int, start int, end int, occurrences int"
)
_SPAN_SCHEMA = "doc_id long, start int, end int"

# Longer texts are split into overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << 16
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 19
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame, length: int = 100, anchor_length: int = 32, crowd: int = 32
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never
    cross documents, and are matched against the original input. ``anchor_length`` and ``crowd``,
    the segment count above which a skewed anchor is split, only affect performance. Adds these
    columns, overwriting any with the same names:

    - ``n_bytes``, ``n_removed``: the text's size in UTF-8 bytes, and the number of bytes removed.
    - ``removed``: the merged removed spans, as byte offsets ``start`` and ``end``.
    - ``kept_bytes``, ``kept_text``: the remaining bytes, and their text without partial characters.

    A null text is treated as empty, and one shorter than ``length`` is unchanged. Long texts are
    not truncated. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
    the maximum text. Other columns pass through. Empty input returns no rows.
    """
    if min(length, anchor_length) < 1:
        raise ValueError("length and anchor_length must be positive")
    limit_arrow_batch_bytes(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    removed_spans = _find_removed_spans(docs, length, min(anchor_length, length), crowd)
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
    docs_with_spans = docs.drop("removed").join(
        removed_spans.hint("shuffle_hash"), "doc_id", "left"
    )
    output_exprs = {
        "n_bytes": f"bigint(length({_TEXT_BYTES_EXPR}))",
        "n_removed": "aggregate(removed, 0L, (n, run) -> n + run.end - run.start)",
        "kept_bytes": f"binary({_remaining_bytes_expr('gap.start', 'gap.end')})",
        "kept_text": _remaining_bytes_expr(
            _char_boundary_expr("gap.start", +1), _char_boundary_expr("gap.end", -1)
        ),
    }
    return docs_with_spans.withColumn(
        "removed", F.expr("coalesce(removed, array())")
    ).withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})


def _find_removed_spans(
    docs: DataFrame, length: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return the merged ``removed`` spans for each document that has bytes to remove."""
    chunk_offsets_expr = f"sequence(0, length(bytes) - {length}, {_WINDOWS_PER_CHUNK})"
    chunk_expr = f"substring(bytes, origin + 1, {_WINDOWS_PER_CHUNK + length - 1})"
    chunks = (
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{_TEXT_BYTES_EXPR} AS bytes")
        .filter(f"length(bytes) >= {length}")
        .selectExpr("doc_id", "bytes", f"explode({chunk_offsets_expr}) AS origin")
        .selectExpr("doc_id", "origin", f"{chunk_expr} AS bytes")
    )
    with Workspace(docs.sparkSession) as workspace:
        duplicate_spans, candidates = _deduplicate_segments(
            chunks, length, anchor_length, workspace
        )
        span_dfs = [duplicate_spans]
        skewed_segments = candidates.filter(f"rivals > {crowd}").selectExpr(
            "doc_id", "start AS origin", "bytes"
        )
        if not skewed_segments.isEmpty():
            duplicate_spans, split_candidates = _deduplicate_segments(
                skewed_segments, length, length, workspace
            )
            span_dfs.append(duplicate_spans)
            candidates = candidates.filter(f"rivals <= {crowd}").unionByName(
                split_candidates
            )
        by_anchor = candidates.repartition("anchor")
        sorted_candidates = by_anchor.sortWithinPartitions(
            "rivals", "anchor", "doc_id", "start"
        )
        span_dfs.append(
            sorted_candidates.mapInArrow(
                partial(_find_duplicate_spans, length=length), _SPAN_SCHEMA
            )
        )
        merged_spans_expr = let(
            merged("spans"), spans="collect_list(struct(start, end))"
        )
        return materialise(
            aggregate(
                reduce(DataFrame.union, span_dfs),
                ["doc_id"],
                f"{merged_spans_expr} AS removed",
            )
        )


def _deduplicate_segments(
    chunks: DataFrame, length: int, anchor_length: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments whose anchor recurs."""
    segment_fn = partial(_segment_batches, length=length, anchor_length=anchor_length)
    segments = chunks.mapInArrow(segment_fn, _SEGMENT_SCHEMA)
    candidates = workspace.store(
        segments.join(_find_shared_anchors(segments), "anchor", "semi")
    )

    segment_list_expr = (
        "collect_list(struct(anchor, start, end, occurrences)) AS wanted"
    )
    segments_with_bytes = (
        chunks.join(
            aggregate(candidates, ["doc_id", "origin"], segment_list_expr),
            ["doc_id", "origin"],
        )
        .selectExpr("doc_id", "origin", "bytes", "inline(wanted)")
        .withColumn(
            "bytes", F.expr("substring(bytes, start - origin + 1, end - start)")
        )
    )
    # Overlapping segments compress well, and materialising them releases the text shuffle data
    # before the segments are shuffled.
    segments_with_bytes = workspace.store(segments_with_bytes, replacing=candidates)
    earliest_expr = "min(struct(doc_id, start, occurrences)) AS earliest"
    distinct_segments = workspace.store(
        aggregate(segments_with_bytes, ["anchor", "bytes"], earliest_expr).select(
            "anchor", "bytes", "earliest.*"
        )
    )
    duplicate_spans = segments_with_bytes.join(
        distinct_segments, ["doc_id", "start"], "anti"
    ).select("doc_id", "start", "end")
    return duplicate_spans, workspace.store(
        distinct_segments.join(_find_shared_anchors(distinct_segments), "anchor")
    )


def _find_shared_anchors(segments: DataFrame) -> DataFrame:
    return aggregate_by_key(segments, "anchor", "sum(occurrences) AS rivals").filter(
        "rivals > 1"
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_slices = chunk_by_weight(
            np.diff(byte_view(batch["bytes"])[1]), _HASH_BATCH_BYTES
        )
        yield from (
            _extract_segments(batch[row_slice], length, anchor_length)
            for row_slice in row_slices
        )


def _extract_segments(
    chunks: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    data, offsets = byte_view(chunks["bytes"])
    initial_width = min(anchor_length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - initial_width + 1]
        << np.uint64(64 - 8 * initial_width)
    )
    for step in _doubling_shifts(initial_width, anchor_length):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_shifts(1, length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_stops = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate([run_offsets(minimizers), offsets[:-1], window_stops])
    )
    chunk_ids = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    is_valid_run = (boundaries[:-1] < boundaries[1:]) & (
        boundaries[:-1] < window_stops[chunk_ids]
    )
    run_starts = boundaries[:-1][is_valid_run]
    run_ends = boundaries[1:][is_valid_run]
    chunk_ids = chunk_ids[is_valid_run]
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
    # In periodic text the same anchor recurs every few bytes, so merge those runs up to a limit.
    merged_offsets = run_offsets(
        chunk_ids, anchors, (run_starts - offsets[chunk_ids]) // length
    )
    first_runs = merged_offsets[:-1]
    chunk_ids = chunk_ids[merged_offsets[:-1]]
    origins = chunks["origin"].to_numpy()[chunk_ids]
    shift = origins - offsets[chunk_ids]
    return pa.record_batch(
        {
            "anchor": anchors[first_runs],
            "doc_id": chunks["doc_id"].to_numpy()[chunk_ids],
            "origin": origins,
            "start": (run_starts[first_runs] + shift).astype(np.int32),
            "end": (run_ends[merged_offsets[1:] - 1] + shift + length - 1).astype(
                np.int32
            ),
            "occurrences": np.diff(merged_offsets).astype(np.int32),
        }
    )


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        group_sizes = np.diff(byte_view(batch["bytes"])[1][group_offsets])
        for group_slice in chunk_by_weight(group_sizes, _SORT_BATCH_BYTES):
            yield _find_duplicate_windows(
                batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ],
                length,
            )


def _find_duplicate_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier window.

    Each anchor's segments must be sorted by ``doc_id`` and ``start``.
    """
    data, offsets = byte_view(segments["bytes"])
    segment_ids = lengths_to_run_ids(np.diff(offsets))
    suffixes = build_suffix_arrays(
        data, offsets[run_offsets(segments["anchor"].to_numpy())]
    )
    suffixes = suffixes[suffixes + length <= offsets[1:][segment_ids[suffixes]]]
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    group_offsets = run_offsets(windows[suffixes])
    earliest_starts = np.minimum.reduceat(suffixes, group_offsets[:-1]).repeat(
        np.diff(group_offsets)
    )
    duplicate_starts = np.sort(suffixes[suffixes > earliest_starts])

    span_offsets = run_offsets(
        duplicate_starts - np.arange(len(duplicate_starts)),
        segment_ids[duplicate_starts],
    )
    first_starts = duplicate_starts[span_offsets[:-1]]
    last_starts = duplicate_starts[span_offsets[1:] - 1]
    span_segment_ids = segment_ids[first_starts]
    shift = segments["start"].to_numpy()[span_segment_ids] - offsets[span_segment_ids]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].to_numpy()[span_segment_ids],
            "start": (first_starts + shift).astype(np.int32),
            "end": (last_starts + shift + length).astype(np.int32),
        }
    )


def _remaining_bytes_expr(start: str, end: str) -> str:
    """Return SQL concatenating the gaps around removed spans, each from ``start`` to ``end``."""
    slice_expr = let(f"string(substring(bytes, at + 1, {end} - at))", at=start)
    slices_expr = f"transform({gaps('removed', 'length(bytes)')}, gap -> {slice_expr})"
    return let(f"array_join({slices_expr}, '')", bytes=_TEXT_BYTES_EXPR)


def _char_boundary_expr(offset: str, direction: int) -> str:
    """Return SQL for the nearest UTF-8 character boundary in the given direction."""
    positions = [f"{offset} + {direction * step}" for step in range(4)]
    is_continuation = "substring(bytes, {} + 1, 1) BETWEEN X'80' AND X'BF'"
    cases = " ".join(
        f"WHEN NOT {is_continuation.format(position)} THEN {position}"
        for position in positions[:-1]
    )
    return f"CASE {cases} ELSE {positions[-1]} END"
