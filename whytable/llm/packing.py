"""Order-preserving sequence packing that splits the token stream using dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from whytable.llm.arrays import binary_array, concat_ranges
from whytable.llm.lanes import BLOCK_BYTES, TokenBlock, map_token_partitions
from whytable.llm.tokenizing import TextTokenizer

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """The sequence length and the penalty for each type of split, measured in padding tokens.

    Splits between documents have no penalty. A sentence longer than ``long_sentence`` tokens may
    also be split every ``stride`` tokens, so that unpunctuated text still packs tightly.
    """

    length: int = 2048
    sentence_cut_penalty: int = 16
    inner_cut_penalty: int = 48
    long_sentence: int = 64
    stride: int = 16

    def __post_init__(self):
        if not 0 < self.stride <= self.long_sentence <= self.length:
            raise ValueError("packing needs 0 < stride <= long_sentence <= length")


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the documents and pack them, in ``doc_id`` order, into sequences of bounded length.

    Returns one row per document segment: ``doc_id``; ``start``, the token offset in the document;
    ``length``; the packed token ``ids``; ``doc_tokens``, including ``eos_id``; ``sequence_id``,
    which is monotonically increasing but not consecutive; and ``offset`` within the sequence.

    Splits are optimal within each block of ``block_bytes`` of text. Blocks are packed in parallel,
    at the cost of at most one extra sequence per block. Texts are shuffled once.

    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as needed.
    Rows with a null id are dropped, duplicate ids keep the maximum text, and other columns are
    ignored. Ties favour the later split. Empty input produces an empty result.
    """
    sentence_end_ids = TextTokenizer(
        Path(tokenizer_path).read_bytes()
    ).tokens_ending_with(".!?")

    def pack_partition(blocks: Iterator[TokenBlock]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for block in blocks:
            splits = find_optimal_splits(
                *_find_candidate_splits(block, sentence_end_ids, config), config.length
            )
            yield _build_segments(block, splits, (block.lane << 32) + n_sequences)
            n_sequences += len(splits) - 1

    return map_token_partitions(
        docs, tokenizer_path, eos_id, pack_partition, _SEGMENT_SCHEMA, block_bytes
    )


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the split positions, including both endpoints, that minimise padding plus penalties.

    A sequence from split ``i`` to ``j`` has ``length - (positions[j] - positions[i])`` padding, so
    the best ``i`` for ``j`` minimises ``cost[i] + positions[i]`` over the last ``length`` tokens.
    A monotonic queue tracks this sliding-window minimum in linear time.
    """
    position_list = positions.tolist()
    predecessors = [0]
    queue = deque([(0, position_list[0], 0)])
    for split_idx, (position, penalty) in enumerate(
        zip(position_list[1:], penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - length:
            queue.popleft()
        value, _, predecessor = queue[0]
        value += length + penalty
        predecessors.append(predecessor)
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, split_idx))
    path = [len(position_list) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _find_candidate_splits(
    block: TokenBlock, sentence_end_ids: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's candidate split positions and their penalties."""
    penalties = np.full(len(block.ids) + 1, -1, np.int32)
    penalties[1:][np.isin(block.ids, sentence_end_ids, kind="table")] = (
        config.sentence_cut_penalty
    )
    penalties[block.offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    sentence_lengths = np.diff(boundaries)
    inner_counts = np.where(
        sentence_lengths > config.long_sentence,
        (sentence_lengths - 1) // config.stride,
        0,
    )
    inner_splits = (
        boundaries[:-1].repeat(inner_counts)
        + concat_ranges(1, inner_counts) * config.stride
    )
    penalties[inner_splits] = config.inner_cut_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def _build_segments(
    block: TokenBlock, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    boundaries = np.union1d(splits, block.offsets)
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(block.offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": block.doc_ids[doc_idx],
            "start": starts - block.offsets[doc_idx],
            "length": np.diff(boundaries),
            "ids": binary_array(block.ids, boundaries),
            "doc_tokens": np.diff(block.offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - splits[sequence_idx],
        }
    )
