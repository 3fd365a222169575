"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compression with random access.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first
chunk, level 1 the second chunk of those that need one, and so on. Each level has a bitmap of
continuation bits, and a value's rank (the number of set bits before it) is its index on the next
level. A directory of precomputed ranks makes this lookup constant time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from whytable.llm.arrays import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")

_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


class Level(NamedTuple):
    """A level of ``size`` chunks of ``width`` bits. The last has no bitmap or rank directory."""

    width: int
    size: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, "<i8", self.chunks, strides=1
        )
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return self.continues.view(np.uint8)[indices >> 3] >> (indices & 7) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block_indices = indices // (64 * _WORDS_PER_RANK)
        counts = self.ranks[block_indices].astype(np.int64)
        for word_offset in range(_WORDS_PER_RANK):
            word_indices = block_indices * _WORDS_PER_RANK + word_offset
            shifts = 64 - np.clip(indices - 64 * word_indices, 0, 64)
            counts += np.bitwise_count(
                self.continues[word_indices] << shifts.astype(WORD_DTYPE)
            )
        return counts


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned 32-bit integers into levels. The default widths minimise the encoded size."""
    widths = widths or find_optimal_widths(values)
    levels, empty = [], np.empty(0, WORD_DTYPE)
    for width in widths[:-1]:
        high_bits = values >> width
        continues = high_bits > 0
        bitmap = _to_padded_words(
            np.packbits(continues, bitorder="little"), _WORDS_PER_RANK
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[
            :-1:_WORDS_PER_RANK
        ].astype(WORD_DTYPE)
        chunks = _packed(values & (1 << width) - 1, width)
        levels.append(Level(width, len(values), chunks, bitmap, ranks))
        values = high_bits.compress(continues)
    last_level = Level(
        widths[-1], len(values), _packed(values, widths[-1]), empty, empty
    )
    return [*levels, last_level]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the widths that minimise chunk, bitmap and directory size by dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        size = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = [
            (size * (high - low + _BITS_PER_FLAG) + cost, [high - low, *widths])
            for high, (cost, widths) in best.items()
        ]
        best[low] = min([(size * (max_bits - low), [max_bits - low]), *candidates])
    return best[0][1]


def take(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``. Each needs one chunk, bitmap and rank lookup per level."""
    level, *next_levels = levels
    values = level.chunks_at(indices)
    if next_levels:
        continued = np.flatnonzero(level.continues_at(indices))
        values[continued] |= (
            take(next_levels, level.rank(indices[continued])) << level.width
        )
    return values


def take_range(levels: Sequence[Level], start: int, count: int) -> np.ndarray:
    """Decode a range of values. It is contiguous on every level, so one rank per level suffices."""
    level, *next_levels = levels
    indices = np.arange(start, start + count)
    values = level.chunks_at(indices)
    if next_levels and count:
        continued = np.flatnonzero(level.continues_at(indices))
        next_start = int(level.rank(indices[:1])[0])
        values[continued] |= (
            take_range(next_levels, next_start, len(continued)) << level.width
        )
    return values


def _packed(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks, adding a padding word so an 8-byte read from any chunk stays in bounds."""
    chunk_columns = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T.copy()
    packed = np.zeros((width, chunk_columns.shape[1]), np.uint8)
    for i, column in enumerate(chunk_columns):
        for byte in range(i * width // 8, ((i + 1) * width + 7) // 8):
            shift = i * width - 8 * byte
            packed[byte] |= (
                column << shift if shift >= 0 else column >> -shift
            ).astype(np.uint8)
    return _to_padded_words(np.pad(packed.T.ravel(), (0, 8)), 1)


def _to_padded_words(data: np.ndarray, word_multiple: int) -> np.ndarray:
    return np.pad(data, (0, -len(data) % (8 * word_multiple))).view(WORD_DTYPE)
