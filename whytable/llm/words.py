"""Vectorised word splitting and rolling n-gram hashes for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from whytable.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    sliding_uint64,
    mix64,
    lengths_to_run_ids,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class WordSpans:
    """Byte spans of words delimited by ASCII whitespace (0x09 to 0x0D, and 0x20).

    Word ``i`` is ``data[starts[i] : ends[i]]`` and belongs to text ``text_of[i]``. Text ``t`` has
    ``counts[t]`` words, starting at index ``first[t]``. A word's hash depends only on its bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text_of = lengths_to_run_ids(self.counts)
        self.hashes = self._hashes()

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        return cls(*byte_view(texts))

    def code_points(self) -> np.ndarray:
        """Return the length of each word in Unicode code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_indices = np.searchsorted(self.starts, continuations, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def per_text(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected words in each text, or sum their ``weights`` if given."""
        return np.bincount(
            self.text_of[word_indices], weights, len(self.counts)
        ).astype(np.int64)

    def repeated_ngrams(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length, ascending, with the start indices of n-grams repeated within a text.

        The 64-bit rolling hashes are extended one word at a time. An n-gram can repeat only if its
        prefixes do, so each length checks only the positions that repeated at the previous length.
        """
        candidates = np.arange(len(self.starts))
        ngram_hashes = mix64(self.text_of.astype(np.uint64))
        hashed_length = 0
        for length in sorted(lengths):
            in_bounds = candidates + length <= self.first[1:][self.text_of[candidates]]
            candidates = candidates[in_bounds]
            ngram_hashes = ngram_hashes[in_bounds]
            for offset in range(hashed_length, length):
                ngram_hashes = (
                    ngram_hashes * GOLDEN_RATIO_64 + self.hashes[candidates + offset]
                )
            is_repeated = pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()
            candidates = candidates[is_repeated]
            ngram_hashes = ngram_hashes[is_repeated]
            hashed_length = length
            yield length, candidates

    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        chunks = sliding_uint64(self.data)
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ chunk
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return mix64(hashes)
