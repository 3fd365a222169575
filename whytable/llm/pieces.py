"""A backtracking encoder and a decoder for SentencePiece BPE models.

A sequence of pieces is a text's encoding if and only if every adjacent pair is *compatible*:
rerunning BPE on their characters returns the same two pieces. The encoder therefore scans left to
right, tries the longest piece first, and backtracks on an incompatible pair. Failed positions are
recorded and never retried, which keeps the scan linear.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from whytable.llm.arrays import binary_array, byte_view, chunk_texts
from whytable.llm.corpus import with_text_metrics
from whytable.llm.tokenizing import TOKEN, ChunkedEncoder, broadcast_tokenizer

_SPACE_MARKER = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_CHUNK_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 18


def encode_pieces(
    docs: DataFrame, model_path: str, begin_and_end: bool = True, decode: bool = False
) -> DataFrame:
    """Add the packed token ``ids`` of each ``text``, matching the sentencepiece library's output.

    If ``decode`` is set, the same pass also adds ``decoded``, the text decoded from those ids.
    Existing columns with these names are replaced. No shuffle is required.

    A null text is treated as empty and gets only the BOS and EOS ids. Long texts are not truncated.
    Merges with equal scores apply leftmost first. Other columns and duplicate rows are preserved.
    """
    get_codec = broadcast_tokenizer(docs.sparkSession, model_path, SentencePieceCodec)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = get_codec().encode(texts, begin_and_end)
        decoded = {"decoded": get_codec().decode(ids, offsets)} if decode else {}
        return {"ids": binary_array(ids, offsets), **decoded}

    schema = "ids binary, decoded string" if decode else "ids binary"
    return with_text_metrics(docs, encode, schema, _CHUNK_BYTES)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text of the packed ``ids``, matching sentencepiece's output.

    Null ids decode to an empty string, and invalid UTF-8 bytes decode to U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    get_codec = broadcast_tokenizer(
        encoded_df.sparkSession, model_path, SentencePieceCodec
    )

    @arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        views = map(byte_view, chunk_texts(packed_ids.fill_null(b""), _CHUNK_BYTES))
        return pa.concat_arrays(
            [
                get_codec().decode(data.view(TOKEN), offsets // TOKEN.itemsize)
                for data, offsets in views
            ]
        )

    return encoded_df.withColumn("decoded", decode("ids"))


class SentencePieceCodec:
    """A BPE codec that relies on sentencepiece only to load the model and normalise text."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._scores: dict[str, float] = {}
        self._packed: dict[str, bytes] = {}
        self._packed_bytes: dict[int, bytes] = {}
        surfaces = [self._register(i) for i in range(processor.get_piece_size())]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._silent = np.array([not surface for surface in surfaces])
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_back)

        reachable = {piece for piece in self._scores if self._merge(piece) == [piece]}
        self._shorter = {
            piece: _longest_prefix(piece, reachable) for piece in reachable
        }
        # On reversed text, the first match ending at a position is the longest piece starting there.
        self._automaton = ahocorasick.Automaton()
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in reachable:
            self._automaton.add_word(piece[::-1], piece)
        for pair in {pair for piece in reachable for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        self._automaton.make_automaton()
        self._encoder = ChunkedEncoder(can_split, self._pack)
        self._require_merge_type(
            [*self._scores][::97] + sorted(self._scores.keys() - reachable)
        )

    def encode(
        self, texts: pa.Array, begin_and_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        normalised = [
            self._library.normalize(t).replace(_SPACE_MARKER, " ")
            for t in texts.to_pylist()
        ]
        ids, offsets = self._encoder.encode(pa.array(normalised, pa.large_string()))
        if not begin_and_end:
            return ids, offsets
        special_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        return np.insert(
            ids, offsets.repeat(2)[1:-1], special_ids
        ), offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids delimited by ``offsets`` into text."""
        data, byte_offsets = byte_view(self._surfaces.take(ids))
        texts = []
        for start, stop in pairwise(offsets.tolist()):
            # A control token emits no text, but terminates any partial UTF-8 byte sequence.
            is_control = self._silent[ids[start:stop]]
            boundaries = byte_offsets[
                [start, *(start + np.flatnonzero(is_control)), stop]
            ].tolist()
            text = "".join(
                _decode_utf8(data[a:b]) for a, b in pairwise(boundaries) if a < b
            )
            if text.startswith(" ") and self._opens_with_dummy(
                int(ids[start + is_control.argmin()])
            ):
                text = text[1:]
            texts.append(text)
        return pa.array(texts, pa.string())

    def split(self, text: str) -> list[str]:
        """Split normalised text into pieces. Each out-of-vocabulary character is its own piece."""
        longest_matches = dict(reversed([*self._automaton.iter(text[::-1])]))
        longest_prefixes = self._shorter
        is_compatible = self._compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, pos, last_pos = [], 0, len(text) - 1
        while pos <= last_pos:
            piece = longest_matches.get(last_pos - pos) or text[pos]
            while True:
                end = pos + len(piece)
                is_viable = not failed_bitset[end >> 3] >> (end & 7) & 1
                if is_viable and (not pieces or is_compatible(pieces[-1], piece)):
                    break
                if len(piece) > 1:
                    piece = longest_prefixes[piece]
                else:
                    failed_bitset[pos >> 3] |= 1 << (pos & 7)
                    piece = pieces.pop()
                    pos -= len(piece)
            pieces.append(piece)
            pos = end
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Apply naive BPE merges, highest score first. Only called on one or two pieces."""
        parts, get_score = list(text), self._scores.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -inf:
            idx = scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], -inf)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], -inf)
        return parts

    def _merge_back(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def _pack(self, chunk: str) -> bytes:
        get_packed_id = self._packed.get
        return b"".join(
            [get_packed_id(piece) or self._spell(piece) for piece in self.split(chunk)]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._packed_bytes[byte] for byte in character.encode())

    def _register(self, piece_id: int) -> bytes:
        """Add a piece to the lookup tables for its type and return its decoded bytes."""
        processor = self._library
        packed_id = piece_id.to_bytes(TOKEN.itemsize, "little")
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            byte = int(piece[1:-1], 16)
            self._packed_bytes[byte] = packed_id
            return bytes([byte])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        self._scores[piece], self._packed[piece] = (
            processor.get_score(piece_id),
            packed_id,
        )
        return piece.encode()

    def _opens_with_dummy(self, first_id: int) -> bool:
        """Return whether a text's leading space is the dummy prefix added by normalisation."""
        leading_chars = (
            self._library.id_to_piece(first_id)[0],
            self._library.normalize("a")[0],
        )
        return leading_chars == (_SPACE_MARKER, _SPACE_MARKER)

    def _require_merge_type(self, pieces: list[str]) -> None:
        """Reject unigram models and user-defined symbols, detected by encoding a probe text."""
        probe = "".join(pieces)
        if len(self._packed_bytes) != 256:
            raise ValueError("the SentencePiece model has no byte fallback")
        if self.encode(pa.array([probe]), False)[0].tolist() != self._library.encode(
            probe
        ):
            raise ValueError("the SentencePiece model does not encode by merges alone")


def _longest_prefix(piece: str, vocabulary: set[str]) -> str:
    prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
    return next((prefix for prefix in prefixes if prefix in vocabulary), piece[0])


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
