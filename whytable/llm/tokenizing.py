"""Batch tokenization that encodes each repeated word only once.

Token id columns are binary, with four little-endian bytes per id. Decode them with
``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation, whitespace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from whytable.llm.arrays import binary_array, byte_view

T = TypeVar("T")

TOKEN = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20

_CACHED_CHUNKS = 400_000
_LONGEST_CACHED = 48
_BYTES_SCANNED_AT_ONCE = 1 << 15

# Latin, Greek and Cyrillic letters, whose normalisation does not depend on adjacent letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Tokenizer settings under which words and punctuation are encoded independently.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Check a local tokenizer file's size, broadcast it and return a lazy getter for tasks.

    The getter calls ``build`` on the file's bytes and stores the result in the broadcast value. A
    Python worker retains that value while its tasks use it, so the instance's caches are reused
    across tasks and freed with the job.
    """
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            # Caches from a previous job may still be awaiting garbage collection.
            gc.collect()
            broadcast.value["built"] = build(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_build


class ChunkedEncoder:
    """Splits texts at boundaries that preserve tokenization and encodes only uncached chunks.

    ``can_split[a, b]`` indicates whether a text can be split between bytes ``a`` and ``b``.
    ``encode_chunk`` returns a chunk's packed token ids. The cache has a fixed capacity.
    """

    def __init__(self, can_split: np.ndarray, encode_chunk: Callable[[str], bytes]):
        self._may_cut = can_split.ravel()
        self._encode_chunk = encode_chunk
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = byte_view(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_SCANNED_AT_ONCE):
            window = data[start : start + _BYTES_SCANNED_AT_ONCE + 1].astype(np.uint16)
            is_boundary[start + 1 : start + len(window)] = self._may_cut.take(
                window[:-1] << 8 | window[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, chunk_offsets = byte_view(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            packed.view(TOKEN),
            chunk_offsets[np.searchsorted(boundaries, offsets)] // TOKEN.itemsize,
        )

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        cache = self._cache
        if len(cache) >= _CACHED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            for _ in range(_CACHED_CHUNKS // 8):
                cache.popitem()
        encoded = list(map(cache.get, chunks))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            encoded[i] = self._encode_chunk(chunks[i])
            if len(cache) < _CACHED_CHUNKS and len(chunks[i]) <= _LONGEST_CACHED:
                cache[chunks[i]] = encoded[i]
        return encoded


class TextTokenizer:
    """Wraps a ``tokenizers`` definition to encode without special tokens, padding or truncation.

    Texts are split into words only for configs known to be safe; otherwise they are encoded whole.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_padding()
        self._library.no_truncation()
        config = json.loads(definition)
        can_split = np.zeros((256, 256), bool)
        encode_chunk = self._encode_whole
        if _encodes_words_independently(config):
            can_split[:, list(whitespace.encode())] = True
            can_split[
                np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
            ] = True
            for token in config["added_tokens"]:
                for pair in pairwise(token["content"].encode()):
                    can_split[pair] = False
            encode_chunk = self._word_encoder()
        self.encode = ChunkedEncoder(can_split, encode_chunk).encode

    def tokens_ending_with(self, chars: str) -> np.ndarray:
        """Return the ids of the tokens whose last character is in ``chars``."""
        word_suffix = getattr(self._library.model, "end_of_word_suffix", None) or ""
        suffixes = tuple(char + word_suffix for char in chars)
        vocabulary = self._library.get_vocab()
        return np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffixes)], TOKEN
        )

    def _encode_whole(self, text: str) -> bytes:
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN).tobytes()

    def _word_encoder(self) -> Callable[[str], bytes]:
        """Build an encoder with a fast path that passes alphabetic words directly to the model.

        A per-letter translation table reproduces the library's normalisation and pre-tokenization.
        """
        tokenizer, translation_table = self._library, {}
        for letter in _LETTERS:
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            if len(parts) == 1:
                translation_table[ord(letter)] = parts[0][0]
        match_word = re.compile(
            f"[{whitespace}]?([{''.join(map(chr, translation_table))}]+)"
        ).fullmatch
        # The model only sees misses from our own cache, so its cache would just add overhead.
        tokenizer.model._resize_cache(0)
        tokenize = tokenizer.model.tokenize
        id_to_bytes = {
            i: i.to_bytes(TOKEN.itemsize, "little")
            for i in tokenizer.get_vocab().values()
        }

        def encode_word(chunk: str) -> bytes:
            if match := match_word(chunk):
                tokens = tokenize(match[1].translate(translation_table))
                return b"".join([id_to_bytes[token.id] for token in tokens])
            return self._encode_whole(chunk)

        return encode_word


def _encodes_words_independently(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    return (
        bool(normalizers)
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and not (token["single_word"] or token["normalized"])
            for token in config["added_tokens"]
        )
    )
