"""Token id storage that uses directly addressable codes (DACs) for random access during training.

A store is a directory of shard files, one per lane (logical partition), and a Parquet ``manifest``.
Each shard is a sequence of self-contained *sections*. The manifest is written last and records each
section's byte offset in its file and token offset in the global stream. A section consists of
little-endian 64-bit words:

    magic number, document count, level count
    per level: width, size, and the lengths in words of the chunks, bitmap and rank directory
    document ids, followed by the documents' token offsets
    per level: chunks, bitmap, rank directory
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import resolve_hadoop_path
from whytable.llm import addressable_codes as codes
from whytable.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    chunk_by_weight,
    run_offsets,
)
from whytable.llm.lanes import BLOCK_BYTES, TokenBlock, map_token_partitions
from whytable.llm.tokenizing import TOKEN
from whytable.operators.relational import with_running_total
from whytable.sources.folders import glob_paths
from whytable.sources.workspace import Workspace

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_SECTION_SCHEMA = (
    "file string, at long, n_bytes long, first_doc_id long, n_docs long, n_tokens long"
)
_TOKEN_BATCH_SIZE = 1 << 17
_SECTIONS_PER_TASK = 32

# Bucket size in tokens, used to turn the range join of positions and sections into an equi-join.
_STRETCH = 1 << 18


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    folder: str,
    section_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the documents into a new store, in ``doc_id`` order, and return its manifest.

    ``folder`` must be on a shared mount, HDFS or an object store that PyArrow supports. Raises
    ``FileExistsError`` if it already contains a store. Each section covers about ``section_bytes``
    of text. File names and contents are deterministic and files are committed by rename, so task
    failures and duplicate attempts are safe.

    Every document ends with ``eos_id``; a null or empty text produces only that token. Documents
    are never split across sections. Rows with a null id are dropped, duplicate ids are resolved by
    keeping the maximum text, and other columns are ignored. Empty input produces no shard files.
    """
    spark = docs.sparkSession
    store_uri = _qualify_path(docs.sparkSession, folder)
    if glob_paths(spark, folder, "manifest"):
        raise FileExistsError(f"{folder} already holds a token store")

    def write_shards(blocks: Iterator[TokenBlock]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_blocks in groupby(blocks, lambda block: block.lane):
            name, entries = f"shard-{shard_id:06d}.dac", []
            with _atomic_write(store_uri, name) as file:
                for block in shard_blocks:
                    words = _serialise_section(block)
                    location = {
                        "file": name,
                        "at": file.tell(),
                        "n_bytes": words.nbytes,
                    }
                    sizes = {"n_docs": len(block.doc_ids), "n_tokens": len(block.ids)}
                    entries.append(
                        location | {"first_doc_id": block.doc_ids[0]} | sizes
                    )
                    file.write(pa.py_buffer(words))
            yield pa.RecordBatch.from_pylist(entries)

    with Workspace(spark) as workspace:
        sections_df = map_token_partitions(
            docs, tokenizer_path, eos_id, write_shards, _SECTION_SCHEMA, section_bytes
        )
        written_df = workspace.store(sections_df.selectExpr("*", "0 AS store"))
        offsets_df = with_running_total(
            written_df, ["store"], "first_doc_id", "n_tokens"
        )
        offsets_df.selectExpr(*sections_df.columns, "before AS start").write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each section's ``file``, byte offset (``at``), sizes and token offset (``start``)."""
    return spark.read.schema(f"{_SECTION_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and packed ``ids``."""
    store_uri = _qualify_path(spark, folder)

    def read_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            section = TokenSection(
                f"{store_uri}/{entry['file']}", entry["at"], entry["n_bytes"]
            )
            for doc_slice in chunk_by_weight(
                np.diff(section.offsets), _TOKEN_BATCH_SIZE
            ):
                offsets = section.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = section.take_range(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": section.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, offsets - offsets[0]),
                    }
                )

    manifest_df = read_manifest(spark, folder)
    n_partitions = max(
        manifest_df.count() // _SECTIONS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest_df.repartition(n_partitions, "start").mapInArrow(
        read_sections, schema
    )


def look_up_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
    store_uri = _qualify_path(positions_df.sparkSession, folder)

    def read_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_start, run_end in pairwise(run_offsets(batch["start"].to_numpy())):
                (entry,) = batch.slice(run_start, 1).to_pylist()
                section = TokenSection(
                    f"{store_uri}/{entry['file']}", entry["at"], entry["n_bytes"]
                )
                positions = batch["position"][run_start:run_end].to_numpy()
                ids = section.take(positions - entry["start"]).astype(np.int64)
                yield pa.record_batch({"position": positions, "token_id": ids})

    buckets_expr = (
        f"sequence(start div {_STRETCH}, (start + n_tokens - 1) div {_STRETCH})"
    )
    manifest_df = read_manifest(positions_df.sparkSession, folder)
    distinct_df = positions_df.selectExpr("bigint(position) AS position").distinct()
    return (
        distinct_df.selectExpr("position", f"position div {_STRETCH} AS stretch")
        .join(
            manifest_df.selectExpr("*", f"explode({buckets_expr}) AS stretch"),
            "stretch",
        )
        .filter("position >= start AND position < start + n_tokens")
        .select("position", "file", "at", "n_bytes", "start")
        .sortWithinPartitions("position")
        .mapInArrow(read_positions, "position long, token_id long")
    )


class TokenSection:
    """A section of a shard. Local files are memory-mapped, so a lookup reads only a few pages."""

    def __init__(self, location: str, at: int, n_bytes: int):
        file_system, path = _resolve_filesystem(location)
        with file_system.open_input_file(path) as file:
            file.seek(at)
            words = np.frombuffer(file.read_buffer(n_bytes), codes.WORD_DTYPE)
        if len(words) < 3 or words[0] != _MAGIC:
            raise ValueError(f"{location} has no section of tokens at byte {at}")
        n_docs, n_levels = words[1:3].tolist()
        level_headers = words[3 : 3 + 5 * n_levels].reshape(-1, 5).astype(np.int64)
        boundaries = lengths_to_offsets(
            [3 + 5 * n_levels, n_docs, n_docs + 1, *level_headers[:, 2:].ravel()]
        )
        if boundaries[-1] != len(words):
            raise ValueError(
                f"a section of {location} lacks the length that its header states"
            )
        _, doc_ids, offsets, *arrays = np.split(words, boundaries[1:-1])
        self.doc_ids = doc_ids.view("<i8")
        self.offsets = offsets.view("<i8")
        self.levels = [
            codes.Level(width, size, *arrays[3 * i : 3 * i + 3])
            for i, (width, size) in enumerate(level_headers[:, :2].tolist())
        ]

    def __len__(self) -> int:
        return self.levels[0].size

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the token ids at the given section-relative indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= len(self))):
            raise IndexError(f"the section has {len(self)} tokens")
        return codes.take(self.levels, indices).astype(TOKEN)

    def take_range(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the section has {len(self)} tokens")
        return codes.take_range(self.levels, start, stop - start).astype(TOKEN)


def _serialise_section(block: TokenBlock) -> np.ndarray:
    levels = codes.encode(block.ids)
    header = [_MAGIC, len(block.doc_ids), len(levels)]
    body = [
        block.doc_ids.astype(codes.WORD_DTYPE),
        block.offsets.astype(codes.WORD_DTYPE),
    ]
    for width, size, *arrays in levels:
        header += [width, size, *map(len, arrays)]
        body += arrays
    return np.concatenate([np.array(header, codes.WORD_DTYPE), *body])


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{path}/{name}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so executors don't resolve a bare path to local disk."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
        location.removeprefix("file:")
    )
