"""Tokenize the corpus in ``doc_id`` order, using range partitions that are processed in parallel.

Each partition (``lane``) is a range of ids with an even share of the bytes. Boundaries come from
exact running totals, not sampling, so they depend only on the documents and are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from whytable.functions.sql_text import array_literal
from whytable.llm.arrays import byte_view
from whytable.llm.corpus import select_document_texts
from whytable.llm.tokenizing import TextTokenizer, broadcast_tokenizer
from whytable.operators.blocks import rebatch_by_key
from whytable.operators.relational import aggregate, with_running_total
from whytable.sources.workspace import Workspace

# Bytes of text a task tokenizes at once. A partition holds one block, or several in a huge corpus.
BLOCK_BYTES = 4 << 20

# Partition lower bounds are embedded in the query plan; this limit caps them at 2 MB.
MAX_LANES = 1 << 18


class TokenBlock(NamedTuple):
    """Tokens of consecutive documents; ``doc_ids[i]`` has ``ids[offsets[i] : offsets[i + 1]]``."""

    lane: int
    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def map_token_partitions(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    partition_fn: Callable[[Iterator[TokenBlock]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's token blocks. Documents end with ``end_id``."""
    get_tokenizer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, TextTokenizer
    )

    def tokenize_block(block: pa.RecordBatch) -> TokenBlock:
        token_ids, offsets = get_tokenizer().encode(block["text"])
        return TokenBlock(
            block["lane"][0].as_py(),
            block["doc_id"].to_numpy(),
            np.insert(token_ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partition_fn(
            map(
                tokenize_block,
                rebatch_by_key(_assign_block_ids(batches, block_bytes), "block"),
            )
        )

    return _range_partition_texts(select_document_texts(docs), block_bytes).mapInArrow(
        process_partition, schema
    )


def _range_partition_texts(texts: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition and sort the texts by ``doc_id``, adding the partition id as ``lane``."""
    with Workspace(texts.sparkSession) as workspace:
        sizes = texts.selectExpr(
            "0 AS corpus", "doc_id", "octet_length(text) + 1L AS size"
        )
        assignments = with_running_total(
            workspace.store(sizes), ["corpus"], "doc_id", "size"
        ).selectExpr(
            f"before div greatest({partition_bytes}, total div {MAX_LANES} + 1) AS lane",
            "doc_id",
        )
        lower_bounds = sorted(
            row[1] for row in aggregate(assignments, ["lane"], "min(doc_id)").collect()
        )
    strides = ", ".join(
        str(1 << bit) for bit in range(len(lower_bounds).bit_length(), -1, -1)
    )
    bound_check = (
        f"get({array_literal(lower_bounds, LongType())}, at + stride) <= doc_id"
    )
    binary_search_expr = f"aggregate(array({strides}), 0, (at, stride) -> if({bound_check}, at + stride, at))"
    with_partition_id = texts.selectExpr(
        f"{binary_search_expr} AS lane", "doc_id", "text"
    )
    return with_partition_id.repartitionById(
        max(len(lower_bounds), 1), "lane"
    ).sortWithinPartitions("doc_id")


def _assign_block_ids(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``block`` id to each document, independent of Spark's batch boundaries."""
    bytes_read = 0
    for batch in batches:
        offsets = bytes_read + byte_view(batch["text"])[1] + np.arange(len(batch) + 1)
        yield batch.append_column("block", pa.array(offsets[:-1] // block_bytes))
        bytes_read = offsets[-1]
