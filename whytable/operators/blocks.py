"""Apply vectorised functions to a DataFrame in Arrow blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from whytable.cluster import (
    persisted,
    get_cpu_bound_partition_count,
    temporary_settings,
)
from whytable.functions.patterns import nulls_last_sort_keys
from whytable.functions.sql_text import quote_identifiers

# Approximate number of rows a task holds in memory, regardless of partition size.
BLOCK_ROWS = 200_000

# Target number of rows per output batch.
RESULT_ROWS = 50_000

# Cells are narrow, so the row limit is enough to bound a batch. Disabling the byte limit saves
# Spark a size check on every row.
_NO_BATCH_BYTE_LIMIT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

# Column holding the hash of the grouping key.
PART = "_part"

BlockFunction = Callable[[pa.Table], Iterable[pa.Table]]


def map_blocks(
    frame: DataFrame,
    func: BlockFunction,
    schema: StructType,
    together: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each block and return its output, projected to the columns of ``schema``.

    Adjacent rows with the same value in the integer column ``together`` stay in the same block.
    """
    input_cols = frame.columns
    output_cols = schema.names
    block_size = BLOCK_ROWS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(input_cols) for batch in batches)
        rebatched = (
            rebatch_by_key(renamed, together)
            if together
            else _split_batches(renamed, block_size)
        )
        for block in _coalesce_tables(map(pa.table, rebatched), block_size):
            results = (table.select(output_cols) for table in func(block))
            for table in _coalesce_tables(results, RESULT_ROWS):
                yield from table.to_batches()
            # Arrow's pool retains freed memory. Release it so NumPy can use it for the next block.
            pa.default_memory_pool().release_unused()

    # mapInArrow does not support column names containing dots or backticks.
    return frame.toDF(*(f"_{i}" for i in range(len(input_cols)))).mapInArrow(
        process_partition, schema
    )


def partition_and_sort_groups(
    frame: DataFrame, by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition groups of bounded size and sort each partition by ``PART``, then ``order_by``."""
    return (
        frame.selectExpr(
            "*",
            f"xxhash64({', '.join(nulls_last_sort_keys(quote_identifiers(by)))}) AS {PART}",
        )
        .repartition(get_cpu_bound_partition_count(frame.sparkSession), PART)
        .sortWithinPartitions(PART, *map(expr, order_by))
    )


def split_block(block: pa.Table, target_rows: int) -> Iterator[pa.Table]:
    """Split a block sorted by ``PART`` at group boundaries, about every ``target_rows`` rows."""
    group_hashes = block[PART].to_numpy()
    offsets = np.unique(
        np.searchsorted(group_hashes, group_hashes[:: max(target_rows, 1)])
    )
    return (
        block[start:end] for start, end in pairwise([*offsets.tolist(), len(block)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.argmax(keys == keys[-1]))
        if last_key_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.concat_batches(buffer)


@contextmanager
def persisted_for_passes(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist cells and coalesce to one partition per block or per core, whichever gives more."""
    with persisted(frame), temporary_settings(
        frame.sparkSession, _NO_BATCH_BYTE_LIMIT_CONF
    ):
        parallelism = frame.sparkSession.sparkContext.defaultParallelism
        yield frame.coalesce(max(frame.count() // BLOCK_ROWS, parallelism))


def with_columns(table: pa.Table, **columns: np.ndarray | int) -> pa.Table:
    """Append columns to a table, each given as an array or a scalar to repeat for every row."""
    for name, values in columns.items():
        table = table.append_column(name, pa.array(np.broadcast_to(values, len(table))))
    return table


def to_arrow_column(
    values: Iterable[Any], data_type: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    """Convert collected values to an Arrow column, normalised like Spark's grouping keys."""
    if isinstance(values, pa.ChunkedArray):
        column = values.cast(data_type)
    elif pa.types.is_timestamp(data_type) and data_type.tz:
        # Timestamps collected from Spark are in local time.
        column = pa.array([value and value.astimezone() for value in values], data_type)
    else:
        column = pa.array(list(values), data_type)
    # Adding zero normalises -0.0 to 0.0.
    return (
        pc.add(column, pa.scalar(0, data_type))
        if pa.types.is_floating(data_type)
        else column
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_rows`` rows, regardless of the session's Arrow batch size."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _coalesce_tables(
    tables: Iterable[pa.Table], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += len(table)
        if row_count >= target_rows:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            row_count = 0
            yield combined
    if row_count:
        yield pa.concat_tables(buffer).combine_chunks()
