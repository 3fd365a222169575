"""Parquet tables written in numbered batches, making retries idempotent.

A batch overwrites only its own subfolder and reads only earlier batches. It is committed once its
marker file exists, so a partially written batch is ignored until it is rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.cluster import persisted, create_small_df
from whytable.functions.sql_text import quote_identifiers
from whytable.operators.relational import sum_by_key, null_safe_join, latest_per_key
from whytable.sources.folders import glob_paths, touch

BATCH_COLUMN = "batch_number"

# Growing tables are partitioned so that a batch reads only the partitions it needs.
PARTITION_COLUMN = "part_number"
NUM_PARTITIONS = 1024

_COMMIT_MARKER = "_COMPLETE"


def partition_expr(index_expr: str) -> str:
    """Build ``PARTITION_COLUMN`` from a day, period or id range, modulo ``NUM_PARTITIONS``."""
    return f"int(pmod({index_expr}, {NUM_PARTITIONS})) AS {PARTITION_COLUMN}"


def list_partitions(df: DataFrame) -> list[int]:
    """Collect the distinct non-null ``PARTITION_COLUMN`` values (at most ``NUM_PARTITIONS``)."""
    return [
        partition
        for (partition,) in df.select(PARTITION_COLUMN).distinct().dropna().collect()
    ]


def filter_partitions(df: DataFrame, partitions: Iterable[int]) -> DataFrame:
    """Filter to the given partitions. Partition pruning skips all other files."""
    return df.filter(
        f"{PARTITION_COLUMN} IN ({', '.join(map(str, [-1, *partitions]))})"
    )


class BatchTable:
    """A folder of batches holding either appended rows or successive snapshots of a small table."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write one batch, partitioned by ``PARTITION_COLUMN`` if present, and read it back."""
        is_partitioned = PARTITION_COLUMN in df.columns
        writer = (
            df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN)
            if is_partitioned
            else df.write
        )
        self.fill(batch, writer.mode("overwrite").parquet)
        self._schema = df.schema
        return self.read([batch]).drop(BATCH_COLUMN)

    def fill(self, batch: int, overwrite_fn: Callable[[str], None]) -> None:
        """Overwrite the batch's folder using ``overwrite_fn``, then write the commit marker."""
        overwrite_fn(self._path(batch))
        touch(self.spark, f"{self._path(batch)}/{_COMMIT_MARKER}")

    def batches(self, before: int | None = None) -> list[int]:
        """List the committed batch numbers in ascending order."""
        markers = glob_paths(
            self.spark, self.folder, f"{BATCH_COLUMN}=*/{_COMMIT_MARKER}"
        )
        batch_numbers = (
            int(path.split("/")[-2].removeprefix(f"{BATCH_COLUMN}="))
            for path in markers
        )
        return sorted(
            batch for batch in batch_numbers if before is None or batch < before
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including ``BATCH_COLUMN``."""
        batches = self.batches() if batches is None else batches
        reader = self.spark.read.option("basePath", self.folder)
        if self._schema is not None:
            schema = StructType(list(self._schema)).add(BATCH_COLUMN, "integer")
            if not batches:
                return create_small_df(self.spark, [], schema)
            reader = reader.schema(schema)
        elif not batches:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        return reader.parquet(*map(self._path, batches))

    def newest(self, before: int | None = None) -> DataFrame | None:
        """Return the latest committed batch, or ``None`` if there is none."""
        latest = self.batches(before)[-1:]
        return self.read(latest).drop(BATCH_COLUMN) if latest else None

    def _path(self, batch: int) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch}"


class EventLog:
    """An append-only log partitioned by ``PARTITION_COLUMN``, then by ``BATCH_COLUMN``.

    The cost of reading a partition does not depend on the log's age. A retried batch overwrites
    its own files. No commit markers are needed because a job reads only earlier batches, or the
    current batch after appending it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark, self._folder = spark, folder
        self._schema = StructType(list(schema)).add(BATCH_COLUMN, "integer")

    def append(self, df: DataFrame, batch: int) -> None:
        batch_df = df.selectExpr("*", f"{batch} AS {BATCH_COLUMN}").hint(
            "rebalance", PARTITION_COLUMN
        )
        writer = batch_df.write.partitionBy(PARTITION_COLUMN, BATCH_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder, mode="overwrite")

    def read(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions, including ``BATCH_COLUMN``."""
        paths = glob_paths(
            self._spark,
            self._folder,
            f"{PARTITION_COLUMN}={{{','.join(map(str, partitions))}}}",
        )
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*paths)


class UpsertTable:
    """A keyed merge-on-read table whose batches store only changed rows.

    With ``c = compact_every``, every ``c``-th batch compacts the last ``c`` batches, every
    ``c^2``-th batch compacts the last ``c^2``, and so on. This keeps both the batches merged per
    read and the rewrites per row logarithmic. The owner may expire batches superseded by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_every: int = 8,
        schema: StructType | None = None,
    ):
        self._changes = BatchTable(spark, folder, schema)
        self._keys = list(keys)
        self._compact_every = compact_every

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        partitions: Iterable[int] | None = None,
        after: int = -1,
    ) -> DataFrame | None:
        """Return the latest row per key from batches strictly between ``after`` and ``before``.

        Optionally filter to the given ``partitions`` and to keys present in ``matching``. Return
        ``None`` if the range contains no batches.
        """
        active_batches: list[int] = []
        for batch in reversed(self._changes.batches(before)):
            if batch > after and (
                not active_batches
                or batch <= self._last_not_taken_in(active_batches[-1])
            ):
                active_batches.append(batch)
        if not active_batches:
            return None
        versions_df = self._changes.read(active_batches)
        if partitions is not None:
            versions_df = filter_partitions(versions_df, partitions)
        if matching is not None:
            join_keys = [key for key in self._keys if key in matching.columns]
            versions_df = null_safe_join(versions_df, matching, join_keys, "semi")
        return (
            latest_per_key(versions_df, self._keys, [BATCH_COLUMN])
            if len(active_batches) > 1
            else versions_df
        ).drop(BATCH_COLUMN)

    def upsert(self, updates_df: DataFrame, batch: int) -> DataFrame:
        """Upsert one row per key and return the stored batch, which may include unchanged rows."""
        existing_df = self.read(before=batch, after=self._last_not_taken_in(batch))
        if existing_df is not None:
            old_df = existing_df.selectExpr("*", "0 AS _new")
            new_df = updates_df.selectExpr("*", "1 AS _new")
            updates_df = latest_per_key(
                old_df.unionByName(new_df), self._keys, ["_new"]
            ).drop("_new")
        return self._changes.write(updates_df, batch)

    def accumulate(self, increments_df: DataFrame, batch: int) -> DataFrame:
        """Add increments (one row per key) to the stored values and ``upsert`` the totals."""
        if not self._changes.batches(before=batch):
            return self.upsert(increments_df, batch)
        measures = [name for name in increments_df.columns if name not in self._keys]
        with persisted(increments_df):
            combined_df = increments_df.unionByName(
                self.read(before=batch, matching=increments_df)
            )
            totals_df = sum_by_key(combined_df, self._keys, measures).select(
                *quote_identifiers(increments_df.columns)
            )
            return self.upsert(totals_df, batch)

    def _last_not_taken_in(self, batch: int) -> int:
        span = 1
        while batch and batch % (span * self._compact_every) == 0:
            span *= self._compact_every
        return batch - span
