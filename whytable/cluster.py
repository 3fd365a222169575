"""Cluster utilities for checkpointing, caching, partitioning and size-limited collects."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from whytable.functions.sql_text import array_literal


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine can reach.

    Only a local session may leave it unset, and then gets a folder that lasts until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="whytable-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/whytable/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. The files survive executor loss and are deleted on exit."""
    spark = frame.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpoint_df = frame.checkpoint()
    checkpoint_file = (
        checkpoint_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    file_system, path = resolve_hadoop_path(spark, checkpoint_file)
    file_system.deleteOnExit(path)
    return checkpoint_df


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark config within a block. Streaming queries started in it keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_if_few_splits(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the DataFrame has fewer input splits than the cluster has cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, key) if frame.rdd.getNumPartitions() < cores else frame
    )


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a small but CPU-bound stage that AQE would over-coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def collect_if_small(frame: DataFrame, limit: int) -> list[Row] | None:
    """Collect the DataFrame if it has at most ``limit`` rows; otherwise return ``None``."""
    rows = frame.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few tuples without using a Python worker."""
    return spark.range(0, 1, 1, 1).selectExpr(f"inline({array_literal(rows, schema)})")
