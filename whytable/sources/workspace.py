"""Materialise intermediate results as Parquet tables in shared storage.

A materialised table survives executor loss, truncates lineage in iterative jobs, gives the
optimiser accurate size statistics, and supports column pruning.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import temporary_settings
from whytable.sources.folders import create_temp_folder, scratch_folder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary table that lasts until the Spark application exits."""
    return _written(frame, create_temp_folder(frame.sparkSession, "table"))


class Workspace:
    """Context manager that tracks a job's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, frame: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialise a DataFrame, then delete ``replacing`` if this workspace owns it."""
        with ExitStack() as cleanup:
            table = _written(frame, cleanup.enter_context(scratch_folder(self._spark)))
            self._folders[table] = cleanup.pop_all()
        if replacing in self._folders:
            self.release(replacing)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).close()


def _written(frame: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it back, freeing its shuffle files without waiting for GC."""
    spark, path = frame.sparkSession, f"{folder}/rows"
    with temporary_settings(spark, {_DROP_SHUFFLE_FILES: "true"}):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
