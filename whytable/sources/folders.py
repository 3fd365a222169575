"""Folder utilities missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from whytable.cluster import resolve_hadoop_path, new_scratch_path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    escaped = "".join("\\" + c if c in "\\*?[]{}" else c for c in folder)
    file_system, path = resolve_hadoop_path(spark, f"{escaped}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    file_system.createNewFile(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared storage and delete it when the block exits."""
    folder = new_scratch_path(spark, "scratch")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the Spark application exits."""
    folder = new_scratch_path(spark, label)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def encode_folder_name(name_expr: str) -> str:
    """Return a SQL expression that encodes a string using only path- and URL-safe characters."""
    return f"replace(replace(url_encode({name_expr}), '*', '%2A'), '%', '~')"


def decode_folder_name(encoded_expr: str) -> str:
    """Return a SQL expression that reverses ``encode_folder_name``."""
    return f"url_decode(replace({encoded_expr}, '~', '%'))"
