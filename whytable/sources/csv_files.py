"""Read and write CSV exports. Values stay strings, so ``1`` and ``01`` are different codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.functions.csv_fields import is_data_line, parse_fields
from whytable.functions.sql_text import text
from whytable.sources.folders import encode_folder_name, glob_paths, decode_folder_name

# Restored exports are split into parts so that no single task reads or writes a huge file. Within
# these limits, the part size targets a few parts per core.
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 4_000_000

_EXPORT_COLUMN = "restored_export"

# Encoding can expand each byte to three characters in a folder name. Long file names are replaced
# by their hash, and the mapping is stored in an alias table that export scans ignore.
_IS_LONG_NAME = "octet_length(file_name) > 64"
_ALIAS_EXPR = "'sha256-' || sha2(file_name, 256)"
_ALIAS_TABLE_PATH = "_aliases/table"


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file with a header, or a folder of such files recursively.

    Columns are strings unless a schema is given. The read fails if headers differ between files.
    """
    try:
        return spark.read.csv(
            path,
            schema,
            header=True,
            escape='"',
            enforceSchema=False,
            recursiveFileLookup=True,
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise ValueError(f"there are no CSV files in {path}") from error
        raise


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the exports under a folder as ``file_name`` and ``content``."""
    return _with_file_name(spark.read.text(folder, recursiveFileLookup=True), folder)


def stream_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they land, with the same schema as ``read_export_lines``.

    Hashed file names are resolved only for exports restored before this call.
    """
    return _with_file_name(
        spark.readStream.text(folder, recursiveFileLookup=True), folder
    )


def split_export_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse data lines, adding a string column per header field (null if empty or missing)."""
    data_lines = lines.filter(is_data_line("content", header))
    return data_lines.selectExpr(
        "*", f"inline(array({parse_fields('content', header)}))"
    )


def restore_exports(
    lines: DataFrame, header: Sequence[str], folder: str, mode: str = "append"
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``content``) to a folder as CSV files.

    Each export is split into parts that start with the header and are sorted by line number. Parts
    are written to ``restored_export=<part>-<file_name>``. File names may be of any length and
    contain any characters.
    """
    header_line = text(",".join(header))
    line_count, has_long_names = lines.selectExpr(
        "count(*)", f"any({_IS_LONG_NAME})"
    ).first()
    target_size = line_count // (4 * lines.sparkSession.sparkContext.defaultParallelism)
    lines_per_part = min(max(target_size, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
    name_expr = f"if({_IS_LONG_NAME}, {_ALIAS_EXPR}, {encode_folder_name('file_name')})"
    part_expr = f"concat(abs(line_no div {lines_per_part}), '-', {name_expr})"
    keyed_lines = lines.selectExpr(
        f"{part_expr} AS {_EXPORT_COLUMN}", "line_no", "content"
    )
    headers = (
        keyed_lines.select(_EXPORT_COLUMN)
        .distinct()
        .selectExpr("*", "NULL", header_line)
    )
    (
        keyed_lines.filter(f"content != {header_line}")
        .union(headers)
        .repartition(_EXPORT_COLUMN)
        .sortWithinPartitions(_EXPORT_COLUMN, "line_no")
        .drop("line_no")
        .write.partitionBy(_EXPORT_COLUMN)
        .mode(mode)
        .text(folder)
    )
    if has_long_names:
        long_names = lines.filter(_IS_LONG_NAME).select("file_name").distinct()
        aliases = long_names.selectExpr(
            f"{_ALIAS_EXPR} AS alias", "file_name AS full_name"
        )
        aliases.write.parquet(f"{folder}/{_ALIAS_TABLE_PATH}", "append")


def _with_file_name(lines: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name``: the original name for a restored export, otherwise the source file's."""
    path = "_metadata.file_path"
    restored_name = decode_folder_name(
        f"regexp_extract({path}, '/{_EXPORT_COLUMN}=[0-9]+-([^/]*)/', 1)"
    )
    base_name = f"url_decode(replace(substring_index({path}, '/', -1), '+', '%2B'))"
    name_expr = (
        f"if(contains({path}, '/{_EXPORT_COLUMN}='), {restored_name}, {base_name})"
    )
    named_lines = lines.selectExpr(f"{name_expr} AS file_name", "value AS content")
    spark = lines.sparkSession
    alias_paths = glob_paths(spark, folder, _ALIAS_TABLE_PATH) + glob_paths(
        spark, folder, f"*/{_ALIAS_TABLE_PATH}"
    )
    if not alias_paths:
        return named_lines
    aliases = (
        spark.read.parquet(*alias_paths)
        .distinct()
        .withColumnRenamed("alias", "file_name")
    )
    return named_lines.join(aliases, "file_name", "left").selectExpr(
        "coalesce(full_name, file_name) AS file_name", "content"
    )
