"""Save and load explanation tables and their reports.

Models are stored as Parquet. CSV is only for human-readable reports, because it cannot distinguish
an empty constant from a wildcard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.functions.sql_text import quote_identifier, text
from whytable.sources.folders import encode_folder_name
from whytable.sources.tables import overwrite_table

_REPORT_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Longer folder names are truncated and given a hash suffix, as file systems allow 255 characters.
_MAX_NAME_LENGTH = 120


def save_patterns(patterns: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite ``<name>.parquet`` and read it back. Skip the write if ``name`` is empty."""
    return overwrite_table(patterns, out_dir, name) if name else patterns


def load_patterns(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a table written by ``save_patterns``."""
    return spark.read.parquet(f"{out_dir}/{name}.parquet")


def export_csv(patterns: DataFrame, out_dir: str, name: str) -> None:
    """Overwrite ``<name>.csv`` with a report: one file, with a header, sorted by ``pattern_id``."""
    sorted_patterns = patterns.repartition(1).sortWithinPartitions("pattern_id")
    sorted_patterns.write.csv(
        f"{out_dir}/{name}.csv", mode="overwrite", **_REPORT_FORMAT
    )


def read_report(
    spark: SparkSession, out_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a report written by ``export_csv``."""
    return spark.read.csv(
        f"{out_dir}/{name}.csv", schema, multiLine=True, lineSep="\n", **_REPORT_FORMAT
    )


def save_named_tables(df: DataFrame, folder: str, name_column: str) -> DataFrame:
    """Write one Parquet table per value of ``name_column`` and return all rows in the folder.

    A single job writes all tables. Dynamic partition overwrite replaces only those named in ``df``.
    """
    keyed_df = df.selectExpr(
        "*", f"{_table_folder(quote_identifier(name_column))} AS saved_as"
    )
    writer = keyed_df.hint("rebalance", "saved_as").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, mode="overwrite", partitionBy="saved_as")
    return df.sparkSession.read.schema(keyed_df.schema).parquet(folder).drop("saved_as")


def load_named_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table written by ``save_named_tables``, pruning the other partitions."""
    df = spark.read.parquet(folder)
    return df.filter(f"saved_as = {_table_folder(text(name))}").drop("saved_as")


def _table_folder(name_expr: str) -> str:
    encoded = encode_folder_name(name_expr)
    shortened = f"concat(left({encoded}, {_MAX_NAME_LENGTH}), sha2({name_expr}, 256))"
    return f"concat(if(length({encoded}) > {_MAX_NAME_LENGTH}, {shortened}, {encoded}), '.parquet')"
