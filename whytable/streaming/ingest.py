"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from whytable.cluster import persisted
from whytable.operators.relational import sum_by_key
from whytable.sources.batch_tables import BatchTable
from whytable.sources.csv_files import split_export_lines
from whytable.streaming.job import StreamJob

_IS_VALID = "(id IS NOT NULL AND target IN ('0', '1')) <=> true"


class ExportIngestion(StreamJob):
    """Appends lines with an id and a 0/1 target to ``accepted`` and the rest to ``quarantine``.

    Consumes the stream returned by ``sources.csv_files.stream_export_lines``.
    """

    def __init__(self, spark: SparkSession, folder: str, header: Sequence[str]):
        super().__init__(spark, folder)
        self._header = header
        self.accepted = BatchTable(
            spark, f"{folder}/accepted", _string_schema("file_name", *header)
        )
        quarantine_schema = _string_schema("file_name", "content")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return split_export_lines(stream, self._header)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            self.accepted.write(batch.filter(_IS_VALID).drop("content"), batch_id)
            rejected = batch.filter(f"NOT {_IS_VALID}").select("file_name", "content")
            self.quarantine.write(rejected, batch_id)

    def result(self) -> DataFrame:
        """Return per-file line counts: ``accepted``, ``rejected`` and accepted ``positives``."""
        accepted = self.accepted.read().selectExpr(
            "file_name", "1 AS accepted", "0 AS rejected", "int(target) AS positives"
        )
        rejected = self.quarantine.read().selectExpr("file_name", "0", "1", "0")
        return sum_by_key(accepted.union(rejected), ["file_name"], accepted.columns[1:])


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
