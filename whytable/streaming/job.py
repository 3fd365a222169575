"""Base class for streaming jobs, covering startup, state store settings and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from whytable.cluster import create_small_df, temporary_settings

# Duplicates can arrive arbitrarily late, so deduplication state never expires and is kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query with idempotent micro-batch writes.

    Spark replays at most the last batch after a restart, so every row is applied exactly once.
    """

    output_mode = "append"

    # Set by jobs whose state size is bounded regardless of how long the stream runs.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, with an optional ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes the available data and stops. ``state_partitions``
        is fixed on the first start. It defaults to the job's setting, falling back to the session's
        shuffle partitions.
        """
        conf = self.spark.conf
        settings = {key: conf.get(key, value) for key, value in _STATE_SETTINGS.items()}
        if state_partitions := state_partitions or self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process_adaptively)
        )
        with temporary_settings(self.spark, settings):
            return writer.start()

    def _process_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables adaptive query execution, which skewed joins need.
        # A union inherits the session of its left side, so this rebinds the batch to self.spark.
        self.process(
            create_small_df(self.spark, [], batch.schema).limit(0).union(batch),
            batch_id,
        )
