"""Jobs that update a pattern table's statistics or multipliers as labelled rows arrive.

State is one count per segment, so it does not grow with the stream. Input streams must have the
schema produced by ``prepare_input``. State is tied to a specific list of patterns, so use a new
folder when the list changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import persisted
from whytable.functions.sql_text import number
from whytable.operators.bitmap import Signature
from whytable.operators.fitting import FITTED_COLUMNS, THRESHOLD, fit_table
from whytable.operators.matching import create_matcher, with_estimate
from whytable.operators.relational import count_outcomes
from whytable.operators.scoring import with_divergence, sum_by_pattern
from whytable.operators.segments import decode_segments, load_segments
from whytable.operators.table import PatternTable
from whytable.sources.batch_tables import BatchTable
from whytable.streaming.job import StreamJob

# This many patterns produce at most 65,536 segments, which fit in a single state partition.
_SHORT_TABLE = 16


class RunningPatternStats(StreamJob):
    """Publishes each pattern's fit error over all rows so far, with a ``needs_refit`` flag."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: DataFrame,
        features: Sequence[str],
        threshold: float = THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._matcher = create_matcher(patterns, features)
        self._threshold = threshold
        self.state_partitions = 1 if patterns.count() <= _SHORT_TABLE else None
        self.statistics = BatchTable(spark, f"{folder}/statistics")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_outcomes(self._matcher.tag(stream), self._matcher.keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stats = with_divergence(
            sum_by_pattern(with_estimate(self._matcher.resolve(batch)))
        )
        needs_refit = f"diff > {number(self._threshold)} AS needs_refit"
        self.statistics.write(
            stats.selectExpr("* EXCEPT (multiplier)", needs_refit), batch_id
        )

    def result(self) -> DataFrame:
        return self.statistics.newest()


class ContinuousRefit(StreamJob):
    """Refits the pattern table to all rows so far and saves a new version after each batch."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: DataFrame,
        features: Sequence[str],
        threshold: float = THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._start = PatternTable.from_frame(patterns, features)
        self._signature = Signature(self._start.fields, [self._start.values])
        self._threshold = threshold
        self.state_partitions = 1 if len(self._start) <= _SHORT_TABLE else None
        self.versions = BatchTable(spark, f"{folder}/patterns")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_outcomes(self._signature.tag(stream), self._signature.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        table = self._start
        previous = self.versions.newest(before=batch_id)
        if previous is not None:
            table = PatternTable.from_frame(previous, table.fields.names)
        # count() evaluates every state partition, which is required for the state store to commit.
        with persisted(batch):
            batch.count()
            segments = load_segments(
                decode_segments(batch, self._signature), len(table)
            )
        fitted = fit_table(table, segments, self._threshold).table
        self.versions.write(fitted.to_frame(self.spark, FITTED_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.versions.newest()
