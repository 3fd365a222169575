"""Maintain an explanation table over a sliding window of recent errors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from whytable.cluster import persisted
from whytable.functions.sql_text import array_literal, quote_identifiers
from whytable.operators.fitting import Fit, find_cheapest_removal, bic_penalty
from whytable.operators.inputs import prepare_input
from whytable.operators.learning import Learner
from whytable.operators.outcomes import labelled_predictions
from whytable.operators.search import SampledSearch
from whytable.operators.table import PatternTable, union_pattern_tables
from whytable.operators.training import TrainingData
from whytable.sources.batch_tables import (
    BATCH_COLUMN,
    NUM_PARTITIONS,
    BatchTable,
    EventLog,
    partition_expr,
)
from whytable.streaming.job import StreamJob
from whytable.streaming.verdicts import LatestLabels

# Cap event time at arrival time and ignore future timestamps, so bad dates cannot stall the window.
_CLAMPED_EVENT_TIME = "least(predicted_at, received_at)"
_IS_NOT_FUTURE = f"{_CLAMPED_EVENT_TIME} < now() + INTERVAL 1 DAY"


class EvolvingExplanation(StreamJob):
    """Maintains a table of ``size`` patterns fitted to the errors of the last ``days`` days.

    Consumes the prediction log and annotation streams, starting from ``patterns``. Each batch
    relabels the recent predictions to pick up late and corrected labels. The table is refitted,
    and its least useful pattern is swapped for the best candidate up to ``max_swaps`` times. A swap
    must reduce the loss by more than the BIC penalty, which prevents churn caused by noise.

    The window ends at ``as_of``, the latest valid event time. Predictions are partitioned by day
    and labels are deduplicated to the latest per photo, so a batch avoids a full history scan.

    Each batch writes a full snapshot with each pattern's ``change``: ``kept``, ``admitted`` or
    ``retired``. Together these versions form a changelog. Pattern ids are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: DataFrame,
        features: Sequence[str],
        size: int = 10,
        days: int = 28,
        max_swaps: int = 2,
        learner: Learner = Learner(SampledSearch(prefer="high")),
    ):
        super().__init__(spark, folder)
        self._start = PatternTable.from_frame(patterns, features)
        self._features = features
        self._size = size
        self._days = days
        self._max_swaps = max_swaps
        self._learner = learner
        self.versions = BatchTable(spark, f"{folder}/versions")

    def prepare(self, log: DataFrame, annotations: DataFrame) -> DataFrame:
        time_cols = ("predicted_at", "received_at")
        predictions = log.filter("pred IN (0, 1)").select(
            "prediction_id",
            "photo_id",
            *time_cols,
            *quote_identifiers(self._features),
            "pred",
        )
        labels = annotations.filter("label IN (0, 1)").select(
            "annotation_id", "photo_id", "annotated_at", "label"
        )
        return predictions.unionByName(labels, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        labels = LatestLabels(
            f"{self.folder}/verdicts", batch.dropna(subset="label"), batch_id
        )
        predictions = batch.dropna(subset="pred").drop(
            "annotation_id", "annotated_at", "label"
        )
        new_events = predictions.selectExpr(
            "*", partition_expr("unix_date(date(predicted_at))")
        )
        log = EventLog(self.spark, f"{self.folder}/predictions", new_events.schema)
        log.append(new_events, batch_id)

        event_times = new_events.filter(_IS_NOT_FUTURE).selectExpr(
            f"{_CLAMPED_EVENT_TIME} AS as_of", "-1L AS last_id"
        )
        table = self._start
        previous = self.versions.newest(before=batch_id)
        if previous is not None:
            event_times = event_times.union(previous.select(event_times.columns))
            table = PatternTable.from_frame(
                previous.filter("change != 'retired'"), self._features
            )
        as_of, last_id = event_times.selectExpr(
            "max(as_of)", "coalesce(max(last_id), -1)"
        ).first()

        time_type = event_times.schema["as_of"].dataType
        window_end = f"{array_literal([as_of], time_type)}[0]"
        recent_events = log.read(self._days_before(as_of)).filter(
            f"predicted_at > {window_end} - INTERVAL {self._days} DAYS AND predicted_at <= {window_end}"
        )
        labelled = labelled_predictions(
            recent_events, labels.of(recent_events), self._features
        )
        training_df = prepare_input(
            labelled, id_col="prediction_id", features=self._features
        )
        with persisted(training_df), TrainingData(training_df, self._features) as data:
            before, after = self._revise(data, replace(table, last_id=last_id))

        key_schema = (
            StructType()
            .add("as_of", time_type)
            .add("change", "string")
            .add("kl", "double")
        )
        key_schema.add("last_id", "long")
        changes = _changes(before.table, after.table)
        summary = after.loss, after.table.last_id
        keyed_tables = [
            ((as_of, change, *summary), subset) for change, subset in changes
        ]
        columns = [
            "pattern_id",
            *self._features,
            "support",
            "observation",
            "multiplier",
            "gain",
        ]
        self.versions.write(
            union_pattern_tables(self.spark, keyed_tables, key_schema, columns),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return all versions of the table, with ``is_current`` marking the active patterns."""
        batch_ids = self.versions.batches()
        return self.versions.read(batch_ids).selectExpr(
            f"{BATCH_COLUMN} AS version",
            f"* EXCEPT ({BATCH_COLUMN}, last_id)",
            f"{BATCH_COLUMN} = {batch_ids[-1]} AND change != 'retired' AS is_current",
        )

    def _days_before(self, as_of: datetime | None) -> set[int]:
        """Return the log partitions that may overlap the window in any time zone."""
        if as_of is None:
            return set()
        end_day = (as_of.date() - date(1970, 1, 1)).days
        return {
            day % NUM_PARTITIONS for day in range(end_day - self._days - 1, end_day + 2)
        }

    def _revise(self, data: TrainingData, table: PatternTable) -> tuple[Fit, Fit]:
        """Refit the table and return the fits before and after adding and removing patterns."""
        (refitted,) = self._learner.fit(data, [table])
        if not refitted.segments.rows:
            return refitted, refitted
        propose = self._learner.search.proposer(data)
        fit = refitted
        if not len(table):
            (fit,) = self._learner.fit(data, [PatternTable.root(table.fields)])
        for _ in range(max(self._max_swaps, self._size - len(fit.table))):
            (candidate,) = propose([fit])
            if candidate is None:
                break
            candidate_fit = self._cut_to_size(
                data, *self._learner.fit(data, [fit.table.plus(candidate)])
            )
            is_swap = len(fit.table) == self._size
            if is_swap and fit.loss - candidate_fit.loss <= bic_penalty(
                fit.segments.rows
            ):
                break
            fit = candidate_fit
        return refitted, self._cut_to_size(data, fit)

    def _cut_to_size(self, data: TrainingData, fit: Fit) -> Fit:
        """Prune the least useful patterns from a table that exceeds the size limit."""
        table, multipliers = fit.table, fit.table.multipliers
        active = np.ones(len(table), dtype=bool)
        while active.sum() > self._size and (
            removal := find_cheapest_removal(table, fit.segments, multipliers, active)
        ):
            index, multipliers = removal
            active[index] = False
        if active.all():
            return fit
        active_patterns = (
            replace(pattern, multiplier=float(multiplier))
            for pattern, multiplier, is_active in zip(
                table.patterns, multipliers, active
            )
            if is_active
        )
        return self._learner.fit(data, [table.with_patterns(active_patterns)])[0]


def _changes(
    before: PatternTable, after: PatternTable
) -> list[tuple[str, PatternTable]]:
    old_ids, new_ids = (
        {pattern.pattern_id for pattern in table.patterns} for table in (before, after)
    )
    groups = (
        ("kept", after, old_ids),
        ("admitted", after, new_ids - old_ids),
        ("retired", before, old_ids - new_ids),
    )
    return [
        (change, table.with_patterns(p for p in table.patterns if p.pattern_id in ids))
        for change, table, ids in groups
    ]
