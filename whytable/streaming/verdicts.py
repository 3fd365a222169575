"""Jobs that identify prediction errors as human-annotated labels arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import persisted
from whytable.operators.outcomes import (
    deduplicate_predictions,
    get_latest_labels,
    with_error_flags,
)
from whytable.operators.relational import aggregate, join_many_to_many
from whytable.sources.batch_tables import (
    BATCH_COLUMN,
    BatchTable,
    EventLog,
    UpsertTable,
    filter_partitions,
    partition_expr,
    list_partitions,
)
from whytable.streaming.job import StreamJob

# Partition photos by id range. If ids increase over time, a batch touches only a few partitions.
PHOTO_PARTITION = partition_expr("photo_id div 65536")


class LatestLabels:
    """Stores the latest 0/1 label per photo. The constructor upserts a batch of annotations."""

    def __init__(self, folder: str, annotations: DataFrame, batch_id: int):
        updates = get_latest_labels(annotations).selectExpr(
            "*",
            "if(false, label, NULL) AS replaced",
            f"{batch_id} AS since",
            PHOTO_PARTITION,
        )
        self._table = UpsertTable(
            updates.sparkSession, folder, ["photo_id"], schema=updates.schema
        )
        self._batch_id = batch_id
        photos = annotations.selectExpr("photo_id", PHOTO_PARTITION)
        self.touched_parts = list_partitions(photos)
        existing = self._table.read(batch_id, photos.distinct(), self.touched_parts)
        if existing is not None:
            sort_key = "struct(annotated_at, annotation_id)"
            existing = existing.selectExpr(
                "photo_id", "label AS replaced", f"{sort_key} AS _moment"
            )
            joined = updates.drop("replaced").join(existing, "photo_id", "left")
            updates = joined.filter(f"_moment IS NULL OR {sort_key} > _moment").select(
                updates.columns
            )
        self._written = self._table.upsert(updates, batch_id)

    def changes(self) -> DataFrame:
        """Return the labels this batch inserted or updated, with the old label in ``replaced``."""
        return self._written.filter(f"since = {self._batch_id}")

    def of(self, df: DataFrame) -> DataFrame:
        """Look up the latest labels for the photos in ``df``."""
        photos = df.selectExpr("photo_id", PHOTO_PARTITION)
        return self._table.read(
            self._batch_id + 1, photos.distinct(), list_partitions(photos)
        )


class VerdictPairing(StreamJob):
    """Joins each prediction to every label given to its photo within the following ``hours``.

    Consumes the prediction log and annotation streams. Either side can be arbitrarily late, so a
    watermark could never evict stream-stream join state. Past events are instead partitioned by
    period, and each batch reads only the periods that its events can match.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168):
        super().__init__(spark, folder)
        self._period = f"floor(unix_date(date(happened_at)) / {hours // 24 + 1})"
        self._span = f"INTERVAL {hours} HOURS"
        self.pairs = BatchTable(spark, f"{folder}/pairs")

    def prepare(self, log: DataFrame, annotations: DataFrame) -> DataFrame:
        columns = ("is_verdict", "event_id", "photo_id", "happened_at", "says")
        predictions = log.selectExpr(
            "false", "prediction_id", "photo_id", "predicted_at", "pred"
        )
        labels = annotations.selectExpr(
            "true", "annotation_id", "photo_id", "annotated_at", "label"
        )
        events = predictions.union(labels).toDF(*columns).filter("says IN (0, 1)")
        return events.dropDuplicates(["is_verdict", "event_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(
            batch.selectExpr("*", partition_expr(self._period))
        ) as new_events:
            event_log = EventLog(self.spark, f"{self.folder}/events", new_events.schema)
            event_log.append(new_events, batch_id)
            adjacent_period = f"{self._period} + if(is_verdict, -1, 1)"
            periods = new_events.selectExpr(
                f"explode(array({self._period}, {adjacent_period})) AS period"
            )
            candidate_events = event_log.read(
                list_partitions(periods.selectExpr(partition_expr("period")))
            )
        self.pairs.write(
            self._pair(candidate_events, is_new=f"{BATCH_COLUMN} = {batch_id}"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.pairs.read().drop(BATCH_COLUMN)

    def _pair(self, events: DataFrame, is_new: str) -> DataFrame:
        """Join each label to its photo's predictions from the same or the previous period.

        A pair is emitted by the batch in which its second event arrives, so new predictions join
        to all labels and old predictions only to new labels.
        """
        period = self._period
        event_struct = "struct(event_id, happened_at, says)"
        predictions = events.filter("NOT is_verdict").selectExpr(
            "photo_id",
            f"{period} AS period",
            f"{is_new} AS is_new",
            f"{event_struct} AS made",
        )
        labels = events.filter("is_verdict").selectExpr(
            "photo_id",
            f"explode(array({period} - 1, {period})) AS period",
            f"explode(if({is_new}, array(true, false), array(true))) AS is_new",
            f"{event_struct} AS given",
        )
        in_window = f"given.happened_at BETWEEN made.happened_at AND made.happened_at + {self._span}"
        join_keys = ["photo_id", "period", "is_new"]
        joined = join_many_to_many(predictions, labels, join_keys).filter(in_window)
        pairs = joined.selectExpr(
            "made.event_id AS prediction_id",
            "given.event_id AS annotation_id",
            "photo_id",
            "made.says AS pred",
            "given.says AS label",
        )
        return with_error_flags(pairs).drop("pred", "label")


class ErrorCounts(StreamJob):
    """Maintains ``labelled``, ``fp`` and ``fn`` per feature combination as labels arrive or change.

    Consumes the annotation stream; the prediction log is static. A label is applied only if it is
    newer than the photo's stored label, whose contribution is then retracted, so duplicate
    deliveries need no extra state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, log: DataFrame, features: Sequence[str]
    ):
        super().__init__(spark, folder)
        self._log = log
        self._features = features
        self.counts = UpsertTable(spark, f"{folder}/counts", features)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        labels = LatestLabels(f"{self.folder}/verdicts", batch, batch_id)
        prediction_counts = filter_partitions(
            self._calls_per_photo(), labels.touched_parts
        )
        # Delta per label value: 1 if added, -1 if retracted. Applies to all the photo's predictions.
        label_deltas = labels.changes().selectExpr(
            "photo_id",
            *(
                f"int(label = {v}) - int(replaced <=> {v}) AS _became{v}"
                for v in (0, 1)
            ),
        )
        increments = aggregate(
            prediction_counts.join(
                label_deltas.filter("_became0 != _became1"), "photo_id"
            ),
            self._features,
            "sum((_became0 + _became1) * (_said0 + _said1)) AS labelled",
            "sum(_became0 * _said1) AS fp",
            "sum(_became1 * _said0) AS fn",
        )
        self.counts.accumulate(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _calls_per_photo(self) -> DataFrame:
        """Count 0 and 1 predictions by photo and features. The result is written once and reused."""
        keys = ["photo_id", *self._features]
        predictions = deduplicate_predictions(
            self._log.filter("pred IN (0, 1)"), [*keys, "pred"]
        )
        counts = aggregate(
            predictions, keys, "sum(1 - pred) AS _said0", "sum(pred) AS _said1"
        )
        counts = counts.selectExpr("*", PHOTO_PARTITION)
        table = BatchTable(self.spark, f"{self.folder}/calls", counts.schema)
        return table.newest() if table.batches() else table.write(counts, batch=0)
