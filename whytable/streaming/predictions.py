"""Streaming jobs on the prediction log. Each deduplicates on ``prediction_id``, with no watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whytable.columns import COUNT_COLUMNS
from whytable.functions.calendar import week_start
from whytable.functions.patterns import constants
from whytable.functions.sql_text import quote_identifiers
from whytable.operators.candidates import gain_order, score_candidates
from whytable.operators.lattice import roll_up_short_ancestors
from whytable.operators.matching import create_matcher, with_estimate
from whytable.operators.relational import aggregate, count_outcomes, top_k
from whytable.sources.batch_tables import BATCH_COLUMN, BatchTable, UpsertTable
from whytable.streaming.job import StreamJob


class PredictionScoring(StreamJob):
    """Appends each prediction with its error probability ``q``, estimated by the pattern table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: DataFrame,
        features: Sequence[str],
    ):
        super().__init__(spark, folder)
        self._matcher = create_matcher(patterns, features)
        self.scored = BatchTable(spark, f"{folder}/scored")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_stream(
            stream, "photo_id", *quote_identifiers(self._matcher.features)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._matcher.score(batch).select(
            "prediction_id", "photo_id", "matched", "q"
        )
        self.scored.write(scored, batch_id)

    def result(self) -> DataFrame:
        return self.scored.read().drop(BATCH_COLUMN)


class DailyTraffic(StreamJob):
    """Aggregates prediction counts and expected errors by event date and pattern.

    Predictions received more than ``late_hours`` after their event time count only as ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: DataFrame,
        features: Sequence[str],
        late_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self._matcher = create_matcher(patterns, features)
        self._late_hours = late_hours
        self.traffic = UpsertTable(
            spark, f"{folder}/traffic", ["event_day", "pattern_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_stream(
            stream,
            *quote_identifiers(self._matcher.features),
            "date(predicted_at) AS event_day",
            f"received_at > predicted_at + INTERVAL {self._late_hours} HOURS AS _late",
            "int(pred <=> 1) AS p",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        segments = with_estimate(self._matcher.segments(batch, ["event_day", "_late"]))
        increments = aggregate(
            segments.selectExpr("*", "explode(_matches.pattern_id) AS pattern_id"),
            ["event_day", "pattern_id"],
            "sum(if(_late, 0, support)) AS on_time",
            "sum(if(_late, support, 0)) AS late",
            "sum(if(_late, 0, sum_p)) AS flagged",
            "sum(if(_late, 0D, support * q)) AS expected_errors",
        )
        self.traffic.accumulate(increments, batch_id)

    def result(self) -> DataFrame:
        return self.traffic.read()


class WeeklyTopPattern(StreamJob):
    """Publishes each week's short pattern whose flag rate deviates most from the weekly baseline.

    Counts for all short patterns are stored by week, so a late prediction updates only its week.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str],
        max_constants: int = 2,
    ):
        super().__init__(spark, folder)
        self._features = features
        self._max_constants = max_constants
        self.counts = UpsertTable(spark, f"{folder}/counts", ["week_start", *features])
        self.leaders = UpsertTable(spark, f"{folder}/leaders", ["week_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_stream(
            stream.filter("pred IN (0, 1)"),
            *quote_identifiers(self._features),
            f"{week_start('predicted_at')} AS week_start",
            "pred AS p",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        features = self._features
        week_key = ["week_start"]
        cells = count_outcomes(batch, [*week_key, *features])
        increments = roll_up_short_ancestors(
            cells, features, COUNT_COLUMNS, week_key, self._max_constants
        )
        updated_counts = self.counts.accumulate(increments, batch_id)

        is_root = f"{constants(quote_identifiers(features))} = 0"
        baseline_rates = updated_counts.filter(
            f"{is_root} AND sum_p > 0 AND sum_p < support"
        ).selectExpr("week_start", "sum_p / support AS _rate")
        candidates = (
            self.counts.read(before=batch_id + 1, matching=baseline_rates)
            .filter(f"NOT {is_root}")
            .join(baseline_rates, week_key)
            .selectExpr("*", "support * _rate AS sum_q")
        )
        top_patterns = top_k(
            score_candidates(candidates), gain_order(features), 1, week_key
        )
        columns = quote_identifiers(
            [*week_key, *features, "support", "observation", "gain"]
        )
        self.leaders.upsert(top_patterns.select(*columns), batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read()


def _deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    return stream.selectExpr("prediction_id", *columns).dropDuplicates(
        ["prediction_id"]
    )
