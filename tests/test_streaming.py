"""Streaming fault tolerance: out-of-order arrivals, duplicates across batches, and crashes."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import BruteForceDataset
from tests.made_up_tables import START_TIME
from tests.support import collect_as_dicts, assert_same_rows, run_sql
from whytable import prepare_input
from whytable.plans import streams, streams_sql
from whytable.plans.loading_sql import USABLE_OBSERVATIONS
from whytable.sources.csv_files import stream_export_lines
from whytable.sources.tables import FEATURES, Tables
from whytable.streaming.backfill import backfill
from whytable.streaming.evolving import EvolvingExplanation
from whytable.streaming.ingest import ExportIngestion
from whytable.streaming.observations import ContinuousRefit, RunningPatternStats
from whytable.streaming.predictions import (
    DailyTraffic,
    PredictionScoring,
    WeeklyTopPattern,
)
from whytable.streaming.verdicts import ErrorCounts, VerdictPairing


def run_to_completion(job, *sources):
    job.start(*sources, state_partitions=2).awaitTermination()


def crash_before_commit(job, *sources):
    """Inject a failure after the job writes its next micro-batch but before Spark commits it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("a made-up crash")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_to_completion(job, *sources)
    job.process = original_process


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Stream tables in two random halves, crash once in the second, and return the result."""

    def run(job, *table_names, transform=lambda stream_df: stream_df):
        sources = []
        for name in table_names:
            (tmp_path / name).mkdir()
            reader = spark.readStream.schema(Tables(spark, awkward_dir)[name].schema)
            sources.append(transform(reader.parquet(str(tmp_path / name))))
        for half in (0, 1):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                order = random.Random(name).sample(range(len(table)), len(table))
                pq.write_table(
                    table.take(order[half::2]), tmp_path / name / f"{half}.parquet"
                )
            if half:
                crash_before_commit(job, *sources)
            run_to_completion(job, *sources)
        return collect_as_dicts(job.result())

    return run


@pytest.fixture
def place(spark, tmp_path):
    return spark, str(tmp_path / "job")


@pytest.fixture
def deployed(spark, awkward_dir):
    return Tables(spark, awkward_dir)["deployed_patterns"]


def test_scoring(run_roughly, place, deployed, awkward_dir):
    result = run_roughly(
        PredictionScoring(*place, deployed, FEATURES), "prediction_log"
    )
    assert_same_rows(result, run_sql(awkward_dir, streams_sql.STREAM_SCORE_PREDICTIONS))


def test_daily_traffic(run_roughly, place, deployed, awkward_dir):
    result = run_roughly(DailyTraffic(*place, deployed, FEATURES), "prediction_log")
    assert_same_rows(
        result, run_sql(awkward_dir, streams_sql.STREAM_DAILY_PATTERN_TRAFFIC)
    )


def test_weekly_top_pattern(run_roughly, place, awkward_dir):
    result = run_roughly(WeeklyTopPattern(*place, FEATURES), "prediction_log")
    assert_same_rows(
        result, run_sql(awkward_dir, streams_sql.STREAM_WEEKLY_TOP_PATTERN)
    )


def test_running_stats(run_roughly, place, deployed, awkward_dir):
    job = RunningPatternStats(*place, deployed, FEATURES)
    result = run_roughly(job, "observations", transform=prepare_input)
    assert_same_rows(result, run_sql(awkward_dir, streams_sql.STREAM_PATTERN_STATS))
    assert job.statistics.batches() == [0, 1]


def test_continuous_refit(run_roughly, place, deployed, awkward_dir):
    job = ContinuousRefit(*place, deployed, FEATURES)
    result = run_roughly(job, "observations", transform=prepare_input)
    reference = BruteForceDataset(run_sql(awkward_dir, USABLE_OBSERVATIONS), FEATURES)
    q = reference.estimates(reference.model_of(result))
    for row in result:
        assert row["support"] == reference.cover(reference.pattern_of(row)).sum()
        assert reference.misfit(reference.pattern_of(row), q) <= 1
    assert job.versions.batches() == [0, 1]


@pytest.mark.parametrize(
    "job, kind",
    [
        (streams.stream_ingest_csv, ExportIngestion),
        (streams.stream_join_annotations, VerdictPairing),
        (streams.stream_upsert_error_counts, ErrorCounts),
    ],
)
def test_rerun_resumes_crashed_job(
    spark, awkward_dir, tmp_path, monkeypatch, job, kind
):
    original_process, batch_ids = kind.process, []

    def crash_once(self, batch_df, batch_id):
        batch_ids.append(batch_id)
        original_process(self, batch_df, batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("a made-up crash")

    monkeypatch.setattr(kind, "process", crash_once)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, awkward_dir, str(tmp_path))
    result = collect_as_dicts(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        result, run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    )
    # There are so few export files that the last input batch is empty.
    assert batch_ids == ([0, 1, 1] if kind is ExportIngestion else [0, 1, 1, 2])


def test_prediction_label_join(run_roughly, place, awkward_dir):
    result = run_roughly(VerdictPairing(*place), "prediction_log", "annotations")
    assert_same_rows(result, run_sql(awkward_dir, streams_sql.STREAM_JOIN_ANNOTATIONS))


def test_error_counts(spark, run_roughly, place, awkward_dir):
    job = ErrorCounts(*place, Tables(spark, awkward_dir)["prediction_log"], FEATURES)
    result = run_roughly(job, "annotations")
    assert_same_rows(
        result, run_sql(awkward_dir, streams_sql.STREAM_UPSERT_ERROR_COUNTS)
    )


def test_ingestion(spark, place, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = ExportIngestion(*place, ["id", "target"])
    lines_df = stream_export_lines(spark, str(landing))
    # The files deliberately include malformed records.
    (landing / "a.csv").write_text("id,target\n1,1\n1,1\n\n2,yes\n")
    run_to_completion(job, lines_df)
    (landing / "b.csv").write_text("id,target\n,1\n3,0\n")
    crash_before_commit(job, lines_df)
    run_to_completion(job, lines_df)
    assert sorted(job.result().collect()) == [("a.csv", 2, 1, 2), ("b.csv", 1, 1, 0)]
    assert sorted(row.content for row in job.quarantine.read().collect()) == [
        ",1",
        "2,yes",
    ]


def create_camera_events(spark, events):
    """Build a prediction log with ``pred = 0`` and its annotations.

    Each event is (photo id, camera, prediction day, annotation day, label).
    """
    predictions, annotations = [], []
    for i, (photo_id, camera, predicted_at, annotated_at, label) in enumerate(events):
        predicted_at, annotated_at = (
            START_TIME + timedelta(days=days) for days in (predicted_at, annotated_at)
        )
        prediction = {
            "prediction_id": photo_id,
            "photo_id": photo_id,
            "camera": camera,
            "pred": 0,
        }
        predictions.append(
            prediction
            | {
                "predicted_at": predicted_at,
                "received_at": min(predicted_at, annotated_at),
            }
        )
        annotations.append(
            {
                "annotation_id": i,
                "photo_id": photo_id,
                "annotated_at": annotated_at,
                "label": label,
            }
        )
    return [
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (predictions, annotations)
    ]


def first_time(file):
    return pq.ParquetFile(file).read()["happened_at"][0].as_py()


def test_label_join_prunes_partitions_outside_time_range(spark, place, tmp_path):
    job = VerdictPairing(*place)
    old_events = [(day, 0, day, day + 1, 1) for day in (0, 100, 200)]
    job.process(job.prepare(*create_camera_events(spark, old_events)), 0)
    files = sorted(tmp_path.glob("job/events/*/*/*.parquet"), key=first_time)
    # Corrupt the middle file so that the job fails if it reads it.
    files[len(files) // 2].write_text("torn")
    log_df, labels_df = create_camera_events(
        spark, [*old_events, (0, 0, 0, 2, 0), (200, 0, 200, 202, 0)]
    )
    job.process(job.prepare(log_df.limit(0), labels_df.filter("label = 0")), 1)
    assert sorted(row.photo_id for row in job.result().collect()) == [
        0,
        0,
        100,
        200,
        200,
    ]


def test_evolving_explanation_applies_corrections_and_ignores_future_dates(
    spark, place
):
    initial_df = spark.sql(
        "SELECT 0L AS pattern_id, bigint(NULL) AS camera, 0D AS multiplier"
    )
    job = EvolvingExplanation(*place, initial_df, ["camera"], size=1, max_swaps=0)
    events = [(photo_id, 0, photo_id, photo_id + 1, 1) for photo_id in range(4)]
    events += [
        (8, 0, 30_000, 2, 1),
        (9, 0, 30_000, 30_000, 1),
        (0, 0, 0, 5, 0),
        (1, 0, 1, 1, 0),
    ]
    log_df, labels_df = create_camera_events(spark, events)
    job.process(job.prepare(log_df, labels_df.filter("label = 1")), 0)
    job.process(job.prepare(log_df.limit(0), labels_df.filter("label = 0")), 1)
    versions = (
        job.result().select("version", "as_of", "support", "observation").collect()
    )
    as_of = (START_TIME + timedelta(days=3)).replace(tzinfo=None)
    assert sorted(versions) == [(0, as_of, 4, 1), (1, as_of, 4, 0.75)]


def test_evolving_explanation_tracks_error_drift(spark, place, monkeypatch):
    """A new camera fails every 30 days. The highest pattern id retires first; one batch crashes."""
    rng, events = random.Random(3), []
    for photo_id in range(2700):
        camera = rng.randrange(5)
        is_error = int(rng.random() < (0.7 if camera == photo_id // 900 else 0.05))
        events.append((photo_id, camera, photo_id / 30, photo_id / 30 + 2, is_error))
    sources = [
        *zip(create_camera_events(spark, events), ["predicted_at", "annotated_at"])
    ]
    initial_df = spark.sql(
        "VALUES (0L, NULL, 0D), (1L, 0L, 0D), (7L, 99L, 0D) AS t(pattern_id, camera, multiplier)"
    )

    crashing_job, job = (
        EvolvingExplanation(*place, initial_df, ["camera"], size=2) for _ in range(2)
    )

    def crash_on_second_batch(batch_df, batch_id):
        job.process(batch_df, batch_id)
        assert batch_id == 0, "a made-up crash"

    monkeypatch.setattr(crashing_job, "process", crash_on_second_batch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        backfill(crashing_job, *sources)
    history_df = backfill(job, *sources)
    changes_df = history_df.select(
        "version", "pattern_id", "camera", "change", "is_current"
    )
    # Id 8 was assigned to a candidate that was evaluated and rejected in the first batch.
    assert sorted(changes_df.filter("pattern_id > 0").collect()) == [
        (0, 1, 0, "kept", False),
        (0, 7, 99, "retired", False),
        (1, 1, 0, "retired", False),
        (1, 9, 1, "admitted", False),
        (2, 9, 1, "retired", False),
        (2, 10, 2, "admitted", True),
    ]


def test_evolving_explanation_history_is_consistent_across_versions(spark, data_dir):
    history = streams.stream_evolving_explanation(spark, data_dir).collect()
    active_ids = {
        row["pattern_id"] for row in run_sql(data_dir, "FROM deployed_patterns")
    }
    for version in sorted({row.version for row in history}):
        version_rows = [row for row in history if row.version == version]
        assert {
            row.pattern_id for row in version_rows if row.change != "admitted"
        } == active_ids
        active_ids = {row.pattern_id for row in version_rows if row.change != "retired"}
    assert {row.pattern_id for row in history if row.is_current} == active_ids
    if run_sql(data_dir, "FROM annotations"):
        assert len(active_ids) == 10
        assert all(row.support > 0 for row in history if row.change == "admitted")
        assert max(row.support for row in history if row.is_current) > 0
