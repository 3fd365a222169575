"""Backfill a streaming job from historical data.

The data is split into a few batches. For each batch the job starts, processes the available data
and stops, as it would under a scheduler, so every run after the first resumes from the checkpoint.
Batches are staged in the job's folder, so rerunning an interrupted backfill resumes it, and
rerunning a completed one just returns its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from whytable.functions.sql_text import array_literal, number, quote_identifier
from whytable.sources.batch_tables import BatchTable
from whytable.sources.csv_files import restore_exports, stream_export_lines
from whytable.streaming.job import StreamJob

NUM_BATCHES = 3


def backfill(
    job: StreamJob, *sources: tuple[DataFrame, str], num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Replay historical tables through a streaming job and return its result.

    Each source is a DataFrame and the column that defines its arrival order. All sources are split
    at the same cutoffs, which divide the first source into roughly equal batches.
    """
    spark = job.spark
    cutoffs = _get_arrival_cutoffs(
        *sources[0], num_batches, BatchTable(spark, f"{job.folder}/cuts")
    )
    landing_tables = [
        BatchTable(spark, f"{job.folder}/landing/{i}") for i in range(len(sources))
    ]
    start_batch = max(
        min(len(landing_table.batches()) for landing_table in landing_tables) - 1, 0
    )
    for batch_id, (lower, upper) in list(enumerate(pairwise([None, *cutoffs, None])))[
        start_batch:
    ]:
        streams = []
        for (df, arrival_col), landing_table in zip(sources, landing_tables):
            if batch_id not in landing_table.batches():
                batch = df.filter(
                    _arrival_range_predicate(
                        quote_identifier(arrival_col), lower, upper
                    )
                )
                landing_table.fill(batch_id, batch.write.mode("overwrite").parquet)
            reader = spark.readStream.schema(df.schema)
            streams.append(
                reader.parquet(landing_table.folder, recursiveFileLookup=True)
            )
        job.start(*streams).awaitTermination()
    return job.result()


def backfill_exports(
    job: StreamJob,
    lines: DataFrame,
    header: Sequence[str],
    num_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Backfill a job that reads exports by restoring archived lines as batches of CSV files."""
    landing_table = BatchTable(job.spark, f"{job.folder}/landing")
    for batch_id in range(max(len(landing_table.batches()) - 1, 0), num_batches):
        if batch_id not in landing_table.batches():
            batch = lines.filter(
                f"pmod(xxhash64(file_name), {num_batches}) = {batch_id}"
            )
            landing_table.fill(
                batch_id, partial(restore_exports, batch, header, mode="overwrite")
            )
        job.start(
            stream_export_lines(job.spark, landing_table.folder)
        ).awaitTermination()
    return job.result()


def _get_arrival_cutoffs(
    df: DataFrame, arrival_col: str, num_batches: int, cutoff_table: BatchTable
) -> list[str]:
    """Return approximate arrival quantiles, persisted so a resumed run uses the same cutoffs."""
    if num_batches == 1:
        return []
    if not cutoff_table.batches():
        fractions = ", ".join(number(i / num_batches) for i in range(1, num_batches))
        quantiles = f"percentile_approx({quote_identifier(arrival_col)}, array({fractions}), 99) AS cuts"
        cutoff_table.write(df.selectExpr(quantiles), batch=0)
    (cutoffs,) = cutoff_table.newest().first()
    return [
        f"{array_literal([cutoff], df.schema[arrival_col].dataType)}[0]"
        for cutoff in cutoffs or ()
    ]


def _arrival_range_predicate(
    arrival_col: str, lower: str | None, upper: str | None
) -> str:
    """Return a SQL predicate for arrivals in ``(lower, upper]``. The first range includes nulls."""
    upper_predicate = f"{arrival_col} <= {upper}" if upper else "true"
    if lower is None:
        return f"{arrival_col} IS NULL OR {upper_predicate}"
    return f"{arrival_col} > {lower} AND {upper_predicate}"
