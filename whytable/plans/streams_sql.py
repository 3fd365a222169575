"""DuckDB reference queries for the ``streams`` jobs' final results, regardless of arrival order."""

from whytable.plans.shared_sql import (
    GAIN_ORDER,
    FEATURE_COLUMNS,
    CONSTANT_COUNT,
    LABELLED,
    MEASURES,
    PREDICTIONS,
    SCORED,
    SPLIT_LINES,
    all_patterns,
    divergence,
    matches,
    scored,
)

STREAM_INGEST_CSV = f"""
SELECT file_name, count(*) FILTER (usable) AS accepted,
       count(*) FILTER (usable IS NOT TRUE) AS rejected,
       count(*) FILTER (usable AND fields[9] = '1') AS positives
FROM (SELECT *, fields[1] <> '' AND fields[9] IN ('0', '1') AS usable FROM {SPLIT_LINES})
GROUP BY file_name"""

STREAM_SCORE_PREDICTIONS = (
    f"SELECT prediction_id, photo_id, matched, q FROM {scored(PREDICTIONS)}"
)

STREAM_DAILY_PATTERN_TRAFFIC = f"""
SELECT predicted_at::date AS event_day, pattern_id,
       count(*) FILTER (timely) AS on_time, count(*) FILTER (NOT timely) AS late,
       count(*) FILTER (timely AND pred = 1) AS flagged,
       coalesce(sum(q) FILTER (timely), 0) AS expected_errors
FROM (SELECT *, received_at <= predicted_at + INTERVAL 24 HOUR AS timely
      FROM {scored(PREDICTIONS)}) r
JOIN deployed_patterns m ON {matches("m", "r")}
GROUP BY ALL"""

_WEEKLY_ROWS = f"""(
    SELECT *, pred AS p, date_trunc('week', predicted_at)::date AS week_start,
           avg(pred) OVER (PARTITION BY date_trunc('week', predicted_at)) AS q
    FROM {PREDICTIONS} WHERE pred IN (0, 1))"""

STREAM_WEEKLY_TOP_PATTERN = f"""
SELECT week_start, {FEATURE_COLUMNS}, support, observation, {divergence()} AS gain
FROM {all_patterns(_WEEKLY_ROWS, by="week_start,")}
WHERE {CONSTANT_COUNT} IN (1, 2) AND estimate NOT IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY {GAIN_ORDER}) = 1"""

STREAM_PATTERN_STATS = f"""
SELECT *, {divergence()} AS diff, diff > 1 AS needs_refit FROM (
    SELECT pattern_id, {MEASURES}
    FROM {SCORED} r JOIN deployed_patterns m ON {matches("m", "r")} GROUP BY ALL)"""

STREAM_JOIN_ANNOTATIONS = """
SELECT DISTINCT prediction_id, annotation_id, photo_id,
       (pred = 1 AND label = 0)::int AS fp, (pred = 0 AND label = 1)::int AS fn
FROM prediction_log JOIN annotations USING (photo_id)
WHERE pred IN (0, 1) AND label IN (0, 1)
  AND annotated_at BETWEEN predicted_at AND predicted_at + INTERVAL 168 HOUR"""

STREAM_UPSERT_ERROR_COUNTS = f"""
SELECT {FEATURE_COLUMNS}, count(*) AS labelled, sum(fp)::bigint AS fp, sum(fn)::bigint AS fn
FROM {LABELLED} GROUP BY ALL"""
