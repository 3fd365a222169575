"""DuckDB reference queries for the ``loading`` jobs."""

from whytable.plans.shared_sql import (
    FEATURE_COLUMNS,
    VALID_OBSERVATIONS,
    LABELLED,
    SPLIT_LINES,
)
from whytable.sources.tables import EXPORT_HEADER

USABLE_OBSERVATIONS = f"SELECT * FROM {VALID_OBSERVATIONS}"

_FIELDS = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(EXPORT_HEADER, 1)
)

READ_OBSERVATION_CSV = f"SELECT file_name, {_FIELDS} FROM {SPLIT_LINES}"

VALIDATE_OBSERVATION_CSV = f"""
WITH formed AS (
    SELECT *, CASE
        WHEN len(fields) <> 9 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
        WHEN false IN [regexp_full_match(f, '(-?[0-9]{{1,9}})?') FOR f IN fields[2:7]]
            THEN 'bad_feature'
        WHEN fields[9] NOT IN ('0', '1') THEN 'bad_target' END AS fault
    FROM {SPLIT_LINES}),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY fault, try_cast(fields[1] AS bigint) ORDER BY file_name, line_no) AS use
    FROM formed)
SELECT file_name, coalesce(fault, if(use > 1, 'repeated_id', 'ok')) AS verdict,
       count(*) AS line_count, min(line_no) AS first_line
FROM numbered GROUP BY ALL"""

DERIVE_OUTCOMES = f"""
SELECT prediction_id, {FEATURE_COLUMNS}, pred, label, fp, fn, fp + fn AS target FROM {LABELLED}"""
