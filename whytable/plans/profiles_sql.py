"""DuckDB reference queries for the exact ``profiles`` jobs."""

from whytable.plans.shared_sql import (
    FEATURE_COLUMNS,
    VALID_OBSERVATIONS,
    format_per_feature,
)

FEATURE_PROFILE = f"""
WITH joint AS (
    SELECT feature, code, p, count(*) AS n
    FROM {VALID_OBSERVATIONS} UNPIVOT INCLUDE NULLS (code FOR feature IN ({FEATURE_COLUMNS})) GROUP BY ALL),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, code) AS of_code,
           sum(n) OVER (PARTITION BY feature, p) AS of_outcome
    FROM joint)
SELECT feature, count(DISTINCT code) AS codes,
       coalesce(sum(n) FILTER (code IS NULL), 0)::bigint AS missing,
       first(code ORDER BY of_code DESC, code) FILTER (code IS NOT NULL) AS top_code,
       coalesce(max(of_code) FILTER (code IS NOT NULL), 0)::bigint AS top_rows,
       coalesce(sum(n / total * log2(n * total / (of_code * of_outcome))), 0) AS information
FROM unnest([{format_per_feature("'{f}'")}]) names(feature) LEFT JOIN margins USING (feature)
GROUP BY feature"""

FEATURE_DEPENDENCE = """
WITH flags AS (
    SELECT column_name AS name, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (id, target) FROM concept_flags)),
known AS (
    SELECT id, name, value FROM concept_flags
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (id, target))))),
joint AS (
    SELECT a.name AS feature_a, b.name AS feature_b, a.value AS x, b.value AS y, count(*) AS n
    FROM known a JOIN known b USING (id) GROUP BY ALL),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY feature_a, feature_b) AS total,
           sum(n) OVER (PARTITION BY feature_a, feature_b, x) AS of_x,
           sum(n) OVER (PARTITION BY feature_a, feature_b, y) AS of_y
    FROM joint)
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(sum(n), 0)::bigint AS compared,
       coalesce(sum(n) FILTER (x <> y), 0)::bigint AS differing,
       sum(n / total * log2(n * total / (of_x * of_y))) AS information
FROM flags a JOIN flags b ON a.place < b.place
LEFT JOIN margins m ON m.feature_a = a.name AND m.feature_b = b.name
GROUP BY a.name, b.name"""
