"""DuckDB reference queries for the exact ``discovery`` jobs."""

from whytable.plans.shared_sql import (
    GAIN_ORDER,
    FEATURE_COLUMNS,
    CONSTANT_COUNT,
    VALID_OBSERVATIONS,
    NOT_DEPLOYED,
    SCORED_PATTERNS,
    all_patterns,
    divergence,
    matches,
)

_PATTERNS_VS_SITE_RATE = all_patterns(
    f"(SELECT *, avg(p) OVER (PARTITION BY site) AS q FROM {VALID_OBSERVATIONS})"
)

TOP_CANDIDATES = f"""
SELECT (row_number() OVER (ORDER BY {GAIN_ORDER}))::int AS position,
       {FEATURE_COLUMNS}, support, observation, gain
FROM {SCORED_PATTERNS} c WHERE {NOT_DEPLOYED}
QUALIFY position <= 100"""

CLOSED_FREQUENT_PATTERNS = f"""
WITH frequent AS (
    SELECT {FEATURE_COLUMNS}, support, sum_p AS positives, {CONSTANT_COUNT} AS constants
    FROM {_PATTERNS_VS_SITE_RATE} WHERE 1000 * support >= (SELECT count(*) FROM {VALID_OBSERVATIONS}))
SELECT * EXCLUDE (constants) FROM frequent c
WHERE NOT EXISTS (
    FROM frequent r
    WHERE r.support = c.support AND r.constants = c.constants + 1 AND {matches("c", "r")})"""

BEST_PATTERN_PER_SITE = f"""
SELECT * FROM (
    SELECT {FEATURE_COLUMNS}, support, observation, estimate AS site_rate, {divergence()} AS gain
    FROM {_PATTERNS_VS_SITE_RATE} WHERE site IS NOT NULL AND {CONSTANT_COUNT} > 1)
WHERE gain > 0.001
QUALIFY row_number() OVER (PARTITION BY site ORDER BY {GAIN_ORDER}) = 1"""
