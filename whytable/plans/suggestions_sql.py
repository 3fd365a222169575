"""DuckDB reference queries for the exact ``suggestions`` jobs."""

from whytable.plans.shared_sql import (
    GAIN_ORDER,
    FEATURE_COLUMNS,
    CONSTANT_COUNT,
    NOT_DEPLOYED,
    SCORED_PATTERNS,
    STARTING_MULTIPLIER,
    same,
)

EXPAND_ANCESTORS = f"""
SELECT DISTINCT *, {CONSTANT_COUNT} AS constants FROM (
    SELECT suggestion_id, {FEATURE_COLUMNS} FROM suggested_patterns
    GROUP BY suggestion_id, CUBE ({FEATURE_COLUMNS}))"""

EXCLUDE_KNOWN_PATTERNS = f"""
SELECT suggestion_id, {FEATURE_COLUMNS} FROM suggested_patterns c WHERE {NOT_DEPLOYED}"""

SCORE_SUGGESTED_PATTERNS = f"""
SELECT suggestion_id, coalesce(support, 0) AS support, observation, estimate,
       coalesce(gain, 0) AS gain
FROM suggested_patterns s LEFT JOIN {SCORED_PATTERNS} c ON {same("s", "c")}"""

APPEND_BEST_SUGGESTION = f"""
SELECT *, NULL::double AS gain FROM deployed_patterns
UNION ALL (
    SELECT (SELECT coalesce(max(pattern_id) + 1, 0) FROM deployed_patterns),
           {FEATURE_COLUMNS}, {STARTING_MULTIPLIER}, gain
    FROM {SCORED_PATTERNS} c
    WHERE {NOT_DEPLOYED} AND EXISTS (FROM suggested_patterns s WHERE {same("s", "c")})
    ORDER BY {GAIN_ORDER} LIMIT 1)"""
