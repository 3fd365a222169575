"""DuckDB reference queries for the non-iterative ``fits`` jobs."""

from whytable.plans.scores_sql import PATTERN_STATS
from whytable.plans.shared_sql import VALID_OBSERVATIONS, format_per_feature

ROOT_PATTERN = f"""
SELECT 0::bigint AS pattern_id, {format_per_feature("NULL::int AS {f}")}, count(*) AS support,
       avg(p) AS observation, 0::double AS multiplier, 0::double AS gain
FROM {VALID_OBSERVATIONS}"""

SCALING_STEP = f"""
WITH worst AS (
    SELECT set_name, pattern_id, observation, CASE
        WHEN observation = 0 OR estimate = 1 THEN -9
        WHEN observation = 1 OR estimate = 0 THEN 9
        ELSE log2(observation / estimate) + log2((1 - estimate) / (1 - observation)) END AS step
    FROM ({PATTERN_STATS})
    WHERE diff > 1
    QUALIFY row_number() OVER (PARTITION BY set_name ORDER BY round(diff, 6) DESC, pattern_id) = 1)
SELECT set_name, pattern_id, step IS NOT NULL AS updated, observation,
       multiplier + coalesce(step, 0) AS multiplier
FROM pattern_sets LEFT JOIN worst USING (set_name, pattern_id)"""
