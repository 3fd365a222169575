"""DuckDB reference queries for the ``scores`` jobs."""

from whytable.plans.shared_sql import (
    FEATURE_COLUMNS,
    VALID_OBSERVATIONS,
    MEASURES,
    SCORED,
    divergence,
    format_per_feature,
    logistic,
    loss,
    matches,
)


def _score_per_set(relation: str) -> str:
    return f"""(
        SELECT s.set_name, r.*, {logistic()} AS q, coalesce(sum(m.multiplier), 0) AS log_odds
        FROM (SELECT DISTINCT set_name FROM pattern_sets) s JOIN {relation} r ON true
        LEFT JOIN pattern_sets m ON m.set_name = s.set_name AND {matches("m", "r")}
        GROUP BY ALL)"""


MATCH_PATTERNS = f"""
SELECT id, pattern_id FROM observations r JOIN deployed_patterns m ON {matches("m", "r")}"""

SCORE_ROWS = f"""
SELECT id, count(pattern_id)::int AS matched, {logistic()} AS q,
       first(pattern_id ORDER BY abs(multiplier) DESC, pattern_id)
           FILTER (coalesce({format_per_feature("m.{f}")}) IS NOT NULL) AS main_pattern_id
FROM observations r LEFT JOIN deployed_patterns m ON {matches("m", "r")}
GROUP BY id"""

PATTERN_STATS = f"""
SELECT *, {divergence()} AS diff FROM (
    SELECT m.set_name, m.pattern_id, {MEASURES}
    FROM {_score_per_set(VALID_OBSERVATIONS)} r
    JOIN pattern_sets m ON m.set_name = r.set_name AND {matches("m", "r")}
    GROUP BY ALL)"""

TOTAL_LOSS = f"""
SELECT set_name, patterns, coalesce(kl, 0) AS kl, coalesce(flat_rows, 0) AS flat_rows
FROM (SELECT set_name, count(*) AS patterns FROM pattern_sets GROUP BY ALL)
LEFT JOIN (
    SELECT set_name, sum({loss("q")}) AS kl,
           count(*) FILTER ((p = 1 AND q > 0 OR p = 0 AND q < 1) IS NOT TRUE) AS flat_rows
    FROM {_score_per_set(f"(SELECT id, {FEATURE_COLUMNS}, target AS p FROM observations)")}
    GROUP BY ALL
) USING (set_name)"""

RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT set_name, p,
           rank() OVER (PARTITION BY set_name ORDER BY round(log_odds, 6))
           + (count(*) OVER (PARTITION BY set_name, round(log_odds, 6)) - 1) / 2 AS mid_rank
    FROM {_score_per_set(VALID_OBSERVATIONS)})
SELECT set_name, count(*) FILTER (p = 1) AS positives, count(*) FILTER (p = 0) AS negatives,
       (sum(p * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT DISTINCT set_name FROM pattern_sets) LEFT JOIN ranked USING (set_name)
GROUP BY set_name"""

CALIBRATION_TABLE = f"""
SELECT least(floor(10 * q), 9)::int AS band, {MEASURES}, avg((p - q) * (p - q)) AS squared_error
FROM {SCORED} GROUP BY ALL"""
