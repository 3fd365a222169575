"""DuckDB reference queries for the ``probing`` jobs."""

from whytable.plans.shared_sql import (
    GAIN_ORDER,
    FEATURE_COLUMNS,
    NOT_DEPLOYED,
    SCORED,
    SCORED_PATTERNS,
    STARTING_MULTIPLIER,
    format_per_feature,
    matches,
    same,
)

_RANKED_SAMPLE = f"""(
    SELECT direction, (row_number() OVER (
               PARTITION BY direction ORDER BY sign * sample_key, id))::int AS position,
           id, {FEATURE_COLUMNS}, sample_key
    FROM (SELECT *, ('0x' || left(md5('0:' || id), 8))::bigint / pow(2, 32) AS u,
                 abs(p - q) / (1 - u) AS sample_key
          FROM {SCORED}),
         (VALUES ('low', 1), ('high', -1)) sides(direction, sign))"""

_SAMPLED_CANDIDATES = f"""(
    SELECT c.*, direction, first_seen
    FROM {SCORED_PATTERNS} c JOIN (
        SELECT direction, {FEATURE_COLUMNS}, min(position) AS first_seen
        FROM {_RANKED_SAMPLE} WHERE position <= 1000
        GROUP BY direction, CUBE ({FEATURE_COLUMNS})
        HAVING {format_per_feature("(grouping({f}) = 1 OR {f} IS NOT NULL)", " AND ")}
    ) s ON {same("c", "s")}
    WHERE {NOT_DEPLOYED})"""

_PROBED_PATTERNS = f"""(
    SELECT c.*, count(*) AS probes
    FROM {SCORED_PATTERNS} c JOIN probe_rows b ON {matches("c", "b")} GROUP BY ALL)"""

RESIDUAL_SAMPLE = f"SELECT * FROM {_RANKED_SAMPLE} WHERE position <= 100"

COMMON_ANCESTORS = f"""
SELECT {format_per_feature("CASE WHEN r.{f} = b.{f} THEN r.{f} END AS {f}")},
       count(*) AS pairs, sum(p)::bigint AS sum_p, sum(q) AS sum_q
FROM {SCORED} r, probe_rows b GROUP BY ALL"""

ROLLUP_CANDIDATES = f"""
SELECT {FEATURE_COLUMNS}, probes * support AS pairs, probes * sum_p AS sum_p, probes * sum_q AS sum_q
FROM {_PROBED_PATTERNS}"""

CORRECT_COUNTS = (
    f"SELECT {FEATURE_COLUMNS}, probes, support, sum_p, sum_q FROM {_PROBED_PATTERNS}"
)

CANDIDATE_MEASURES = f"""
SELECT {FEATURE_COLUMNS}, probes, probes * support AS pairs, support, observation, estimate FROM {_PROBED_PATTERNS}
"""

SCORE_CANDIDATES = f"""
SELECT {FEATURE_COLUMNS}, support, gain, {STARTING_MULTIPLIER} AS multiplier FROM {_PROBED_PATTERNS}"""

PROPOSE_PATTERN = f"""
SELECT {FEATURE_COLUMNS}, support, observation, {STARTING_MULTIPLIER} AS multiplier, gain
FROM {_SAMPLED_CANDIDATES}
WHERE direction = 'low' AND first_seen <= 100
ORDER BY {GAIN_ORDER} LIMIT 1"""

SAMPLE_SIZE_SWEEP = f"""
SELECT s.direction, sample_size, count(gain) AS candidates, max(gain) AS best_gain
FROM (FROM unnest(['low', 'high']) a(direction), unnest([10, 100, 1000]) b(sample_size)) s
LEFT JOIN {_SAMPLED_CANDIDATES} c ON c.direction = s.direction AND first_seen <= sample_size
GROUP BY ALL"""
