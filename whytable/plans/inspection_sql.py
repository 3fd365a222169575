"""DuckDB reference queries for the ``inspection`` jobs."""

from whytable.plans.shared_sql import (
    VALID_OBSERVATIONS,
    LABELLED,
    MEASURES,
    SCORED,
    divergence,
    format_per_feature,
    logistic,
    loss,
    matches,
)

MATCH_SIGNATURES = f"""
SELECT signature, count(*) AS support, sum(p)::bigint AS positives, max(q) AS q FROM (
    SELECT id, p, {logistic()} AS q,
           coalesce(string_agg(pattern_id::varchar, ',' ORDER BY pattern_id), '') AS signature
    FROM {VALID_OBSERVATIONS} r LEFT JOIN deployed_patterns m ON {matches("m", "r")}
    GROUP BY ALL)
GROUP BY ALL"""

PATTERN_OVERLAP = f"""
WITH covered AS (
    SELECT set_name, pattern_id, id, p, count(*) OVER (PARTITION BY set_name, pattern_id) AS size
    FROM {VALID_OBSERVATIONS} r JOIN pattern_sets m ON {matches("m", "r")})
SELECT set_name, a.pattern_id AS pattern_a, b.pattern_id AS pattern_b, count(*) AS shared,
       avg(a.p) AS observation, shared / (a.size + b.size - shared) AS jaccard,
       CASE WHEN jaccard = 1 THEN 'same' WHEN shared = a.size THEN 'a_in_b'
            WHEN shared = b.size THEN 'b_in_a' ELSE 'overlap' END AS relation
FROM covered a JOIN covered b USING (set_name, id)
WHERE a.pattern_id < b.pattern_id
GROUP BY set_name, a.pattern_id, b.pattern_id, a.size, b.size"""

PATTERN_ABLATION = f"""
WITH left_out AS (
    SELECT d.pattern_id, id, p, q, {logistic()} AS q_without,
           count(coalesce({format_per_feature("m.{f}")})) AS rivals
    FROM {SCORED} r JOIN deployed_patterns d ON {matches("d", "r")}
    LEFT JOIN deployed_patterns m ON m.pattern_id <> d.pattern_id AND {matches("m", "r")}
    GROUP BY ALL)
SELECT pattern_id, count(id) AS support, count(id) FILTER (rivals = 0) AS sole_rows,
       sum({loss("q_without")} - {loss("q")}) AS loss_change
FROM deployed_patterns LEFT JOIN left_out USING (pattern_id)
GROUP BY ALL"""

_REFINEMENTS = format_per_feature(
    f"""SELECT pattern_id, '{{f}}' AS feature, r.{{f}} AS code, {MEASURES}
    FROM scored r JOIN deployed_patterns m ON {matches("m", "r")}
    WHERE m.{{f}} IS NULL AND r.{{f}} IS NOT NULL GROUP BY ALL""",
    " UNION ALL ",
)

PATTERN_DRILL_DOWN = f"""
WITH scored AS {SCORED}
SELECT * EXCLUDE (estimate), {divergence()} AS gain FROM ({_REFINEMENTS})
QUALIFY row_number() OVER (PARTITION BY pattern_id, feature ORDER BY round(gain, 6) DESC, code) = 1
"""

PATTERN_EXAMPLES = f"""
SELECT pattern_id, (row_number() OVER (
           PARTITION BY pattern_id ORDER BY round(abs(p - q), 9) DESC, id))::int AS position,
       id, p, q
FROM {SCORED} r JOIN deployed_patterns m ON {matches("m", "r")}
QUALIFY position <= 5"""

CONFUSION_BY_PATTERN = f"""
SELECT *, fp / nullif(fp + tn, 0) AS fp_rate, fn / nullif(fn + tp, 0) AS fn_rate FROM (
    SELECT model_version, pattern_id, sum(pred * label)::bigint AS tp, sum(fp)::bigint AS fp,
           sum(fn)::bigint AS fn, sum((1 - pred) * (1 - label))::bigint AS tn
    FROM {LABELLED} r JOIN deployed_patterns m ON {matches("m", "r")}
    GROUP BY ALL)"""

WEEKLY_PATTERN_DRIFT = f"""
WITH weekly AS (
    SELECT pattern_id, date_trunc('week', predicted_at)::date AS week_start,
           count(*) AS support, sum(fp + fn) AS errors
    FROM {LABELLED} r JOIN deployed_patterns m ON {matches("m", "r")}
    GROUP BY ALL),
compared AS (
    SELECT pattern_id, week_start, support, errors / support AS observation,
           (SELECT sum(e.errors) / sum(e.support) FROM weekly e
            WHERE e.pattern_id = w.pattern_id AND e.week_start < w.week_start) AS prior_rate
    FROM weekly w)
SELECT *, CASE WHEN prior_rate NOT IN (0, 1) THEN {divergence(q="prior_rate")} END AS drift
FROM compared"""
