"""DuckDB reference queries for the ``catalog`` jobs."""

from whytable.plans.shared_sql import VALID_OBSERVATIONS, format_per_feature, matches

SAVE_PATTERN_SETS = f"""
SELECT m.* EXCLUDE (multiplier), count(p) AS support, avg(p) AS observation, multiplier
FROM pattern_sets m LEFT JOIN {VALID_OBSERVATIONS} r ON {matches("m", "r")}
WHERE set_name <> '' GROUP BY ALL"""

_TERMS = format_per_feature(
    """'{f}=' || coalesce((SELECT nullif(meaning, '') FROM feature_codes
                           WHERE feature = '{f}' AND code = m.{f}), m.{f}::varchar)"""
)

EXPORT_PATTERN_REPORT = f"""
SELECT pattern_id, coalesce(nullif(concat_ws(' and ', {_TERMS}), ''), 'all rows') AS description,
       support, observation, multiplier
FROM (SELECT m.*, count(p) AS support, avg(p) AS observation
      FROM deployed_patterns m LEFT JOIN {VALID_OBSERVATIONS} r ON {matches("m", "r")} GROUP BY ALL) m"""

MERGE_PATTERN_EDITS = f"""
SELECT set_name, pattern_id,
       {format_per_feature("if(s.multiplier IS NULL, e.{f}, s.{f}) AS {f}")},
       coalesce(e.multiplier, s.multiplier) AS multiplier,
       CASE WHEN s.multiplier IS NULL THEN 'inserted'
            WHEN e.multiplier IS NULL THEN 'kept' ELSE 'updated' END AS status
FROM pattern_sets s FULL JOIN (
    FROM pattern_edits WHERE multiplier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY set_name, pattern_id ORDER BY edited_at DESC, edit_id DESC) = 1
) e USING (set_name, pattern_id)"""
