"""DuckDB SQL fragments shared by the jobs' reference queries."""

from whytable.sources.tables import EXPORT_HEADER, FEATURES


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each feature name as ``{f}`` and join the results."""
    return separator.join(template.format(f=name) for name in FEATURES)


def matches(pattern: str, row: str) -> str:
    """Build a predicate matching alias ``pattern`` to ``row``. Pattern NULLs are wildcards."""
    return format_per_feature(
        f"({pattern}.{{f}} IS NULL OR {pattern}.{{f}} = {row}.{{f}})", " AND "
    )


def same(left: str, right: str) -> str:
    """Build a null-safe equality predicate on the feature columns of two relations."""
    return format_per_feature(
        f"{left}.{{f}} IS NOT DISTINCT FROM {right}.{{f}}", " AND "
    )


def divergence(n: str = "support", p: str = "observation", q: str = "estimate") -> str:
    """Build the KL divergence (gain) of ``n`` rows with observed rate ``p`` and estimate ``q``."""

    def kl_term(a: str, b: str) -> str:
        return f"CASE WHEN {a} = 0 THEN 0 WHEN {b} = 0 THEN 9 * {a} ELSE {a} * log2({a} / {b}) END"

    kl_bits = f"{kl_term(p, q)} + {kl_term(f'(1 - {p})', f'(1 - {q})')}"
    return f"({n} * CASE WHEN abs({p} - {q}) = 1 THEN 1 ELSE {kl_bits} END)"


def loss(q: str) -> str:
    """Build the log loss expression for a row with outcome ``p`` and estimate ``q``."""
    return (
        f"CASE WHEN p = 1 AND {q} > 0 THEN -log2({q})"
        f" WHEN p = 0 AND {q} < 1 THEN -log2(1 - {q}) ELSE 9 END"
    )


def logistic(log_odds: str = "sum(m.multiplier ORDER BY m.pattern_id)") -> str:
    """Build the base-2 logistic expression that converts summed multipliers to a probability."""
    return f"1 / (1 + pow(2, -coalesce({log_odds}, 0)))"


def scored(relation: str) -> str:
    """Build a subquery of distinct rows with the deployed estimate ``q`` and ``matched`` count."""
    return f"""(
        SELECT r.*, {logistic()} AS q, count(m.pattern_id)::int AS matched
        FROM {relation} r LEFT JOIN deployed_patterns m ON {matches("m", "r")}
        GROUP BY ALL)"""


def all_patterns(relation: str, by: str = "") -> str:
    """Build a subquery of every pattern that matches a scored row, with its measures."""
    return f"""(
        SELECT {by} {FEATURE_COLUMNS}, {MEASURES}, sum(p)::bigint AS sum_p, sum(q) AS sum_q
        FROM {relation}
        GROUP BY {by} CUBE ({FEATURE_COLUMNS})
        HAVING count(*) > 0
           AND {format_per_feature("(grouping({f}) = 1 OR {f} IS NOT NULL)", " AND ")})"""


FEATURE_COLUMNS = format_per_feature("{f}")
CONSTANT_COUNT = "(" + format_per_feature("({f} IS NOT NULL)::int", " + ") + ")"
GAIN_ORDER = (
    f"round(gain, 6) DESC, {CONSTANT_COUNT}, {format_per_feature('{f} NULLS LAST')}"
)
MEASURES = "count(p) AS support, avg(p) AS observation, avg(q) AS estimate"

STARTING_MULTIPLIER = """
    CASE WHEN observation = estimate THEN 0 WHEN observation = 0 THEN -9 WHEN estimate = 0 THEN 9
         ELSE log2(observation / estimate) END"""

VALID_OBSERVATIONS = f"(SELECT id, {FEATURE_COLUMNS}, target AS p FROM observations WHERE target IN (0, 1))"
SCORED = scored(VALID_OBSERVATIONS)
SCORED_PATTERNS = f"(SELECT *, {divergence()} AS gain FROM {all_patterns(SCORED)})"
NOT_DEPLOYED = f"NOT EXISTS (FROM deployed_patterns d WHERE {same('c', 'd')})"

PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"

LABELLED = f"""(
    SELECT *, (pred = 1 AND label = 0)::int AS fp, (pred = 0 AND label = 1)::int AS fn
    FROM {PREDICTIONS} JOIN (
        SELECT photo_id, label FROM annotations WHERE label IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY photo_id ORDER BY annotated_at DESC, annotation_id DESC) = 1
    ) USING (photo_id)
    WHERE pred IN (0, 1))"""

SPLIT_LINES = f"""(
    SELECT file_name, line_no,
           [trim(f, '"')
            FOR f IN regexp_extract_all(content || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM observation_lines
    WHERE content <> '{",".join(EXPORT_HEADER)}' AND trim(content, ' ') <> '')"""
