"""DuckDB reference queries for the corpus jobs that can be expressed as a single SQL statement."""

_NGRAM_COVERAGE_SQL = ", ".join(
    f"coalesce(sum(chars) FILTER (n = {n}), 0) AS dup_{n}gram_chars"
    for n in (3, 5, 8, 12)
)

REPETITION_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING
    ) AS next_words
    FROM words
), repeated AS (
    SELECT doc_id, n, place FROM ahead, (VALUES (3), (5), (8), (12)) AS lengths(n)
    WHERE len(next_words) >= n
    QUALIFY count(*) OVER (PARTITION BY doc_id, next_words[:n]) > 1
), covered AS (
    SELECT doc_id, n, length(word) AS chars
    FROM (SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place FROM repeated)
    JOIN words USING (doc_id, place)
), coverage AS (
    SELECT doc_id, count(*) FILTER (n = 8) AS n_repeat_words, {_NGRAM_COVERAGE_SQL}
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), lines AS (
    SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
), line_counts AS (
    SELECT doc_id, sum(chars * n)::BIGINT AS word_chars, sum(chars * (n - 1)) AS dup_line_chars,
        sum(if(chars > 0, n - 1, 0))::BIGINT AS n_dup_lines
    FROM lines GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        CASE
            WHEN n_words < 20 THEN 'n_words'
            WHEN base_failed THEN 'n_repeat_words'
            WHEN dup_3gram_chars > 0.7 * word_chars THEN 'dup_3gram_chars'
            WHEN dup_5gram_chars > 0.5 * word_chars THEN 'dup_5gram_chars'
            WHEN dup_8gram_chars > 0.4 * word_chars THEN 'dup_8gram_chars'
            WHEN dup_12gram_chars > 0.35 * word_chars THEN 'dup_12gram_chars'
            WHEN dup_line_chars > 0.3 * word_chars THEN 'dup_line_chars'
            WHEN n_symbols > 0.25 * n_words THEN 'n_symbols'
        END AS rejected_by
    FROM texts JOIN coverage USING (doc_id) JOIN line_counts USING (doc_id)
)
SELECT * EXCLUDE (rejected_by), rejected_by IS NULL AS kept, rejected_by FROM judged
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host)
    AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
