"""Tests for URL allow/block rules. All hostnames are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import get_data_dir
from tests.support import collect_as_dicts, assert_same_rows, get_final_plan, run_sql
from whytable.llm import jobs, jobs_sql, url_rules
from whytable.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    apply_url_rules,
    find_longest_match,
)

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.text("ab/", max_size=4).map("/".__add__) | st.just("")


@given(
    st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), hosts, paths)),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best = max(
        matches,
        key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK),
        default=None,
    )
    expected = best and (best.host + best.path, best.verdict)
    assert find_longest_match(build_trie(rules), host, path) == expected


def test_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/fr/" + "x/" * 50_000
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/1": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://example.com?a=/en/": ("example.com", "", None, ALLOW),
        "HTTP://É.EXAMPLE.com/en/\n#x": (
            "É.example.com",
            "/en/\n",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.org/?u=http://net/es/": ("a.org", "/", None, ALLOW),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/", BLOCK),
    }
    schema = "url string, HOST int, rule int"
    pages_df = spark.createDataFrame([(url, 1, 2) for url in cases] * 2, schema)
    rows = apply_url_rules(pages_df, jobs.CRAWL_RULES).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *cases.values()
    ] * 2
    assert apply_url_rules(pages_df.limit(0), jobs.CRAWL_RULES).collect() == []
    assert apply_url_rules(pages_df, [], default=BLOCK).first().verdict == BLOCK


def test_build_trie_rejects_oversized_or_invalid_rule_sets(monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_RULES", 4)
    for rules in (
        jobs.CRAWL_RULES,
        [UrlRule(ALLOW, "a" * 600)],
        [UrlRule("maybe", "a")],
    ):
        with pytest.raises(ValueError):
            build_trie(rules)


def test_job_matches_reference_sql_without_html_scan_or_shuffle(spark):
    result_df = jobs.report_url_verdicts(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        collect_as_dicts(result_df),
        run_sql(get_data_dir("sf0.01"), jobs_sql.URL_VERDICTS_SQL),
    )
    assert not any(term in get_final_plan(result_df) for term in ("html", "Exchange"))
