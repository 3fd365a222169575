"""URL filtering by longest-prefix match against a broadcast trie of allow and block rules."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, regexp_extract, translate

ALLOW, BLOCK = "allow", "block"

# Every Python worker holds a copy of the trie, at roughly 600 bytes per rule.
MAX_RULES = 500_000
MAX_RULE_LENGTH = 512

# Sentinel key for the rules stored at a node. It cannot collide with a host label or path segment.
_OWN = "?"

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts, keyed by reversed host labels and then by path segments.

    Segment keys have a trailing slash to distinguish them from host labels. The rules at a node are
    keyed by the text after the last slash of their path, which may be a segment prefix.
    """
    rules = list(islice(rules, MAX_RULES + 1))
    root = {}
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} URL rules are too many to broadcast")
    for verdict, host, path in rules:
        if len(host + path) > MAX_RULE_LENGTH:
            raise ValueError(
                f"a rule for {host[:80]} is over {MAX_RULE_LENGTH} characters"
            )
        if verdict not in (ALLOW, BLOCK) or not host or "/" in host:
            raise ValueError(
                f"{host + path} needs a host without a slash, and {ALLOW} or {BLOCK}"
            )
        host, node = host.translate(_LOWER_CASE), root
        *segments, last_segment = path.split("/")
        for key in (
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
            _OWN,
        ):
            node = node.setdefault(key, {})
        if verdict == BLOCK or last_segment not in node:
            node[last_segment] = host + path, verdict
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the match with the most host labels, then the longest path."""
    best_match = None
    domain_node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (domain_node := domain_node.get(label)) is None:
            break
        node = domain_node
        for segment in segments:
            if node_rules := node.get(_OWN):
                prefixes = (
                    segment[:n]
                    for n in range(min(len(segment), MAX_RULE_LENGTH), -1, -1)
                )
                best_match = next(
                    (node_rules[prefix] for prefix in prefixes if prefix in node_rules),
                    best_match,
                )
            if (node := node.get(f"{segment}/")) is None:
                break
    return best_match


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, without a shuffle.

    Adds or overwrites these columns:

    - ``host``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased.
    - ``path``: the text after the host up to ``?`` or ``#``.
    - ``rule``: the matched rule's host and path, or null if no rule matches.
    - ``verdict``: the matched rule's verdict, or ``default`` if no rule matches.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. If the same
    host and path are both allowed and blocked, the block takes precedence. URLs have no length
    limit. Other columns and duplicate rows are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be '{ALLOW}' or '{BLOCK}'")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            find_longest_match(trie.value, *url) or (None, default) for url in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url = expr("coalesce(string(url), '')")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    match = match_rules("host", "path")
    return parsed_df.withColumns({"rule": match["rule"], "verdict": match["verdict"]})
