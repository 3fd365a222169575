"""PII detection and redaction using weak supervision and only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A single
aggregation counts the evidence combinations across the corpus. From those counts,
expectation-maximisation estimates each labeler's accuracy, and a span classifier per PII kind is
trained on the resulting soft labels. Inference is a projection: no text is shuffled or leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.functions.sql_text import number, text
from whytable.llm.corpus import TEXT_EXPR
from whytable.llm.pii_rules import (
    PII_KINDS,
    LABELERS,
    FEATURE_EXPRS,
    LINE_PREFILTER,
    PiiKind,
    build_vote_exprs,
)
from whytable.llm.spans import gaps, let, merged, prefix_sums
from whytable.llm.weak_supervision import estimate_accuracies, logit, train_classifier

_CONTEXT_CHARS = 40
_PAGE_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies, and the classifier intercept and weights for each PII kind."""

    accuracies: dict[str, float]
    weights: dict[str, list[float]]


def train_pii_model(docs: DataFrame) -> PiiModel:
    """Estimate labeler accuracies and train the span classifiers on the ``text`` column.

    The driver collects one row per combination of kind, votes and features, so at most 18,432 for
    any corpus. Duplicate rows are counted each time. If nothing matches, the model keeps its priors.
    """
    candidates = docs.selectExpr(f"inline({_candidates()})")
    rows = sorted(candidates.groupBy("kind", "evidence").count().collect())
    kinds = np.array([row["kind"] for row in rows], str)
    counts = np.array([row["count"] for row in rows], float)
    evidence = np.reshape(
        [row["evidence"] for row in rows], (-1, len(LABELERS) + len(FEATURE_EXPRS))
    )
    votes, features = np.hsplit(evidence, [len(LABELERS)])
    accuracies = estimate_accuracies(votes, counts)
    counts_by_kind = {
        kind.name: counts * (kinds == kind.name) for kind in PII_KINDS if not kind.base
    }
    weights = {
        name: train_classifier(votes, features, kind_counts, accuracies).tolist()
        for name, kind_counts in counts_by_kind.items()
    }
    return PiiModel(dict(zip(LABELERS, accuracies.tolist())), weights)


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Add or replace ``pii``: the ``kind``, ``start`` and ``end`` of each PII span in ``text``.

    Well-formed email and IP addresses, card numbers and international phone numbers are always
    included. Other spans need a classifier probability of at least ``threshold``. Offsets are in
    code points, with exclusive ends. Spans follow ``PII_KINDS`` order, then start offset. Spans of
    the same kind are leftmost matches and never overlap, but spans of different kinds may.

    A null or empty text has no spans, and long texts are not truncated. Other columns and
    duplicate rows are preserved.
    """
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {_score_expr(weights)} >= {number(logit(threshold))}"
        for kind, weights in model.weights.items()
    )
    is_valid = f"span.evidence[{LABELERS.index('format')}] = 1"
    accepted_spans = f"filter({_candidates()}, span -> CASE span.kind {when_clauses} ELSE {is_valid} END)"
    kind_names = ", ".join(text(kind.name) for kind in PII_KINDS)
    sorted_spans = f"flatten(transform(array({kind_names}), name -> filter(spans, s -> s.kind = name)))"
    span_struct = "named_struct('kind', s.kind, 'start', s.start, 'end', s.end)"
    pii_expr = let(
        f"transform({sorted_spans}, s -> {span_struct})", spans=accepted_spans
    )
    return docs.withColumn("pii", expr(pii_expr))


def redact_pii(
    docs: DataFrame, model: PiiModel, threshold: float = 0.6, mask: str = "[REDACTED]"
) -> DataFrame:
    """Run ``find_pii`` and add ``redacted``, the text with each merged span replaced by ``mask``.

    Texts without spans, including nulls, are left unchanged.
    """
    # Character lookup is linear in the offset, so extract the gaps from fixed-size pages.
    first_page = f"gap.start div {_PAGE_SIZE}"
    gap_pages = f"transform(sequence({first_page}, gap.end div {_PAGE_SIZE}), p -> get(pages, int(p)))"
    gap_text = f"substring(array_join({gap_pages}, ''), gap.start % {_PAGE_SIZE} + 1, gap.end - gap.start)"
    masked_expr = let(
        f"array_join(transform({gaps('runs', 'length(whole)')}, gap -> {gap_text}), {text(mask)})",
        whole=TEXT_EXPR,
        runs=merged("pii"),
        pages=f"regexp_extract_all(whole, '(?s).{{1,{_PAGE_SIZE}}}+', 0)",
    )
    redacted = expr(f"if(size(pii) = 0, text, {masked_expr})")
    return find_pii(docs, model, threshold).withColumn("redacted", redacted)


def _score_expr(weights: list[float]) -> str:
    terms = (
        f"{number(weight)} * span.evidence[{i}]" for i, weight in enumerate(weights[1:])
    )
    return " + ".join([number(weights[0]), *terms])


def _candidates() -> str:
    """Build a SQL expression for all candidate spans and their evidence. Spans never cross lines."""
    line_matches = let(
        f"concat({', '.join(map(_matches_expr, PII_KINDS))})",
        line="lines[hit]",
        origin="line_end - length(line) - 1",
    )
    line_ends = prefix_sums("transform(lines, line -> length(line) + 1)", "hits")
    all_matches = (
        f"flatten(zip_with(hits, {line_ends}, (hit, line_end) -> {line_matches}))"
    )
    return let(
        f"if(size(hits) = 0, array(), {all_matches})",
        lines=f"split({TEXT_EXPR}, '\\n')",
        hits=f"filter(transform(lines, (line, i) -> if({LINE_PREFILTER}, i, -1)), i -> i >= 0)",
    )


def _matches_expr(kind: PiiKind) -> str:
    """Build SQL for one kind's matches on a line, deriving offsets from match and gap lengths."""
    evidence = [
        *build_vote_exprs(kind).values(),
        *(f"int({feature})" for feature in FEATURE_EXPRS.values()),
    ]
    span_struct = let(
        f"named_struct('kind', '{kind.name}', 'start', origin + ends[i] - length(value), "
        f"'end', origin + ends[i], 'evidence', array({', '.join(evidence)}))",
        before=f"right(around[i], {_CONTEXT_CHARS})",
        after=f"left(around[i + 1], {_CONTEXT_CHARS})",
    )
    offset_deltas = "transform(found, (value, i) -> length(around[i]) + length(value))"
    spans = let(
        f"transform(found, (value, i) -> {span_struct})",
        around=f"split(line, {text(kind.pattern)})",
        ends=prefix_sums(offset_deltas, "sequence(0, size(found) - 1)"),
    )
    matches = f"regexp_extract_all(line, {text(kind.pattern)}, 0)"
    return let(f"if(size(found) = 0, array(), {spans})", found=matches)
