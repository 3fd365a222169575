"""PII detection and redaction tests. All names, numbers, addresses and credentials are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    create_documents_df,
    generate_text,
    get_data_dir,
)
from tests.support import get_final_plan
from whytable.llm import jobs
from whytable.llm.pii import find_pii, redact_pii, train_pii_model
from whytable.llm.pii_rules import PII_KINDS
from whytable.llm.weak_supervision import (
    estimate_accuracies,
    compute_soft_labels,
    train_classifier,
)

BASE_KIND_NAMES = {kind.name for kind in PII_KINDS if kind.base}

PII_EXAMPLES = {
    "spelled_email": ("Write to ", "k.doe [at] example [dot] org", " soon"),
    "local_phone": ("Please call ", "(212) 555-0147", " today"),
    "national_id": ("SSN: ", "219-09-9999", "."),
    "iban": ("My account is ", "GB82 WEST 1234 5698 7654 32", ", thanks"),
    "birth_date": ("I was born on ", "14.03.1979", " in spring"),
    "address": ("Kim lives at ", "12 Quiet Willow Road", " now"),
    "name": ("Dear ", "Maria Quillfeather", ", welcome"),
    "secret": ('token = "', "0a1b2c3d4e5f60718293a4b5c6d7e8f9", '"'),
}
NON_PII_EXAMPLES = [
    "Licensed under the Apache License, Version 2.0.",
    "The release of 2021-05-04 fixed it in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
    "See invoice 100 200 3000 from the Northern Lights Company.",
    "Ubenka Ubenka Ubenka",
    "Enter 000-00-0000 if unknown.",
]


@pytest.fixture(scope="module")
def examples(spark):
    return create_documents_df(
        spark, [*map("".join, PII_EXAMPLES.values()), *NON_PII_EXAMPLES]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_pii_model(examples)


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    weighted_vote_accuracy = np.mean(
        (compute_soft_labels(votes, estimated) > 0.5) == (true_labels[:, 0] > 0)
    )
    assert (
        weighted_vote_accuracy
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.03
    )


def test_classifier_predictions_match_soft_labels():
    votes = np.array([[1, 0], [0, -1], [0, 0]])
    accuracies = np.array([0.9, 0.99])
    weights = train_classifier(
        votes, np.zeros((3, 1)), np.array([1e12, 50, 1e3]), accuracies
    )
    predicted = 1 / (1 + np.exp(-weights[0] - votes @ weights[1:3]))
    assert predicted == pytest.approx(compute_soft_labels(votes, accuracies), abs=0.01)


def test_classifier_detects_pii_without_false_positives(examples, model):
    pii_df = find_pii(examples, model)
    expected = [
        [(kind, len(prefix), len(prefix + value))]
        for kind, (prefix, value, _) in PII_EXAMPLES.items()
    ]
    assert [row.pii for row in sorted(pii_df.collect())] == expected + [[]] * len(
        NON_PII_EXAMPLES
    )
    assert not any(
        operator in get_final_plan(pii_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = (
        "1 25 256 007 . . - + +4 ( ) @ a b.c _ é 😀 4111111111111111 1.2.3".split()
        + [" ", "\n"]
    )
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000001.2.3.4",
        "1 " * 20_000 + "x@" + "y." * 20_000 + "z",
        "\n".join(f"😀 10.0.0.{i % 300}" for i in range(700)),
        " é ".join(f"u{i}@example.org" for i in range(700)),
    ]
    rows = collect_by_id(find_pii(create_documents_df(spark, texts), model))
    for i, text in enumerate(texts):
        assert [
            span for span in rows[i].pii if span.kind in BASE_KIND_NAMES
        ] == plain.find_base_pii_spans(text)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    filler = "😀" + generate_text(0, 3000)
    texts = [
        None,
        "",
        "a@b.cd",
        "tel +4222222222222 ok",
        f"{filler} 10.0.0.1\n{filler} a@b.cd",
    ]
    docs = create_documents_df(spark, texts, pii="1", line="2", value="3")
    rows = redact_pii(docs.union(docs), model, mask="#").orderBy("doc_id").collect()
    expected = [None, "", "#", "tel # ok", f"{filler} #\n{filler} #"]
    assert [row.redacted for row in rows[::2]] == expected
    assert rows[::2] == rows[1::2] and (rows[0].line, rows[0].value) == (2, 3)


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert redact_pii(empty_df, train_pii_model(empty_df)).collect() == []


def test_report_pii_matches_reference(spark):
    rows = collect_by_id(jobs.report_pii(spark, get_data_dir("sf0.01")))
    for doc_id, text in read_column_by_id(get_data_dir("sf0.01")).items():
        spans = plain.find_base_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind.name for span in spans)
            for kind in PII_KINDS
            if kind.base
        ]
        assert rows[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows[doc_id].spans.startswith(serialized_spans)
        has_credential = any(
            marker in text for marker in ("AKIA", "password=", 'token = "')
        )
        assert (rows[doc_id].spans != serialized_spans) == has_credential
