import random
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    replace_random_words,
    create_documents_df,
    generate_text,
    get_data_dir,
    with_invalid_ids,
)
from whytable.llm import jobs
from whytable.llm.arrays import lengths_to_offsets
from whytable.llm.repeats import remove_repeats
from whytable.llm.suffix_array import build_suffix_arrays

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)


@given(st.lists(small_alphabet_bytes | st.binary(max_size=30), min_size=1, max_size=6))
@settings(deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_arrays = build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    )
    for text, start in zip(texts, offsets):
        expected = sorted(range(len(text)), key=lambda pos: text[pos:])
        assert (suffix_arrays[start : start + len(text)] - start).tolist() == expected


def assert_matches_reference(result_df, texts, length=100):
    rows = collect_by_id(result_df)
    expected = plain.find_removed_spans(texts, length)
    assert {
        i: ([*map(tuple, row.removed)], row.kept_bytes) for i, row in rows.items()
    } == expected
    for i, row in rows.items():
        assert (
            row.n_bytes
            == len((texts[i] or "").encode())
            == row.n_removed + len(row.kept_bytes)
        )
    return rows


def test_handles_edge_case_documents(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        replace_random_words(passage, 2, 1),
        passage[:60],
        generate_text(3, 30) + passage[:60],
        passage[60:],
        f"{generate_text(4, 40)} {passage} {generate_text(5, 9)} {generate_text(4, 40)}",
        "b" * 100,
        "c" * 101,
        "ab " * 90,
        long_text + long_text[58_000:62_000],
        "é" + "x1" * 49 + "y" + "é",
        "©" + "x1" * 49 + "y" + "è",
    ]
    texts = {(i - 3) * 10**12: text for i, text in enumerate(texts)}
    docs_df = create_documents_df(
        spark, texts, removed="'x'", n_bytes="-1", bytes="7", **{"a.b": "map(1, 2)"}
    )
    rows = assert_matches_reference(remove_repeats(with_invalid_ids(docs_df)), texts)
    last_row = rows[max(texts)]
    assert (last_row.kept_bytes, last_row.kept_text) == (b"\xc2\xa8", "")
    assert (last_row.bytes, last_row["a.b"]) == (7, {1: 2})


def test_splitting_skewed_anchors_preserves_matches(spark):
    rng = random.Random(0)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(60))) for i in range(150)}
    result_df = remove_repeats(
        create_documents_df(spark, texts), length=14, anchor_length=5, crowd=8
    )
    assert_matches_reference(result_df, texts, 14)


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference(spark):
    texts = read_column_by_id(get_data_dir())
    expected = {
        i: (i, size, size - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest())
        for i, (spans, kept_bytes) in plain.find_removed_spans(texts).items()
        for size in [len(texts[i].encode())]
    }
    assert (
        collect_by_id(jobs.report_repeated_passages(spark, get_data_dir())) == expected
    )
