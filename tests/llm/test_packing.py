import zlib
from itertools import combinations, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    reference_token_ids,
    generate_text,
    get_data_dir,
    with_invalid_ids,
)
from whytable.llm import jobs, lanes
from whytable.llm.packing import PackingConfig, find_optimal_splits, pack_sequences

TOKENIZER_PATH = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_optimum(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        padding = 10 - np.diff(splits)
        return (
            padding.sum() + sum(map(penalties.get, splits))
            if padding.min() >= 0
            else np.inf
        )

    candidates = (
        inner for n in range(len(steps)) for inner in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, np.array([*penalties.values()]), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def validate_and_measure_padding(segments, texts, length=2048):
    """Assert that the segments reconstruct all documents in order and return the padding ratio."""
    segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    documents = [
        (doc_id, [*group])
        for doc_id, group in groupby(segments, lambda segment: segment.doc_id)
    ]
    assert [doc_id for doc_id, _ in documents] == sorted(texts)
    for doc_id, doc_segments in documents:
        ids = np.array([*reference_token_ids(texts[doc_id]), 1], "<u4")
        start = 0
        for segment in doc_segments:
            assert (segment.start, segment.doc_tokens) == (
                start,
                len(ids),
            ) and segment.length > 0
            assert segment.ids_crc32 == zlib.crc32(
                ids[start : (start := start + segment.length)]
            )
        assert start == len(ids)
    sequences = [
        [*group] for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, n_tokens = np.cumsum([0, *(segment.length for segment in sequence)])
        assert [
            segment.offset for segment in sequence
        ] == offsets and n_tokens <= length
    return 1 - sum(segment.length for segment in segments) / (length * len(sequences))


def test_packing_edge_case_documents_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lanes, "MAX_LANES", 4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000).replace(".", ""),
        *(generate_text(i, 9 * i) for i in range(30)),
    ]
    texts = {(7 - i) * 10**15: text for i, text in enumerate(texts)}
    docs = create_documents_df(spark, texts, offset="'x'", block="1")
    first, second = (
        pack_sequences(
            df, TOKENIZER_PATH, 1, PackingConfig(length=128), block_bytes=4000
        )
        .selectExpr("*", "crc32(ids) AS ids_crc32")
        .collect()
        for df in (with_invalid_ids(docs), docs.repartition(5))
    )
    assert first == second and validate_and_measure_padding(first, texts, 128) < 0.2


def test_keeps_short_documents_intact_and_splits_long_ones_at_sentence_boundaries(
    spark,
):
    sentence = "the cat sat on the mat all day long. "
    docs = create_documents_df(spark, [sentence * 6, sentence * 9, sentence * 15])
    segments = pack_sequences(
        docs, TOKENIZER_PATH, 1, PackingConfig(length=100)
    ).collect()
    assert [segment[:3] for segment in segments] == [
        (0, 0, 61),
        (1, 0, 91),
        (2, 0, 100),
        (2, 100, 51),
    ]


def test_empty_input(spark):
    assert (
        pack_sequences(create_documents_df(spark, []), TOKENIZER_PATH, 1).collect()
        == []
    )


def test_report_packed_segments_is_valid_with_low_padding(spark):
    segments = jobs.report_packed_segments(spark, get_data_dir()).collect()
    assert (
        validate_and_measure_padding(segments, read_column_by_id(get_data_dir())) < 0.02
    )
