from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    create_documents_df,
    generate_text,
    get_data_dir,
)
from whytable.llm import jobs
from whytable.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces

MODEL_PATH = jobs.get_tokenizer_path(jobs.PIECE_MODEL)
reference_tokenizer = SentencePieceProcessor(
    model_file=MODEL_PATH, add_bos=True, add_eos=True
)

token_ids = (
    st.integers(0, 270) | st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 28_705])
)
concatenated_pieces = st.lists(token_ids.map(reference_tokenizer.id_to_piece)).map(
    "".join
)


@cache
def codec():
    return SentencePieceCodec(Path(MODEL_PATH).read_bytes())


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@given(
    st.lists(
        st.text() | st.text("a -.▁\n", max_size=80) | concatenated_pieces,
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece(texts):
    ids, offsets = codec().encode(pa.array(texts), begin_and_end=True)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(reference_tokenizer.encode, texts)
    ]


@given(st.lists(token_ids))
@settings(deadline=None, max_examples=300)
def test_decode_matches_sentencepiece_for_arbitrary_ids(ids):
    decoded = codec().decode(np.array(ids, "<u4"), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [reference_tokenizer.decode(ids) if ids else ""]


def test_merge_tie_breaking_on_repeated_characters():
    texts = [f"x{character * length}y" for character in " -=a" for length in range(100)]
    ids, _ = codec().encode(pa.array(texts), begin_and_end=True)
    assert ids.tolist() == [
        i for text in texts for i in reference_tokenizer.encode(text)
    ]


def test_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000).replace(" ", ""),
        " " * 100_000,
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts, ids="1", decoded="2", kept="3"), MODEL_PATH
    )
    for doc_id, row in collect_by_id(decode_pieces(encoded_df, MODEL_PATH)).items():
        ids = reference_tokenizer.encode(texts[doc_id] or "")
        assert row[1:] == (
            texts[doc_id],
            pack_ids(ids),
            reference_tokenizer.decode(ids),
            3,
        )
    assert (
        decode_pieces(spark.sql("SELECT binary(NULL) AS ids"), MODEL_PATH)
        .first()
        .decoded
        == ""
    )


def test_empty_input(spark):
    assert (
        encode_pieces(create_documents_df(spark, []), MODEL_PATH, decode=True).collect()
        == []
    )


def test_round_trip_sentencepiece_matches_reference(spark):
    expected = {}
    for doc_id, text in read_column_by_id(get_data_dir()).items():
        ids = reference_tokenizer.encode(text)
        payloads = pack_ids(ids), reference_tokenizer.decode(ids).encode()
        expected[doc_id] = (
            doc_id,
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )
    assert (
        collect_by_id(jobs.round_trip_sentencepiece(spark, get_data_dir())) == expected
    )
