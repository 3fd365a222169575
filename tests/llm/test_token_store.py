import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    create_documents_df,
    reference_token_ids,
    generate_text,
    get_data_dir,
    with_invalid_ids,
)
from whytable.llm import addressable_codes as codes
from whytable.llm import jobs, lanes, tokenizing
from whytable.llm.token_store import (
    TokenSection,
    look_up_tokens,
    read_token_store,
    write_token_store,
)

TOKENIZER_PATH = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)

edge_case_fragments = st.sampled_from(
    [*"aJİΣßé̸̌ \n\x1c\xa0.,'<|>=1s", "<|endoftext|>", "'LL"]
)
letters = st.characters(categories=["L"], max_codepoint=0x530)
any_text = st.text() | st.lists(edge_case_fragments | letters).map("".join)


@cache
def tokenizer(name):
    return tokenizing.TextTokenizer(Path(jobs.get_tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
@given(st.lists(any_text, min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    token_ids, offsets = tokenizer(name).encode(pa.array(texts))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", 64)
    small_cache_tokenizer = tokenizer.__wrapped__(jobs.WORD_TOKENIZER)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert small_cache_tokenizer.encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


@pytest.mark.parametrize("widths", [None, [32], [1] * 32, [3, 13, 16], [8, 8, 8, 8]])
@pytest.mark.parametrize("count", [0, 1, 512, 2049])
def test_encoded_values_support_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    levels = codes.encode(values, widths)
    indices = rng.permutation(count)
    assert codes.take(levels, indices).tolist() == values[indices].tolist()
    start, length = count // 3, count // 2
    assert (
        codes.take_range(levels, start, length).tolist()
        == values[start:][:length].tolist()
    )


def test_small_values_are_encoded_compactly():
    values = np.where(np.arange(80_000) % 100, 9, 60_000).astype(np.uint32)
    levels = codes.encode(values)
    assert [level.width for level in levels] == [4, 12]
    assert 8 * sum(array.nbytes for level in levels for array in level[2:]) < 5.3 * len(
        values
    )


def test_edge_case_documents_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lanes, "MAX_LANES", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 90) for i in range(20)),
        generate_text(0, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts = {(7 - i) * 10**15: text for i, text in enumerate(texts)}
    docs_df = with_invalid_ids(create_documents_df(spark, texts, lane="'x'", ids="1"))
    store_dir = f"{tmp_path}/a store"
    manifest = write_token_store(
        docs_df, TOKENIZER_PATH, 2, store_dir, section_bytes=1000
    ).collect()
    assert len(manifest) > len({section.file for section in manifest}) > 3

    doc_tokens = [reference_token_ids(texts[i]) + [2] for i in sorted(texts)]
    offsets = accumulate(map(len, doc_tokens), initial=0)
    token_stream = [i for tokens in doc_tokens for i in tokens]
    assert sorted(read_token_store(spark, store_dir).collect()) == [
        (i, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for i, start, tokens in zip(sorted(texts), offsets, doc_tokens)
    ]
    positions_df = spark.range(-7, len(token_stream) + 20, 7).toDF("position")
    assert (
        sorted(look_up_tokens(positions_df, store_dir).collect())
        == [*enumerate(token_stream)][::7]
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, TOKENIZER_PATH, 2, store_dir)

    # Simulate corruption by truncating a copy of the file.
    last_section = max(manifest, key=lambda section: section.start)
    (tmp_path / "torn").write_bytes(
        Path(store_dir, last_section.file).read_bytes()[:-8]
    )
    with pytest.raises(ValueError, match="length"):
        TokenSection(str(tmp_path / "torn"), last_section.at, last_section.n_bytes)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_token_store(
            create_documents_df(spark, []), TOKENIZER_PATH, 2, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_job_matches_reference(spark):
    expected, start = {}, 0
    for i, text in sorted(read_column_by_id(get_data_dir()).items()):
        token_ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected[i], start = (
            i,
            start,
            len(token_ids),
            zlib.crc32(token_ids),
        ), start + len(token_ids)
    assert collect_by_id(jobs.build_token_store(spark, get_data_dir())) == expected
