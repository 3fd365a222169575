"""Small synthetic test corpora covering edge cases, and shared test helpers."""

import os
import random
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from whytable.llm.jobs import WORD_TOKENIZER, get_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00 nul \x01 and no-break space\x85",
    "Ünïcödé é J̌ İstanbul ΟΔΟΣ ß 漢字 😀😀 ▁mark",
    "<|endoftext|> a<|startoftext|>b <s></s> <0x41> it's 12,5 !!! ...",
    "a" * 700,
    "  two  spaces" + " " * 37 + "and many\n\n\nlines ",
]


def generate_text(seed, n_words):
    """Generate sentences of random synthetic words with very little repetition."""
    rng = random.Random(seed)
    syllables = "an ber ci dü el fo ga hin is jo ka lé mo nu or pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def replace_random_words(text, seed, n_replacements):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, texts, **extra_columns):
    """Create a documents DataFrame from a list or ID-to-text dict, with constant extra columns."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    extra_exprs = (f"{value} AS `{name}`" for name, value in extra_columns.items())
    return (
        spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)
        .coalesce(3)
        .selectExpr("*", *extra_exprs)
    )


def with_invalid_ids(docs):
    """Append three rows that deduplication by ID should drop.

    These are an exact duplicate, a row with a null ID, and a duplicate ID with empty text.
    """
    first_doc_df = docs.filter("text != ''").orderBy("doc_id").limit(1)
    extra_columns = [f"`{name}`" for name in docs.columns[2:]]
    null_id_df = first_doc_df.selectExpr("NULL", "text", *extra_columns)
    return (
        docs.union(first_doc_df)
        .union(null_id_df)
        .union(first_doc_df.selectExpr("doc_id", "''", *extra_columns))
    )


def get_data_dir(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_column_by_id(data_dir, table="documents", column="text"):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


@cache
def library_tokenizer(name=WORD_TOKENIZER):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text, name=WORD_TOKENIZER):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
