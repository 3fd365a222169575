"""Predefined corpus jobs. Each applies one operator to a whole table and summarises the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import repartition_if_few_splits
from whytable.functions.sql_text import text
from whytable.llm.graph_search import find_nearest_neighbours
from whytable.llm.near_duplicates import group_near_duplicates
from whytable.llm.neighbour_graph import build_neighbour_graph
from whytable.llm.packing import pack_sequences
from whytable.llm.pieces import encode_pieces
from whytable.llm.pii import find_pii, train_pii_model
from whytable.llm.pii_rules import PII_KINDS
from whytable.llm.quality_model import score_quality, train_quality_model
from whytable.llm.repeats import remove_repeats
from whytable.llm.repetition import apply_repetition_rules
from whytable.llm.token_store import read_token_store, write_token_store
from whytable.llm.url_rules import ALLOW, BLOCK, UrlRule, apply_url_rules
from whytable.sources.folders import create_temp_folder
from whytable.sources.tables import Tables

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# End-of-document token ids for the token store and for packed sequences.
STORED_END_ID = 2
PACKED_END_ID = 1

CRAWL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

IS_QUERY = "vec_id % 50 = 0"
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte repeats and report each document's removal counts and remaining-text hash."""
    return remove_repeats(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(_load_documents(spark, data_dir))


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every 50th ``vec_id``."""
    embeddings = Tables(spark, data_dir)["embeddings"]
    return find_nearest_neighbours(
        build_neighbour_graph(embeddings), embeddings.filter(IS_QUERY)
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash for the base PII kinds."""
    docs = Tables(spark, data_dir)["documents"]
    base_kinds = [kind.name for kind in PII_KINDS if kind.base]
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    base_spans_expr = (
        f"filter(pii, s -> s.kind IN ({', '.join(map(text, base_kinds))}))"
    )
    return find_pii(docs, train_pii_model(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii, s -> s.kind = '{name}'))) AS n_{name}"
            for name in base_kinds
        ),
        f"sha2({spans_template.format(base_spans_expr)}, 256) AS base_sha256",
        f"{spans_template.format('pii')} AS spans",
    )


def build_token_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and read back each one's offset, length and checksum."""
    out_dir = out_dir or create_temp_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        Tables(spark, data_dir)["documents"], tokenizer_path, STORED_END_ID, out_dir
    )
    return read_token_store(spark, out_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def round_trip_sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and report hashes of both outputs."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        _load_documents(spark, data_dir), model_path, decode=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def report_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_repetition_rules(_load_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def report_packed_segments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position and checksum of each document segment in the packed sequences."""
    return build_training_sequences(
        Tables(spark, data_dir)["documents"], tokenizer_dir
    ).drop("ids")


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return segments with token ids and checksums."""
    segments = pack_sequences(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), PACKED_END_ID
    )
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return segments.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *position_cols, "ids"
    )


def report_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, most specific matching crawl rule and verdict."""
    results = apply_url_rules(Tables(spark, data_dir)["pages"], CRAWL_RULES)
    return results.select("page_id", "host", "path", "rule", "verdict")


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on 80% of the labels and score every document."""
    docs = _load_documents(spark, data_dir)
    labels = Tables(spark, data_dir)["labels"].filter(f"NOT {IS_HELD_OUT}")
    model = train_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(Tables(spark, data_dir)["documents"], "doc_id")
