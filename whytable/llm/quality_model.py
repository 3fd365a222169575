"""A quality classifier that learns passage-level attention from document-level labels.

A passage is ``PASSAGE_WORDS`` consecutive words. Its features describe form rather than topic, so
they transfer across languages: byte distribution, word length distribution, and repetition within
the passage and across its document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from whytable.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from whytable.llm.attention import GatedAttention, TrainingConfig, train
from whytable.llm.corpus import select_document_texts, with_text_metrics
from whytable.llm.words import WordSpans
from whytable.operators.relational import aggregate, global_top_k
from whytable.sources.workspace import Workspace

PASSAGE_WORDS = 64

# One class per printable ASCII byte, then one each for control, continuation and leading bytes.
_BYTE_CLASS = np.array([95] * 32 + [*range(95), 95] + [96] * 64 + [97] * 64, np.uint8)
_BYTE_CLASSES = 98
_WORD_LENGTHS = 16
_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + 4


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 80_000,
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train the model on full texts, joined on ``doc_id`` to the binary ``label`` in ``labels``.

    Documents are sampled by a hash of the id, so the sample does not depend on partitioning. It
    has at most ``max_documents`` documents and ``max_passages`` passages (472 bytes each), which
    bounds the data that is broadcast and collected.

    Labels that are null, not 0 or 1, or without a matching document are ignored, and multiple
    labels for one document are averaged. Documents are deduplicated by id, keeping the maximum
    text. With no valid labels the model scores everything 0.5. Other columns are ignored.
    """
    texts = select_document_texts(docs)
    typed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(label) AS label"
    )
    doc_labels = aggregate(
        typed_labels.where("label IN (0, 1)"), ["doc_id"], "avg(label) AS label"
    )
    sample_order = (f"xxhash64(doc_id, {config.seed})", "doc_id")
    sampled_labels = global_top_k(
        doc_labels.join(texts, "doc_id", "semi"), sample_order, max_documents
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_docs = texts.join(broadcast(sampled_labels), "doc_id")
        doc_features = with_text_metrics(
            sampled_docs, _extract_packed_features, "size long, features binary"
        )
        bags = workspace.store(doc_features.drop("text"))
        running_total_expr = (
            f"sum(size) OVER (ORDER BY {', '.join(sample_order)}) AS so_far"
        )
        running_totals = bags.where(f"size <= {max_passages}").selectExpr(
            "doc_id", running_total_expr
        )
        within_budget = broadcast(running_totals.where(f"so_far <= {max_passages}"))
        table = bags.join(within_budget, "doc_id", "semi").toArrow().sort_by("doc_id")
    features = byte_view(table["features"].combine_chunks())[0].view(np.float32)
    passage_counts = table["size"].to_numpy()
    targets = table["label"].to_numpy()
    return train(features.reshape(-1, _FEATURES), passage_counts, targets, config)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the weight of each passage.

    Both depend only on ``text`` and overwrite existing columns with the same names. Long texts are
    not truncated. A null text, or one without words, is scored as one empty passage. Other columns
    and duplicate rows pass through, and no shuffle is needed.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        features, passage_counts = extract_passage_features(texts)
        scores, attention = model.predict(features, passage_counts)
        return {
            "score": scores,
            "attention": list_array(attention, lengths_to_offsets(passage_counts)),
        }

    return with_text_metrics(docs, score_batch, "score double, attention array<double>")


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the number of passages in each text.

    The last passage of a text includes any remaining words.
    """
    words = WordSpans.of(texts)
    passage_counts = np.maximum((words.counts + PASSAGE_WORDS // 2) // PASSAGE_WORDS, 1)
    text_ids = lengths_to_run_ids(passage_counts)
    index_in_text = concat_ranges(0, passage_counts)
    word_offsets = words.first[text_ids] + index_in_text * PASSAGE_WORDS
    byte_offsets = words.offsets[text_ids]
    byte_offsets[index_in_text > 0] = words.starts[word_offsets[index_in_text > 0]]
    n_words = np.diff(word_offsets, append=len(words.starts))
    n_bytes = np.diff(byte_offsets, append=len(words.data))

    passage_ids = lengths_to_run_ids(n_words)
    salted_hashes = words.hashes + passage_ids.astype(np.uint64)
    ((_, repeated_trigrams),) = words.repeated_ngrams([3])
    repeat_indexers = (
        np.flatnonzero(salted_hashes[1:] == salted_hashes[:-1]),
        pd.Series(salted_hashes).duplicated(),
        repeated_trigrams,
    )
    repeat_counts = [
        np.bincount(passage_ids[indexer], minlength=len(n_words))
        for indexer in repeat_indexers
    ]
    word_lengths = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    columns = (
        np.sqrt(_shares(_BYTE_CLASS.take(words.data), n_bytes, _BYTE_CLASSES)),
        np.sqrt(_shares(word_lengths, n_words, _WORD_LENGTHS)),
        *(counts / np.maximum(n_words, 1) for counts in repeat_counts),
        n_words / PASSAGE_WORDS,
    )
    return np.column_stack(columns).astype(np.float32), passage_counts


def _extract_packed_features(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    features, passage_counts = extract_passage_features(texts)
    packed = binary_array(
        features.ravel(), lengths_to_offsets(passage_counts) * _FEATURES
    )
    return {"size": passage_counts, "features": packed}


def _shares(classes: np.ndarray, lengths: np.ndarray, n_classes: int) -> np.ndarray:
    """Return a normalised class histogram for each consecutive run of the given lengths."""
    bin_indices = (np.arange(len(lengths)) * n_classes).repeat(lengths)
    bin_indices += classes
    counts = np.bincount(bin_indices, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]
