import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    create_documents_df,
    generate_text,
    get_data_dir,
    with_invalid_ids,
)
from whytable.llm import jobs, quality_model
from whytable.llm.attention import TrainingConfig, init_model
from whytable.llm.quality_model import PASSAGE_WORDS, score_quality, train_quality_model

LABEL_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = init_model(5, TrainingConfig(4, 3))
    model.weights["output"] += rng.normal(size=4)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores, _ = model.predict(instances, bag_sizes)
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3, abs=1e-15
        )


def test_attention_peaks_on_low_quality_passage(spark):
    """Even-numbered documents have one synthetically corrupted passage out of ten."""

    def generate_document(i):
        passages = [generate_text(10 * i + n, PASSAGE_WORDS) for n in range(10)]
        if i % 2 == 0:
            passages[i % 7] = passages[i % 7].replace(" ", "$$ ")
        return " ".join(passages)

    docs_df = create_documents_df(spark, [*map(generate_document, range(300))])
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    model = train_quality_model(docs_df, labels_df)
    for row in score_quality(docs_df.filter("doc_id >= 200"), model).collect():
        assert round(row.score) == row.doc_id % 2
        assert row.doc_id % 2 or np.argmax(row.attention) == row.doc_id % 7


def test_handles_edge_case_documents_and_labels(spark, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 64_000)]
    docs_df = create_documents_df(spark, texts, score="'x'", label="1", features="2")
    label_rows = [(i, i % 2) for i in range(len(texts))]
    label_rows += [(None, 1), (0, None), (1, 7), (2, 1), (99, 0)]
    original_train = quality_model.train
    train_args = []
    monkeypatch.setattr(
        quality_model,
        "train",
        lambda *args: train_args.extend(args) or original_train(*args),
    )
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    model = train_quality_model(
        with_invalid_ids(docs_df), labels_df, 15, 12, TrainingConfig(steps=20)
    )
    assert len(train_args[0]) == 12 and set(train_args[2]) <= {0, 0.5, 1}

    rows = collect_by_id(score_quality(docs_df, model))
    assert all(0 <= row.score <= 1 and row.features == 2 for row in rows.values())
    assert (
        rows[0].score
        == pytest.approx(rows[1].score)
        == rows[len(EDGE_CASE_TEXTS)].score
    )
    attention = rows[len(texts) - 1].attention
    assert (len(attention), sum(attention)) == (1000, pytest.approx(1))


def test_handles_empty_documents_and_labels(spark):
    model = train_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_quality(create_documents_df(spark, ["some text"]), model).first().score
        == 0.5
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    quality = read_column_by_id(get_data_dir("sf0.01"), "labels", "quality")
    holdout_ids = {i for i in quality if zlib.crc32(str(i).encode()) % 5 == 0}
    rows = collect_by_id(jobs.report_quality_scores(spark, get_data_dir("sf0.01")))
    assert {i for i in quality if rows[i].held_out} == holdout_ids
    assert np.mean([rows[i].predicted == quality[i] for i in holdout_ids]) > 0.97

    flipped_labels = [
        1 - label if i in holdout_ids else label for i, label in quality.items()
    ]
    labels_table = pa.table({"doc_id": [*quality], "quality": flipped_labels})
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_data_dir('sf0.01')}/documents.parquet"
    )
    assert collect_by_id(jobs.report_quality_scores(spark, str(tmp_path))) == rows
