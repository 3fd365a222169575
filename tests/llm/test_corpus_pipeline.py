"""Corpus pipeline tests. All documents, including the spam and email address, are synthetic."""

import corpus_pipeline
from tests.llm.samples import collect_by_id, replace_random_words, generate_text
from tests.llm.test_packing import validate_and_measure_padding
from whytable.sources.workspace import materialise

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = generate_text(0, 200)
PASSAGE = generate_text(1, 60)
TAIL = generate_text(2, 150)
TEXTS = {
    1: CLEAN,
    2: CLEAN,
    3: replace_random_words(CLEAN, 0, 2),
    4: f"{generate_text(3, 150)} {PASSAGE}",
    5: f"{PASSAGE} {TAIL}",
    6: f"{generate_text(4, 40)} kim@example.org",
    7: "spam " * 80,
    8: None,
    9: "",
    10: generate_text(5, 30_000),
}
EXPECTED_TEXTS = {i: TEXTS[i] for i in (1, 4, 10)} | {
    5: f" {TAIL}",
    6: f"{generate_text(4, 40)} [REDACTED]",
}


def documents(spark):
    lengths = {i: len(text or "") for i, text in TEXTS.items()} | {1: None}
    rows = [(i, text, None, "web", lengths[i]) for i, text in TEXTS.items()]
    return spark.createDataFrame(
        [*rows, rows[0], (None, generate_text(6, 50), "en", None, 1)], DOCUMENT_SCHEMA
    )


def test_stages_clean_documents_and_preserve_schema(spark):
    conflicting_columns = (
        "kept",
        "removed",
        "pii",
        "given",
        "new_text",
        "component_id",
        "`a.b`",
    )
    docs = documents(spark).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    expected_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        ids_per_stage.append({row.doc_id for row in docs.collect()})
    assert ids_per_stage == [{None, 2, 3, *EXPECTED_TEXTS}, *[set(EXPECTED_TEXTS)] * 3]
    assert collect_by_id(docs) == {
        i: (
            i,
            text,
            None,
            "web",
            None if i == 1 else len(text),
            *["mine"] * len(conflicting_columns),
        )
        for i, text in EXPECTED_TEXTS.items()
    }


def test_run_packs_cleaned_documents(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        validate_and_measure_padding(
            corpus_pipeline.run(spark, str(tmp_path)).collect(), EXPECTED_TEXTS
        )
        < 0.05
    )


def test_empty_input(spark, tmp_path):
    documents(spark).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
