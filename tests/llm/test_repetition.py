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
from tests.support import collect_as_dicts, assert_same_rows, get_final_plan, run_sql
from whytable.llm import jobs, jobs_sql
from whytable.llm.repetition import apply_repetition_rules


def make_numbered_words(count, prefix="word"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_counts_match_reference_on_edge_case_documents(spark):
    long_text = generate_text(0, 200_000)
    long_prefix = "x" * 40
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \r\nb\nb",
        "go " * 9,
        " ".join(f"{long_prefix}{i % 2}" for i in range(30)),
        " ".join(f"{long_prefix}{i}" for i in range(30)),
        f"{long_text}\n{long_text[:5000]}",
    ]
    result_df = apply_repetition_rules(
        create_documents_df(spark, texts, KEPT="'x'", n_words="-1", **{"a.b": "7"})
    )
    rows = collect_by_id(result_df)
    for i, text in enumerate(texts):
        expected = plain.repetition_counts(text) | {"a.b": 7}
        assert {name: rows[i][name] for name in expected} == expected
    assert [i for i, row in rows.items() if row.kept] == [
        len(texts) - 2,
        len(texts) - 1,
    ]
    assert get_final_plan(result_df).count("measure_texts(") == 1


def test_reports_rejection_reason(spark):
    # The low-quality texts are synthetic test data.
    phrase = "a b c d e f g h i"
    line = "a-very-long-line-of-one-word"
    cases = {
        make_numbered_words(19): "n_words",
        make_numbered_words(20): None,
        f"{phrase} {make_numbered_words(42)} {phrase}": None,
        f"{phrase} {make_numbered_words(41)} {phrase}": "n_repeat_words",
        " ".join(f"stutter{i // 7}" for i in range(70)): "dup_3gram_chars",
        "\n".join(
            f"{line}\n{make_numbered_words(3, i)}" for i in range(9)
        ): "dup_line_chars",
        make_numbered_words(40, "$$$"): "n_symbols",
    }
    docs_df = create_documents_df(spark, [*cases]).selectExpr("NULL AS doc_id", "text")
    for row in apply_repetition_rules(docs_df).collect():
        assert (row.rejected_by, row.kept) == (cases[row.text], cases[row.text] is None)


def test_handles_empty_input(spark):
    assert apply_repetition_rules(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql_and_agrees_with_labels(spark):
    result_df = jobs.report_repetition(spark, get_data_dir("sf0.01"))
    expected = run_sql(get_data_dir("sf0.01"), jobs_sql.REPETITION_VERDICTS_SQL)
    assert_same_rows(collect_as_dicts(result_df), expected)
    quality = read_column_by_id(get_data_dir("sf0.01"), "labels", "quality")
    eval_rows = [
        row for row in expected if row["doc_id"] in quality and not row["base_failed"]
    ]
    agreement = sum(row["kept"] == quality[row["doc_id"]] for row in eval_rows) / len(
        eval_rows
    )
    assert agreement == pytest.approx(1, abs=0.005)
