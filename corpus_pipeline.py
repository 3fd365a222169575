"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages but the last preserve the input columns, regardless of their names, and update ``n_chars``
when the text changes. Null text is treated as empty. Stages that compare or order documents drop
rows with a null ID and deduplicate by ID. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from whytable.cluster import repartition_if_few_splits
from whytable.functions.sql_text import quote_identifier, quote_identifiers, struct_of
from whytable.llm.corpus import deduplicate_by_id
from whytable.llm.jobs import build_training_sequences
from whytable.llm.near_duplicates import group_near_duplicates
from whytable.llm.pii import redact_pii, train_pii_model
from whytable.llm.repeats import remove_repeats
from whytable.llm.repetition import apply_repetition_rules
from whytable.sources.tables import Tables
from whytable.sources.workspace import Workspace, materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return _apply_text_operator(
        docs, lambda df: apply_repetition_rules(df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID from each group of near duplicates."""
    # Duplicates grow with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
    duplicates_df = group_near_duplicates(docs).filter("NOT kept").hint("shuffle_hash")
    return (
        deduplicate_by_id(docs)
        .join(duplicates_df, "doc_id", "anti")
        .select(quote_identifiers(docs.columns))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more. Documents left empty are kept."""
    return _apply_text_operator(
        docs, remove_repeats, "if(n_removed = 0, text, kept_text)"
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a PII model on the documents and redact the PII it detects."""
    return _apply_text_operator(
        docs, lambda df: redact_pii(df, train_pii_model(df)), "redacted"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the packed sequence segments with their token IDs."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = repartition_if_few_splits(Tables(spark, sf_dir)["documents"], "doc_id")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialise(final_stage(spark, docs, sf_dir))


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], text_expr: str = "text"
) -> DataFrame:
    """Apply ``operator`` and replace ``text`` with the SQL expression ``text_expr``.

    The other columns are nested in a struct so they cannot collide with the operator's columns.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    result_df = operator(
        docs.selectExpr("doc_id", "text", f"{struct_of(passthrough_columns)} AS given")
    )
    column_exprs = {
        name: f"given.{quote_identifier(name)}" for name in passthrough_columns
    } | {
        "text": "new_text",
        "n_chars": "if(new_text <=> text, given.n_chars, length(new_text))",
    }
    return result_df.selectExpr("given", "text", f"{text_expr} AS new_text").selectExpr(
        *(f"{column_exprs[name]} AS {quote_identifier(name)}" for name in docs.columns)
    )
