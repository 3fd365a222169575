"""Input conventions shared by all corpus operators, and handling of invalid or duplicate rows.

Row-wise operators preserve every row and column, ignore ids, and overwrite input columns that
share a name with an output column. Operators that compare or order rows require ids; they
read their input through ``deduplicate_by_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from whytable.functions.sql_text import quote_identifier, struct_of
from whytable.llm.arrays import chunk_texts
from whytable.operators.relational import aggregate

# Document text for character-level operators: null becomes empty, invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

# Maximum bytes of text sent to a Python worker per batch, unless a single document is larger.
MAX_BATCH_BYTES = 2 << 20

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Duplicates are rare, so the initial check for them shuffles only the ids.
    """
    non_null_df = df.where(f"{quote_identifier(key)} IS NOT NULL")
    if (
        aggregate(non_null_df.select(key), [key], "count(*) AS n")
        .where("n > 1")
        .isEmpty()
    ):
        return non_null_df
    row = struct_of(df.columns)
    max_row_expr = f"max_by({row}, struct({quote_identifier(content_col)}, to_json({row}))) AS winner"
    return aggregate(non_null_df, [key], max_row_expr).select("winner.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with a non-null ``doc_id`` and ``text``."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Aggregate by key with map-side partial aggregation, for joining back to the input rows.

    The output key comes from ``first(key)`` rather than the grouping column. This gives the join
    its own shuffle, which adaptive query execution needs in order to split a skewed key.
    """
    aggregated = aggregate(df, [key], f"first({key}) AS _key", *aggregates)
    return aggregated.drop(key).withColumnRenamed("_key", key)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``.

    Several copies of a batch live off-heap, where Spark can neither track nor spill them. The
    setting is not restored, as lazy DataFrames only read it at execution. Results are unaffected.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > MAX_BATCH_BYTES:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES)
        )


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: TextMetricsFn,
    schema_ddl: str,
    portion_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the ``schema_ddl`` columns, which ``metrics_fn`` returns by name per chunk of texts.

    Texts are never split. Only the text column is sent to Python, and nothing is shuffled.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        values = metrics_fn(texts)
        arrays = [pa.array(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_metrics(chunk) for chunk in chunk_texts(texts, portion_bytes)]
        )

    metrics = measure_texts(expr(TEXT_EXPR))
    return docs.withColumns({name: metrics[name] for name in schema.names})
