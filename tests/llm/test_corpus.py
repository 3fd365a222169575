"""Tests for shared corpus helpers: deduplication by ID, skew handling and batch size limits."""

import pytest

from tests.support import get_final_plan
from whytable.llm.corpus import (
    MAX_BATCH_BYTES,
    aggregate_by_key,
    deduplicate_by_id,
    with_text_metrics,
)


def test_deduplicate_by_id_is_order_independent(spark):
    rows = [
        (1, "b", "x"),
        (1, "b", "y"),
        (1, "a", "z"),
        (2, None, None),
        (None, "c", "x"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        docs = spark.createDataFrame(
            input_rows, "doc_id long, text string, winner string"
        )
        assert sorted(deduplicate_by_id(docs).collect()) == [
            (1, "b", "y"),
            (2, None, None),
        ]


@pytest.mark.usefixtures("eager_skew_splitting")
@pytest.mark.parametrize("how", ["inner", "semi"])
def test_hot_key_triggers_skew_join(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS anchor", "xxhash64(id) AS id"
    )
    counts_df = aggregate_by_key(skewed_df, "anchor", "count(*) AS size").filter(
        "size > 1"
    )
    assert "skew=true" in get_final_plan(skewed_df.join(counts_df, "anchor", how))


@pytest.mark.parametrize(
    "configured, limit", [("64m", MAX_BATCH_BYTES), ("512k", 512 << 10)]
)
def test_arrow_batches_respect_size_limit_without_truncating_text(
    spark, configure, configured, limit
):
    def compute_sizes(texts):
        sizes = [len(text) for text in texts.to_pylist()]
        return {"size": sizes, "batch": [sum(sizes)] * len(sizes)}

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": configured})
    docs = spark.range(0, 100, 1, 1).selectExpr("rpad(string(id), 100000, 'x') AS text")
    metrics_df = with_text_metrics(
        docs, compute_sizes, "size long, batch long", portion_bytes=1 << 30
    )
    total_size, max_batch_size = metrics_df.selectExpr(
        "sum(size)", "max(batch)"
    ).first()
    assert total_size == 100 * 100_000 and max_batch_size <= limit + 100_000
