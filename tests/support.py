"""Test helpers for querying tables with DuckDB, comparing results and inspecting Spark plans."""

import math
from pathlib import Path

import duckdb


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_as_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan (after AQE) as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(plan):
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def _sort_key(row):
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-7)
    return actual == expected
