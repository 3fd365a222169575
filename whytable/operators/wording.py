"""Human-readable pattern descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from whytable.operators.relational import aggregate, feature_name, unpivot


def describe_patterns(
    patterns_df: DataFrame, code_lookup_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return a ``description`` per ``pattern_id``, such as ``scene=attic and angle=2`` or ``all rows``.

    ``code_lookup_df`` maps each ``feature`` and ``code`` to a ``meaning``. The raw code is used
    when the meaning is missing or empty.
    """
    values_df = unpivot(patterns_df, features).selectExpr(
        "pattern_id",
        "_feature",
        f"{feature_name(features)} AS feature",
        "string(_code) AS code",
    )
    meanings_df = code_lookup_df.selectExpr(
        "feature", "string(code) AS code", "meaning"
    )
    term_expr = "concat(feature, '=', coalesce(nullif(meaning, ''), code)) AS term"
    sorted_terms_expr = f"sort_array(collect_list(struct(_feature, {term_expr}))).term"
    return aggregate(
        values_df.join(meanings_df, ["feature", "code"], "left"),
        ["pattern_id"],
        f"coalesce(nullif(array_join({sorted_terms_expr}, ' and '), ''), 'all rows') AS description",
    )
