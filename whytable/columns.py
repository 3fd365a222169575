"""Column conventions shared by all operators.

* *rows* have ``id``, the features and the 0/1 outcome ``p``; once scored, also the estimate ``q``.
* *cells* are rows grouped by their features: ``support`` is the row count and ``sum_p`` the sum of
  outcomes; once scored, ``sum_q`` is the sum of estimates.
* *patterns* have the feature columns, with null as the wildcard.

Columns whose names start with an underscore are internal to an operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructField, StructType

# Identifier and outcome columns of an input table, which are never used as features.
NON_FEATURE_COLUMNS = ("id", "p", "fp", "fn", "pred", "target")

COUNT_COLUMNS = ("support", "sum_p")
MEASURE_COLUMNS = (*COUNT_COLUMNS, "sum_q")

# Zero-based index of the independent training runs that share the same Spark jobs.
RUN_COLUMN = "_run"

# Columns that operators add alongside the features.
RESERVED_COLUMNS = frozenset(
    "id p q support sum_p sum_q pattern_id observation estimate multiplier gain kl diff pairs"
    " probes constants direction position sample_key matched main_pattern_id batch_number"
    " part_number".split()
)


def validate_features(frame: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if the list is empty or has reserved, duplicate or nested columns."""
    if not features:
        raise ValueError("the input has no feature columns")
    reserved = [
        name
        for name in features
        if name.lower() in RESERVED_COLUMNS or name.startswith("_")
    ]
    if reserved:
        raise ValueError(f"rename these features, whose names are reserved: {reserved}")
    if len({name.lower() for name in features}) < len(features):
        raise ValueError(f"a feature is listed twice in {list(features)}")
    nested = [
        f.name
        for f in get_nullable_schema(frame, features)
        if not isinstance(f.dataType, AtomicType)
    ]
    if nested:
        raise ValueError(f"features must hold single values, unlike {nested}")


def get_nullable_schema(frame: DataFrame, columns: Sequence[str]) -> StructType:
    """Return the schema of the given columns, with every field nullable to allow wildcards."""
    return StructType(
        [StructField(name, frame.schema[name].dataType) for name in columns]
    )
