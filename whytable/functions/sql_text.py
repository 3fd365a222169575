"""Helpers for safely embedding identifiers and literals in SQL expression strings."""

from __future__ import annotations

import base64
import datetime
import decimal
import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType, TimestampType


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def text(value: str) -> str:
    """Return a string literal. Dollar signs are escaped to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(value: float) -> str:
    """Return a full-precision double literal. Non-finite values are supported."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value!r}')"


def array_literal(values: Iterable[Any], element_type: DataType) -> str:
    """Return an array literal of any element type. Pass struct elements as tuples.

    Catalyst constant-folds the array into one object that generated code accesses by reference,
    so plans that differ only in these arrays reuse the same compiled code.
    """
    array_type = ArrayType(element_type)
    values = list(values)
    if (
        isinstance(element_type, DoubleType)
        and 0 < len(values) <= 8
        and None not in values
    ):
        # Planning a few plain literals is much faster than initialising a JSON parser.
        return f"array({', '.join(map(number, values))})"
    encoded = json.dumps(_to_json_value(values, array_type), separators=(",", ":"))
    return f"from_json({text(encoded)}, {text(sql_type_name(array_type))})"


def sql_type_name(data_type: DataType) -> str:
    """Return the DDL string for a data type, with field names quoted."""
    if isinstance(data_type, ArrayType):
        return f"array<{sql_type_name(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quote_identifier(field.name)}:{sql_type_name(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression from the given columns."""
    return f"struct({', '.join(quote_identifiers(columns))})"


def combine(operator: str, terms: Iterable[str]) -> str:
    """Join one or more terms with an associative operator, keeping the expression tree shallow."""
    terms = list(terms)
    if len(terms) <= 32:
        return "(" + f" {operator} ".join(terms) + ")"
    middle = len(terms) // 2
    return combine(
        operator, [combine(operator, terms[:middle]), combine(operator, terms[middle:])]
    )


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive expression so that Catalyst does not inline it into a downstream filter."""
    return f"explode(array({expression}))"


def _to_json_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        return [_to_json_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, StructType):
        return {
            f.name: _to_json_value(item, f.dataType)
            for f, item in zip(data_type, value)
        }
    if isinstance(data_type, TimestampType):
        return value.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, (bytes, bytearray)):
        return base64.b64encode(value).decode("ascii")
    return value
