"""Strict casts from raw strings. Values that do not match the expected format become null.

Spark's built-in casts are more permissive: they trim whitespace and accept ``2024`` as a timestamp
and ``NaN`` as a number, which would let invalid source values pass as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

# A time zone suffix is allowed but excluded from the match, so it never shifts the timestamp.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?=(?:Z|[+-]\d\d:\d\d)?\z)"
)
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_PATTERNS_BY_TYPE = {
    "date": _TIMESTAMP_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def parse(text: Column, target_type: str) -> Column:
    """Parse text as ``string``, ``timestamp_ntz``, ``date``, ``int``, ``bigint`` or ``double``.

    A date requires a complete, valid timestamp string. It is cast directly from the string to
    avoid parsing the time.
    """
    if target_type == "string":
        return text
    if target_type == "timestamp_ntz":
        return regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast(target_type)
    return when(text.rlike(_PATTERNS_BY_TYPE[target_type]), text.try_cast(target_type))


def build_cast_sql(column: str, source_type: DataType, target_type: str) -> str:
    """Build the SQL to cast a raw column, which may be a string (from CSV) or already typed.

    Strings follow the same rules as ``parse``. The result is SQL, so it can also be used to define
    a persistent view.
    """
    string_expr = f"CAST({column} AS string)"
    if target_type == "string":
        return string_expr
    is_temporal = target_type in ("timestamp_ntz", "date")
    if isinstance(source_type, TimestampNTZType if is_temporal else NumericType):
        return f"TRY_CAST({column} AS {target_type})"
    if target_type == "timestamp_ntz":
        return f"TRY_CAST(regexp_extract({string_expr}, r'{_TIMESTAMP_PATTERN}', 0) AS {target_type})"
    return f"CASE WHEN {string_expr} RLIKE r'{_PATTERNS_BY_TYPE[target_type]}' THEN TRY_CAST({string_expr} AS {target_type}) END"
