"""Column expressions for validating and splitting CSV lines.

A field is either unquoted, with no commas or quotes, or fully quoted with embedded quotes escaped
as ``""``. Spark's CSV reader silently repairs lines that break this rule, so lines are read as
text and split here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_valid_csv_line(line: Column, max_fields: int | None = None) -> Column:
    """Return whether the line is correctly quoted and has at most ``max_fields`` fields."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted field but is otherwise valid."""
    return is_valid_csv_line(concat(line, lit('"')))


def split_fields(line: Column) -> Column:
    """Split a valid CSV line into fields, preserving their quotes."""
    matched_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def get_field_value(
    fields: Column, index: int, null_values: Sequence[str] = ()
) -> Column:
    """Return the unquoted field at a 0-based index; null if absent, empty or in ``null_values``."""
    return unquote_field(get(fields, index), null_values)


def unquote_field(field: Column, null_values: Sequence[str] = ()) -> Column:
    """Unquote and unescape a field, returning null if it is empty or in ``null_values``."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    null_tokens = [
        variant for token in ("", *null_values) for variant in (token, f'"{token}"')
    ]
    return (
        when(field.isin(null_tokens), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
