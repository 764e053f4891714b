"""Helpers for safely handling arbitrary caller-supplied identifiers and string literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_exact_columns(df: DataFrame) -> list[Column]:
    """Return quoted references to all columns, for reselecting them after a join."""
    return [col(quoted(name)) for name in df.columns]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
