"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, trunc


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day(value: date | None) -> Column:
    """Return a date literal, or a null date for ``None``."""
    return lit(value and value.isoformat()).cast("date")


def cast_to_date(timestamp: Column | str) -> Column:
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(cast_to_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(cast_to_date(timestamp), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, rounded down; negative if reversed."""
    return floor((col(end_col) - col(start_col)).cast("decimal(18,6)")).cast("bigint")


def add_days(value: date, days: int) -> date:
    """Add days to a date, clamping to the supported date range to avoid overflow."""
    return date.fromordinal(min(max(value.toordinal() + days, 1), date.max.toordinal()))
