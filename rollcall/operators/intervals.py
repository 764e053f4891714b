"""Sweep-line counting over intervals: add 1 at each start and subtract 1 at each end.

Intervals are never exploded into days or self-joined, so the cost does not depend on their length
or on how many overlap. Windows over dates contain at most one row per date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rollcall.operators.skew import HotKeys
from rollcall.operators.timelines import Timelines


def daily_running_totals(
    deltas: DataFrame, keys: Sequence[str], last_day: Column | None = None
) -> DataFrame:
    """Convert deltas per ``day`` to running totals, forward-filled from each key's first day.

    All columns other than ``keys`` and ``day`` are deltas. The output runs through ``last_day`` if
    given, otherwise through the day before each key's last delta.
    """
    measures = [name for name in deltas.columns if name not in (*keys, "day")]
    day_window = Window.partitionBy(*keys).orderBy("day")
    fill_until = date_sub(lead("day").over(day_window), 1)
    if last_day is not None:
        fill_until = least(fill_until, last_day)
    totals = (
        deltas.groupBy(*keys, "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "day",
            fill_until.alias("until"),
            *(F.sum(name).over(day_window).alias(name) for name in measures),
        )
    )
    days = when(col("until") >= col("day"), sequence("day", "until"))
    return totals.select(*keys, explode(days).alias("day"), *measures)


def active_keys_by_day(
    intervals: DataFrame, key: str, trailing_windows: Mapping[str, int]
) -> DataFrame:
    """Return exact distinct counts of active keys over trailing windows, for every day.

    ``intervals`` has inclusive ``first_day`` and ``last_day``. ``trailing_windows`` maps each count
    column to its window size in days; 1 is the day itself. ``within_day`` counts the keys with an
    interval that starts and ends on that day. Days run from the earliest start to the latest end,
    without gaps.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(first_day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_by_start = (
        intervals.groupBy(key, first_day)
        .agg(
            F.max(last_day).alias("last_day"),
            bool_or(first_day == last_day).alias("is_short"),
        )
        .withColumn("reached", F.max(last_day).over(preceding_window))
    )

    # For each count, an interval covers the half-open span [start, stop). The span excludes days
    # already covered by the key's earlier intervals, so no key is counted twice on a day.
    spans = {
        name: (greatest(first_day, date_add("reached", days)), date_add(last_day, days))
        for name, days in trailing_windows.items()
    }
    spans["within_day"] = (first_day, date_add(first_day, col("is_short").cast("int")))
    spans["running"] = (first_day, date_add(last_day, 1))
    # Each non-empty span increments its own count at its start and decrements it at its stop.
    boundary_events = [
        struct(
            boundary.alias("day"),
            *(
                when(start < stop, sign * (measure == name)).alias(measure)
                for measure in spans
            ),
        )
        for name, (start, stop) in spans.items()
        for boundary, sign in ((start, 1), (stop, -1))
    ]
    deltas = intervals_by_start.select(inline(array(*boundary_events))).where(
        col("running").isNotNull()
    )

    # Trailing windows extend past the data, so truncate the output where the last interval ends.
    last_end = F.max(when(col("running") > 0, col("day"))).over(Window.partitionBy())
    totals = daily_running_totals(deltas, []).withColumn("last_end", last_end)
    return totals.where(col("day") <= col("last_end")).drop("running", "last_end")


def count_overlaps(
    intervals: DataFrame,
    key: str,
    id_col: str,
    start_col: str,
    end_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``overlap_count``: how many other intervals of the key each half-open interval overlaps.

    This is the number of intervals that start before it ends, minus those that end at or before its
    start, minus one for the interval itself.
    """
    boundary_events = array(
        struct(col(start_col).alias("_time"), lit(1).alias("_opens")),
        struct(col(end_col).alias("_time"), lit(0).alias("_opens")),
    )
    start_flag = col("_opens")
    running_counts = (
        Timelines.of(
            intervals.select("*", inline(boundary_events)),
            key,
            ["_time", "_opens"],
            hot_keys,
        )
        .total_before("_begun", start_flag)
        .total_before("_ended", 1 - start_flag)
        .rows()
    )
    contribution = when(start_flag == 1, -col("_ended")).otherwise(col("_begun"))
    other_cols = [name for name in intervals.columns if name != id_col]
    return running_counts.groupBy(id_col, *other_cols).agg(
        (F.sum(contribution) - 1).alias("overlap_count")
    )
