"""Attendance rates: the share of invitations accepted, by event, team, country and period.

An invitation is an RSVP row with a known status. Every rate is a ratio of sums, never an average
of rates, and is null when there are no invitations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from rollcall.functions.times import truncate_to_month
from rollcall.operators.keys import min_value_by_key
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.plans.refresh import get_or_build_rollup
from rollcall.plans.rollup import MEMBER_COUNTS, ROW_COUNTS, count_statuses, roll_up
from rollcall.plans.staging import (
    ACCEPTED,
    STATUSES,
    TEAMS,
    Staged,
    has_status,
    deduplicate_by_id,
)

_CUBE_DIMENSIONS = ("country_code", "activity", "month_start")


def with_attendance_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("attendance_rate", try_divide("accepted", "invited"))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum for each column, keeping its name and coalescing null to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def aggregate_attendance(
    rollup: DataFrame, group_cols: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Aggregate ``accepted`` and ``invited`` from the rollup or ``count_statuses`` output."""
    invited = sum(col(count_col) for count_col in ROW_COUNTS.values())
    return rollup.groupBy(*group_cols).agg(
        F.sum(ROW_COUNTS["accepted"]).alias("accepted"), F.sum(invited).alias("invited")
    )


def attendance_per_event(rsvps: DataFrame) -> DataFrame:
    """Aggregate attendance to one row per event, so large events do not skew downstream joins."""
    return aggregate_attendance(count_statuses(rsvps, ["event_id"]))


def attendance_per_team(per_event: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate event attendance by host team. Events with no known host get a null ``team_id``."""
    event_teams = min_value_by_key(events, "event_id", "team_id")
    return (
        per_event.join(event_teams, "event_id", "left")
        .groupBy("team_id")
        .agg(
            count("event_id").alias("event_count"), *sum_columns("accepted", "invited")
        )
    )


def trailing_attendance(
    rsvps: DataFrame, events: DataFrame, days: int = 30
) -> DataFrame:
    """Compute each team's attendance over the trailing ``days``, for each day it received RSVPs."""
    dated_rsvps = rsvps.where(has_status() & col("responded_date").isNotNull())
    # Pre-aggregate so that each event or team has one row per day, regardless of RSVP volume.
    daily_counts = count_statuses(dated_rsvps).join(
        min_value_by_key(events, "event_id", "team_id"), "event_id"
    )
    window = Window.partitionBy("team_id").orderBy(unix_date("responded_date"))
    window = window.rangeBetween(1 - days, 0)
    trailing_counts = aggregate_attendance(
        daily_counts, ["team_id", "responded_date"]
    ).withColumns({name: F.sum(name).over(window) for name in ("accepted", "invited")})
    return with_attendance_rate(trailing_counts).withColumnsRenamed(
        {name: f"{name}_{days}d" for name in ("accepted", "invited", "attendance_rate")}
    )


def rank_teams(per_team: DataFrame, teams: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` teams per country by accepted RSVPs, breaking ties by fewest invitations."""
    rank_window = Window.partitionBy("country_code").orderBy(
        desc("accepted"), "invited", "team_id"
    )
    # Spark pushes the rank limit down, so each task shuffles only its top rows per country.
    ranked = (
        per_team.where(col("accepted") > 0)
        .join(deduplicate_by_id(TEAMS, teams, through="country_code"), "team_id")
        .where(col("country_code").isNotNull())
        .withColumn("team_rank", row_number().over(rank_window))
        .where(col("team_rank") <= top)
    )
    return with_attendance_rate(
        ranked.select("country_code", "team_rank", "team_id", "accepted", "invited")
    )


def cube_attendance(rsvps: DataFrame, events: DataFrame, teams: DataFrame) -> DataFrame:
    """Build a cube of attendance and exact accepting-member counts by country, activity and month."""
    enriched_events = salted_join(
        min_value_by_key(events, "event_id", "team_id"),
        deduplicate_by_id(TEAMS, teams, through="country_code"),
        "team_id",
        "inner",
        HotKeys.of(events, "team_id"),
    )
    is_accepted = col("rsvp_status_code") == ACCEPTED
    # The cube expands each row eightfold, so pre-aggregate to one row per member and cell.
    per_member = (
        salted_join(rsvps.where(has_status()), enriched_events, "event_id")
        .groupBy(
            "country_code",
            "activity",
            truncate_to_month("responded_date").alias("month_start"),
            when(is_accepted, col("membership_id")).alias("member"),
        )
        .agg(count("*").alias("invited"), count_if(is_accepted).alias("accepted"))
    )
    cube = per_member.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("total_level"),
        *sum_columns("invited", "accepted"),
        count_distinct("member").alias("accepting_members"),
    )
    return with_attendance_rate(
        cube.select(
            "total_level", *_CUBE_DIMENSIONS, "invited", "accepted", "accepting_members"
        )
    )


def rsvp_summary_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members per event and status from RSVPs, as daily counts are not additive."""
    per_event = roll_up(Staged(spark, data_dir).rsvps, ["event_id"])
    member_counts = (
        col(MEMBER_COUNTS[status]).alias(f"members_{status}") for status in STATUSES
    )
    return per_event.select("event_id", *member_counts)


def attendance_rate_by_event(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report each event's attendance rate from the stored rollup, which is built if missing."""
    return with_attendance_rate(
        aggregate_attendance(get_or_build_rollup(spark, data_dir, target).read())
    )


def attendance_rate_by_team_period(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date = date(2024, 12, 2),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Report each host team's attendance over a date range, from the stored rollup."""
    per_event = aggregate_attendance(
        get_or_build_rollup(spark, data_dir, target).between(first, last)
    )
    return with_attendance_rate(
        attendance_per_team(per_event, Staged(spark, data_dir).events)
    )


def team_rolling_attendance(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Report each team's attendance rate over the trailing ``days``."""
    staged = Staged(spark, data_dir)
    return trailing_attendance(staged.rsvps, staged.events, days)


def top_teams_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Report the teams with the most accepted RSVPs in each country."""
    staged = Staged(spark, data_dir)
    per_team = attendance_per_team(attendance_per_event(staged.rsvps), staged.events)
    return rank_teams(per_team, staged.teams, top)


def attendance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance by country, activity and month.

    ``total_level`` distinguishes subtotal rows from null dimension values.
    """
    staged = Staged(spark, data_dir)
    return cube_attendance(staged.rsvps, staged.events, staged.teams)
