"""Team analytics: activity, scorecards, invitation coverage and cross-team networks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from rollcall.functions.times import cast_to_date, day
from rollcall.operators.graphs import (
    to_bidirectional,
    connected_components,
    to_undirected,
)
from rollcall.operators.intervals import active_keys_by_day, count_overlaps
from rollcall.operators.keys import min_value_by_key
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.plans.answers import EVENT_MEMBER_KEY
from rollcall.plans.attendance import with_attendance_rate
from rollcall.plans.staging import (
    ACCEPTED,
    EVENTS,
    MEMBERSHIPS,
    TEAMS,
    Staged,
    has_status,
    is_answer,
    deduplicate_by_id,
)
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store


def hosting_periods(events: DataFrame) -> DataFrame:
    """Return the date range of each event that has a team and does not end before it starts."""
    is_valid_interval = col("event_end_time") >= col("event_start_time")
    return events.where(col("team_id").isNotNull() & is_valid_interval).select(
        "team_id",
        cast_to_date("event_start_time").alias("first_day"),
        cast_to_date("event_end_time").alias("last_day"),
    )


def find_dormant_teams(
    events: DataFrame, as_of: date, min_days: int, gaps: float
) -> DataFrame:
    """Find teams with no upcoming events that have been inactive for unusually long.

    Inactivity must exceed both ``min_days`` and ``gaps`` times the team's mean gap between event
    days, so a team that meets twice a year is not flagged as dormant between events. It is measured
    from the latest event end, falling back to an event's start if its end is missing or invalid.
    """
    start = cast_to_date("event_start_time")
    end = cast_to_date("event_end_time")
    periods = events.select(
        "team_id", start.alias("day"), greatest(start, end).alias("last_day")
    )
    event_days = periods.dropna(subset=["team_id", "day"]).groupBy("team_id", "day")
    event_days = event_days.agg(F.max("last_day").alias("last_day"))
    mean_gap = try_divide(datediff(F.max("day"), F.min("day")), count("*") - 1)
    activity_stats = event_days.groupBy("team_id").agg(
        count("*").alias("event_days"),
        F.max("last_day").alias("last_event_date"),
        mean_gap.alias("mean_gap_days"),
        datediff(day(as_of), F.max("last_day")).alias("days_silent"),
    )
    threshold_days = greatest(lit(min_days), gaps * col("mean_gap_days"))
    return activity_stats.where(col("days_silent") > threshold_days)


def build_scorecard(
    teams: DataFrame, memberships: DataFrame, events: DataFrame, rsvps: DataFrame
) -> DataFrame:
    """Build one scorecard row per team, aggregating each input by team before the final joins."""
    unique_events = deduplicate_by_id(EVENTS, events, through="event_start_time")
    members_by_team = min_value_by_key(memberships, "membership_id", "team_id").groupBy(
        "team_id"
    )
    event_stats = unique_events.groupBy("team_id").agg(
        count("*").alias("event_count"),
        F.max("event_start_time").alias("last_event_start"),
    )
    respondent_id = when(is_answer(), col("membership_id"))
    rsvp_stats = (
        salted_join(rsvps.where(has_status()), unique_events, "event_id", "inner")
        .groupBy("team_id")
        .agg(
            count("*").alias("invited"),
            count_if(col("rsvp_status_code") == ACCEPTED).alias("accepted"),
            count_distinct(respondent_id).alias("answering_members"),
        )
    )
    return with_attendance_rate(
        deduplicate_by_id(TEAMS, teams, through="country_code")
        .join(members_by_team.agg(count("*").alias("member_count")), "team_id", "left")
        .join(event_stats, "team_id", "left")
        .join(rsvp_stats, "team_id", "left")
        .fillna(0)
    )


def invite_coverage(
    events: DataFrame, memberships: DataFrame, rsvps: DataFrame
) -> DataFrame:
    """Count each event's eligible members with and without an RSVP, and its other invitees.

    A member is eligible if they joined the team by the event's start. To avoid joining every member
    to every event, this uses a running count of members per team and looks up only existing RSVPs.
    """
    scheduled = deduplicate_by_id(EVENTS, events, through="event_start_time").dropna()
    members = deduplicate_by_id(MEMBERSHIPS, memberships).drop("role_title").dropna()
    timeline = scheduled.select("team_id", "event_start_time", "event_id").union(
        members.select("team_id", "joined_time", lit(None))
    )
    hot_teams = HotKeys.of(
        events.select("team_id").union(memberships.select("team_id")), "team_id"
    )
    # Membership rows have a null event id, so they sort before events with the same timestamp.
    eligible_counts = (
        Timelines.of(timeline, "team_id", ["event_start_time", "event_id"], hot_teams)
        .total_before("eligible_members", isnull("event_id").cast("int"))
        .rows()
        .dropna(subset="event_id")
    )

    hot_events, hot_members = HotKeys.of_each(rsvps, *EVENT_MEMBER_KEY)
    invites = rsvps.select(*EVENT_MEMBER_KEY).dropna().distinct()
    invites = salted_join(invites, scheduled, "event_id", "inner", hot_events)
    member_teams = members.withColumnRenamed("team_id", "own_team")
    invites = salted_join(invites, member_teams, "membership_id", hot=hot_members)
    is_covered = (col("own_team") == col("team_id")) & (
        col("joined_time") <= col("event_start_time")
    )
    invite_counts = invites.groupBy("event_id").agg(
        count_if(is_covered).alias("covered_members"),
        count("*").alias("invited_members"),
    )
    covered_count = col("covered_members")
    return (
        eligible_counts.join(invite_counts, "event_id", "left")
        .fillna(0)
        .select(
            "event_id",
            "team_id",
            "eligible_members",
            covered_count,
            (col("eligible_members") - covered_count).alias("missing_members"),
            (col("invited_members") - covered_count).alias("other_members"),
        )
    )


def find_overlapping_events(events: DataFrame) -> DataFrame:
    """Find overlapping events within each team, with overlap counts. End times are exclusive."""
    start_col = "event_start_time"
    end_col = "event_end_time"
    scheduled = deduplicate_by_id(EVENTS, events, through=end_col).where(
        col("team_id").isNotNull() & (col(end_col) > col(start_col))
    )
    hot_teams = HotKeys.of(events, "team_id")
    return count_overlaps(
        scheduled, "team_id", "event_id", start_col, end_col, hot_teams
    ).where(col("overlap_count") > 0)


def find_networks(
    rsvps: DataFrame, events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Find connected components of teams, using accepted cross-team RSVPs as edges."""
    hot_events, hot_members = HotKeys.of_each(rsvps, *EVENT_MEMBER_KEY)
    event_teams = min_value_by_key(events, "event_id", "team_id")
    member_teams = min_value_by_key(memberships, "membership_id", "team_id").toDF(
        "membership_id", "own_team"
    )
    accepted = rsvps.where(col("rsvp_status_code") == ACCEPTED).select(
        *EVENT_MEMBER_KEY
    )
    attendance = salted_join(accepted, event_teams, "event_id", "inner", hot_events)
    attendance = salted_join(
        attendance, member_teams, "membership_id", "inner", hot_members
    )
    edges = materialize(to_undirected(attendance.select("team_id", "own_team")))

    components = connected_components(edges)
    degrees = (
        to_bidirectional(edges).groupBy("node").agg(count("*").alias("linked_teams"))
    )
    sizes = components.groupBy("component").agg(count("*").alias("network_size"))
    hot_components = HotKeys.of(components, "component")
    return salted_join(
        components.join(degrees, "node"), sizes, "component", hot=hot_components
    ).select(
        col("node").alias("team_id"),
        col("component").alias("network_id"),
        "network_size",
        "linked_teams",
    )


def daily_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, count teams with an ongoing event and teams with a single-day event."""
    periods = hosting_periods(Staged(spark, data_dir).events)
    counts = active_keys_by_day(periods, "team_id", {"active_teams": 1})
    return counts.toDF("activity_date", "active_teams", "teams_within_day")


def rolling_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, count teams that hosted an event in the trailing 7 and 28 days."""
    periods = hosting_periods(Staged(spark, data_dir).events)
    counts = active_keys_by_day(periods, "team_id", {"active_7d": 7, "active_28d": 28})
    return counts.drop("within_day").withColumnRenamed("day", "activity_date")


def dormant_teams(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 1),
    min_days: int = 28,
    gaps: float = 3.0,
) -> DataFrame:
    """Return teams that have stopped hosting events, based on their historical event frequency."""
    return find_dormant_teams(Staged(spark, data_dir).events, as_of, min_days, gaps)


def team_scorecard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one reporting row per team, combining its member, event and RSVP metrics."""
    staged = Staged(spark, data_dir)
    scorecard = build_scorecard(
        staged.teams, staged.memberships, staged.events, staged.rsvps
    )
    return Store(spark, target).save("team_scorecard", scorecard)


def event_invite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count the team members who were never invited."""
    staged = Staged(spark, data_dir)
    return invite_coverage(staged.events, staged.memberships, staged.rsvps)


def overlapping_team_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that overlap in time with other events of the same team."""
    return find_overlapping_events(Staged(spark, data_dir).events)


def team_networks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each linked team with its network id, which is the network's minimum team id."""
    staged = Staged(spark, data_dir)
    with intermediate_scope(spark):
        networks = find_networks(staged.rsvps, staged.events, staged.memberships)
        return Store(spark, target).save("team_networks", networks)
