"""RSVP response reports: latest answers, status transitions, streaks and response times.

A member may answer an event multiple times. The latest answer takes precedence, ordered by response
time, then RSVP id, then status, with nulls sorting lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    max_by,
    percentile_approx,
    struct,
)

from rollcall.functions.times import cast_to_date, truncate_to_month, seconds_between
from rollcall.operators.keys import min_value_by_key
from rollcall.operators.quantiles import exact_percentiles
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.plans.staging import (
    ACCEPTED,
    EVENTS,
    STATUSES,
    TEAMS,
    Staged,
    has_status,
    is_answer,
    deduplicate_by_id,
)

EVENT_MEMBER_KEY = ("event_id", "membership_id")

# The reciprocal of the maximum relative rank error for approximate quantiles.
_QUANTILE_ACCURACY = 2_000


def filter_valid_invitations(rsvps: DataFrame) -> DataFrame:
    """Return the RSVPs that have an event id, a membership id and a known status."""
    return rsvps.where(has_status()).dropna(subset=EVENT_MEMBER_KEY)


def get_latest_answers(rsvps: DataFrame) -> DataFrame:
    """Return the latest answer per event and member, with answer and distinct status counts."""
    status_bitmask = bit_or(expr("shiftleft(1, rsvp_status_code)"))
    return (
        filter_valid_invitations(rsvps)
        .groupBy(*EVENT_MEMBER_KEY)
        .agg(
            _latest().alias("latest"),
            count("*").alias("answer_count"),
            bit_count(status_bitmask).alias("status_count"),
        )
        .select(
            *EVENT_MEMBER_KEY,
            "latest.event_rsvp_id",
            "latest.rsvp_status_code",
            "latest.responded_time",
            "answer_count",
            "status_count",
        )
    )


def count_transitions(rsvps: DataFrame) -> DataFrame:
    """Count status transitions between a member's consecutive answers to an event, by month."""
    order = ["responded_time", "rsvp_status_code"]
    answers = (
        filter_valid_invitations(rsvps)
        .dropna(subset="responded_time")
        .select(*EVENT_MEMBER_KEY, *order)
        .distinct()
    )
    return (
        Timelines.of(
            answers, EVENT_MEMBER_KEY, order, HotKeys.of(rsvps, EVENT_MEMBER_KEY)
        )
        .previous("from_status", col("rsvp_status_code"))
        .rows()
        .where(col("from_status").isNotNull())
        .groupBy(
            truncate_to_month("responded_time").alias("month_start"),
            "from_status",
            col("rsvp_status_code").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("membership_id").alias("member_count"),
            count_distinct("event_id").alias("event_count"),
        )
    )


def answers_by_day(rsvps: DataFrame) -> DataFrame:
    """Count each event's members by latest status, as of the end of each day with an answer.

    A member's last answer of the day increments its status and decrements the previous one. Both
    windows have one row per day in each partition, so large events do not cause skew.
    """
    status = col("status")
    previous_status = col("replaced")
    daily_deltas = (
        filter_valid_invitations(rsvps)
        .dropna(subset="responded_date")
        .groupBy(*EVENT_MEMBER_KEY, cast_to_date("responded_time").alias("as_of_date"))
        .agg(_latest()["rsvp_status_code"].alias("status"))
        .withColumn(
            "replaced",
            lag(status).over(
                Window.partitionBy(*EVENT_MEMBER_KEY).orderBy("as_of_date")
            ),
        )
        .groupBy("event_id", "as_of_date")
        .agg(
            *(
                (count_if(status == code) - count_if(previous_status == code)).alias(
                    name
                )
                for name, code in STATUSES.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("event_id").orderBy("as_of_date")
    running_totals = (
        F.sum(name).over(cumulative_window).alias(f"members_{name}")
        for name in STATUSES
    )
    return daily_deltas.select("event_id", "as_of_date", *running_totals)


def attendance_streaks(rsvps: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each member's longest and current streak of accepted events, by event start time."""
    hot_events, hot_members = HotKeys.of_each(rsvps, *EVENT_MEMBER_KEY)
    start_times = min_value_by_key(events, "event_id", "event_start_time")
    answers = salted_join(
        get_latest_answers(rsvps), start_times, "event_id", "inner", hot_events
    ).select(
        *EVENT_MEMBER_KEY,
        "event_start_time",
        (col("rsvp_status_code") == ACCEPTED).cast("int").alias("accepted"),
    )
    # Gaps and islands: events in the same streak share an inclusive running count of breaks.
    break_flag = 1 - col("accepted")
    streaks = (
        Timelines.of(
            answers, "membership_id", ["event_start_time", "event_id"], hot_members
        )
        .total_before("earlier_breaks", break_flag)
        .rows()
        .groupBy("membership_id", (col("earlier_breaks") + break_flag).alias("run_no"))
        .agg(count("*").alias("events"), F.sum("accepted").alias("length"))
    )
    return streaks.groupBy("membership_id").agg(
        F.sum("events").alias("event_count"),
        F.sum("length").alias("accepted_count"),
        F.max("length").alias("longest_streak"),
        max_by("length", "run_no").alias("current_streak"),
    )


def lead_time_percentiles(
    rsvps: DataFrame, events: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute exact percentiles of seconds from answer to event start, by activity and status."""
    unique_events = deduplicate_by_id(EVENTS, events, through="event_start_time")
    enriched_events = salted_join(
        unique_events.dropna(subset="event_start_time"),
        deduplicate_by_id(TEAMS, teams, through="activity"),
        "team_id",
        hot=HotKeys.of(events, "team_id"),
    )
    answers = rsvps.where(is_answer()).dropna(subset="responded_time")
    enriched_answers = salted_join(
        answers, enriched_events, "event_id", "inner", HotKeys.of(rsvps, "event_id")
    )
    return exact_percentiles(
        enriched_answers.withColumn(
            "lead", seconds_between("responded_time", "event_start_time")
        ),
        ["activity", "rsvp_status_code"],
        "lead",
        {f"p{percentile}_seconds": percentile for percentile in (10, 50, 90)},
    ).withColumnRenamed("row_count", "rsvp_count")


def delay_quantiles(rsvps: DataFrame, events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of seconds from event creation to answer, by month."""
    percentiles = (50, 90, 99)
    answers = rsvps.where(is_answer()).dropna(subset="responded_time")
    creation_times = min_value_by_key(events, "event_id", "created_time")
    delay = seconds_between("created_time", "responded_time")
    quantiles = percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        salted_join(
            answers, creation_times, "event_id", "inner", HotKeys.of(rsvps, "event_id")
        )
        .groupBy(truncate_to_month("responded_time").alias("month_start"))
        .agg(
            count("*").alias("rsvp_count"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def rsvp_latest_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's latest answer to each event."""
    return get_latest_answers(Staged(spark, data_dir).rsvps)


def rsvp_answer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answer transition counts by month, previous status and new status."""
    return count_transitions(Staged(spark, data_dir).rsvps)


def event_answers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event's daily running totals by status, counting each member once."""
    return answers_by_day(Staged(spark, data_dir).rsvps)


def member_attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's longest and current streak of accepted events."""
    staged = Staged(spark, data_dir)
    return attendance_streaks(staged.rsvps, staged.events)


def response_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long before an event starts members accept or decline, by activity."""
    staged = Staged(spark, data_dir)
    return lead_time_percentiles(staged.rsvps, staged.events, staged.teams)


def approx_response_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long after event creation members respond, by month."""
    staged = Staged(spark, data_dir)
    return delay_quantiles(staged.rsvps, staged.events)


def _latest() -> Column:
    return F.max(struct("responded_time", "event_rsvp_id", "rsvp_status_code"))
