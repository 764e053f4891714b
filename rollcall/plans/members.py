"""Member activity, retention and churn metrics.

The source has no person id, so a member is a membership. Weeks start on Monday. RSVPs are reduced
to one row per member and period before any join or window, to avoid skew from very active members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lit,
    months_between,
    struct,
    when,
)

from rollcall.functions.times import truncate_to_month, truncate_to_week
from rollcall.operators.keys import min_value_by_key, union_all
from rollcall.operators.sketches import distinct_estimate, distinct_sketch
from rollcall.plans.staging import ACCEPTED, DECLINED, Staged, is_answer
from rollcall.sources.store import Store


def joining_dates(memberships: DataFrame) -> DataFrame:
    """Return each member's earliest ``joined_date``, excluding members without a valid one."""
    return min_value_by_key(memberships, "membership_id", "joined_date")


def filter_dated_answers(rsvps: DataFrame) -> DataFrame:
    """Keep accepted or declined RSVPs with a non-null member and response date."""
    return rsvps.where(is_answer()).dropna(subset=["membership_id", "responded_date"])


def count_new_and_returning(rsvps: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count members with any RSVP per week, split by whether they joined that week or earlier."""
    week = col("week_start")
    joining_week = truncate_to_week("joined_date")
    return (
        rsvps.select(
            "membership_id", truncate_to_week("responded_date").alias("week_start")
        )
        .distinct()
        .join(joining_dates(memberships), "membership_id")
        .where(week >= joining_week)
        .groupBy(week)
        .agg(
            count_if(week == joining_week).alias("new_members"),
            count_if(week > joining_week).alias("returning_members"),
        )
    )


def weekly_activity(
    memberships: DataFrame, rsvps: DataFrame, other_activity: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return one row per member for the joining week and each later week they accepted or declined.

    ``other_activity`` holds additional feeds of ``membership_id`` and ``activity_time`` that also
    mark a week as active.
    """
    status = col("rsvp_status_code")
    week = col("week_start")
    null_status = lit(None)
    joining_weeks = joining_dates(memberships).select(
        "membership_id", truncate_to_week("joined_date").alias("joining_week")
    )
    activity = union_all(
        [
            filter_dated_answers(rsvps).select(
                "membership_id", truncate_to_week("responded_date"), status
            ),
            joining_weeks.select("*", null_status),
            *(
                df.select(
                    "membership_id", truncate_to_week("activity_time"), null_status
                )
                for df in other_activity
            ),
        ]
    ).toDF("membership_id", "week_start", "rsvp_status_code")
    state = when(week == col("joining_week"), "new").otherwise("returning")
    return (
        activity.groupBy("membership_id", week)
        .agg(
            count_if(status == ACCEPTED).alias("accepted_rsvps"),
            count_if(status == DECLINED).alias("declined_rsvps"),
        )
        .join(joining_weeks, "membership_id")
        .where(week >= col("joining_week"))
        .select(
            "membership_id",
            week,
            state.alias("member_state"),
            "accepted_rsvps",
            "declined_rsvps",
        )
    )


def cohort_retention(memberships: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Compute the share of each cohort that responds in its joining month and each later month."""
    cohorts = joining_dates(memberships).select(
        "membership_id", truncate_to_month("joined_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    months_since = months_between("active_month", "cohort_month").cast("int")
    active_counts = (
        filter_dated_answers(rsvps)
        .select(
            "membership_id", truncate_to_month("responded_date").alias("active_month")
        )
        .distinct()
        .join(cohorts, "membership_id")
        .where(col("active_month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_members"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_members",
        (col("active_members") / col("cohort_size")).alias("retention_rate"),
    )


def growth_accounting(rsvps: DataFrame) -> DataFrame:
    """Count first-time, retained, reactivated and churned responders per week."""
    week = col("week_start")
    member_window = Window.partitionBy("membership_id").orderBy(week)
    days_since_last = datediff(week, lag(week).over(member_window))
    state = (
        when(days_since_last.isNull(), "first_time")
        .when(days_since_last == 7, "retained")
        .otherwise("revived")
    )
    # Each active week also emits a "due" row for the next week, so lapsed = due - retained.
    state_rows = array(
        struct(week, "state"),
        struct(date_add(week, 7).alias("week_start"), lit("due").alias("state")),
    )
    counts = {
        name: count_if(col("state") == name)
        for name in ("first_time", "retained", "revived", "due")
    }
    return (
        filter_dated_answers(rsvps)
        .select("membership_id", truncate_to_week("responded_date").alias("week_start"))
        .distinct()
        .withColumn("state", state)
        .select(inline(state_rows))
        .groupBy(week)
        .agg(
            (count("*") - counts["due"]).alias("active_members"),
            *(
                counts[name].alias(name)
                for name in ("first_time", "retained", "revived")
            ),
            (counts["due"] - counts["retained"]).alias("lapsed"),
        )
    )


def daily_member_sketches(rsvps: DataFrame) -> DataFrame:
    """Build a compact, mergeable distinct-count sketch of responding members for each date."""
    per_date = filter_dated_answers(rsvps).groupBy("responded_date")
    return per_date.agg(distinct_sketch("membership_id").alias("members"))


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and monthly distinct members using only the daily sketches."""
    periods = create_map(
        lit("week"),
        truncate_to_week("responded_date"),
        lit("month"),
        truncate_to_month("responded_date"),
    )
    return (
        sketches.select(
            explode(periods).alias("period_type", "period_start"), "members"
        )
        .groupBy("period_type", "period_start")
        .agg(distinct_estimate("members").alias("active_members"))
    )


def new_vs_returning_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning members with an RSVP per week."""
    staged = Staged(spark, data_dir)
    return count_new_and_returning(staged.rsvps, staged.memberships)


def member_weekly_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each member's active weeks, labelled new or returning."""
    staged = Staged(spark, data_dir)
    activity = weekly_activity(staged.memberships, staged.rsvps)
    return Store(spark, target).save("member_weekly_activity", activity)


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each joining-month cohort."""
    staged = Staged(spark, data_dir)
    return cohort_retention(staged.memberships, staged.rsvps)


def member_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active members by lifecycle state and count churned members."""
    return growth_accounting(Staged(spark, data_dir).rsvps)


def approx_active_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches of active members and estimate weekly and monthly counts from them."""
    sketches = daily_member_sketches(Staged(spark, data_dir).rsvps)
    return estimate_active_members(
        Store(spark, target).save("daily_member_sketches", sketches)
    )
