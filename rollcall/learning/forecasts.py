"""Forecast event turnout and daily active teams, and save each with its backtest error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from rollcall.functions.times import add_days, cast_to_date, day
from rollcall.learning.behaviour import CUTOFF_DATE, HORIZON_DAYS
from rollcall.learning.common import DECIMALS, save_estimates
from rollcall.operators.skew import salted_join
from rollcall.plans.answers import EVENT_MEMBER_KEY
from rollcall.plans.staging import ACCEPTED, Staged
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store

# Weight of the global median prior, expressed as a number of a team's own events.
_PRIOR_EVENTS = 0.5


def compute_event_turnouts(events: DataFrame, rsvps: DataFrame, cut: date) -> DataFrame:
    """Count the members who accepted each dated event, both in total and before ``cut``."""
    acceptance_counts = (
        rsvps.where(col("rsvp_status_code") == ACCEPTED)
        .dropna(subset=EVENT_MEMBER_KEY)
        .groupBy(*EVENT_MEMBER_KEY)
        .agg(F.min("responded_date").alias("first_date"))
        .groupBy("event_id")
        .agg(
            count("*").alias("actual_turnout"),
            count_if(col("first_date") < day(cut)).alias("known_turnout"),
        )
    )
    return (
        events.groupBy("event_id")
        .agg(
            F.min("team_id").alias("team_id"),
            cast_to_date(F.min("event_start_time")).alias("start"),
        )
        .dropna(subset=["event_id", "start"])
        .join(acceptance_counts, "event_id", "left")
        .fillna(0)
    )


def predict_turnouts(turnouts: DataFrame, cut: date, days: int) -> DataFrame:
    """Predict event turnout for ``days`` days from ``cut``, with the global median as ``baseline``.

    Predictions use the team's historical median turnout, since the median minimizes absolute error.
    They are shrunk towards the global median for teams with few events, and are never lower than
    the number of acceptances already received.
    """
    history = turnouts.where(col("start") < day(cut))
    # An exact median keeps one count per distinct value, and turnout has low cardinality.
    global_median, baseline = history.agg(
        median("known_turnout"), median("actual_turnout")
    ).first()
    team_stats = history.groupBy("team_id").agg(
        median("known_turnout").alias("usual"), count("*").alias("events")
    )
    event_count = col("events")
    global_median = global_median or 0.0
    smoothed_median = (event_count * col("usual") + _PRIOR_EVENTS * global_median) / (
        event_count + _PRIOR_EVENTS
    )
    upcoming = turnouts.where(
        col("start").between(day(cut), day(add_days(cut, days - 1)))
    )
    return salted_join(upcoming, team_stats, "team_id").select(
        "event_id",
        "actual_turnout",
        greatest(coalesce(smoothed_median, lit(global_median)), "known_turnout").alias(
            "predicted_turnout"
        ),
        lit(baseline or 0.0).alias("baseline"),
    )


def predict_active_teams(
    events: DataFrame, first: date, days: int, half_life_days: float
) -> DataFrame:
    """Predict how many teams start an event each day from a weighted mean of the same weekday.

    Weights decay exponentially with a half-life of ``half_life_days``. History starts on the first
    date with an event, and a weekday with no history falls back to the weighted mean of all days.
    """
    offset = datediff(cast_to_date("event_start_time"), day(first)).alias("offset")
    daily_counts = (
        events.select(offset, "team_id")
        .where(col("team_id").isNotNull() & (col("offset") < days))
        .groupBy("offset")
        .agg(count_distinct("team_id").alias("actual_teams"))
    )
    start_offset = least(F.min("offset"), lit(0))
    calendar = daily_counts.agg(
        explode(sequence(start_offset, lit(days - 1))).alias("offset")
    )
    weight = when(col("offset") < 0, F.pow(2, col("offset") / half_life_days))

    def compute_weighted_mean(window: WindowSpec) -> Column:
        total = F.sum(weight * col("actual_teams")).over(window)
        return try_divide(total, F.sum(weight).over(window))

    # Both windows hold only one row per day.
    weekday_window = Window.partitionBy(pmod("offset", 7))
    global_window = Window.partitionBy()
    predicted = F.round(
        coalesce(
            compute_weighted_mean(weekday_window),
            compute_weighted_mean(global_window),
            lit(0.0),
        ),
        DECIMALS,
    )
    return (
        calendar.join(daily_counts, "offset", "left")
        .fillna(0)
        .withColumn("predicted_teams", predicted)
        .where(col("offset") >= 0)
        .withColumn("forecast_date", date_add(day(first), "offset"))
        .select("forecast_date", "actual_teams", "predicted_teams")
    )


def forecast_event_turnout(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut: date = CUTOFF_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Save predicted and actual turnout for each event in the ``days`` days starting at ``cut``."""
    staged = Staged(spark, data_dir)
    actual = col("actual_turnout")
    metrics = {
        "mean_absolute_error": avg(F.abs(col("predicted_turnout") - actual)),
        "baseline_error": avg(F.abs(col("baseline") - actual)),
    }
    with intermediate_scope(spark):
        turnouts = materialize(compute_event_turnouts(staged.events, staged.rsvps, cut))
        forecast = predict_turnouts(turnouts, cut, days)
        return save_estimates(
            Store(spark, target), "event_turnout", forecast, metrics, ["baseline"]
        )


def forecast_daily_active_teams(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date = date(2024, 12, 1),
    days: int = 28,
    half_life_days: float = 21.0,
) -> DataFrame:
    """Save predicted and actual daily counts of teams starting an event, beginning at ``first``."""
    forecast = predict_active_teams(
        Staged(spark, data_dir).events, first, days, half_life_days
    )
    total_abs_error = F.sum(F.abs(col("predicted_teams") - col("actual_teams")))
    metrics = {"relative_error": try_divide(total_abs_error, F.sum("actual_teams"))}
    return save_estimates(
        Store(spark, target), "active_teams_forecast", forecast, metrics
    )
