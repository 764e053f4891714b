"""Segment teams by size, event cadence and RSVP behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    median,
    stddev_pop,
    try_divide,
)

from rollcall.functions.times import cast_to_date, day
from rollcall.learning.common import (
    DECIMALS,
    fit_kmeans_centroids,
    find_nearest_centroid,
    save_estimates,
    compute_silhouette,
)
from rollcall.plans.staging import Staged
from rollcall.plans.teams import build_scorecard
from rollcall.session import intermediate_scope, materialize, create_small_dataframe
from rollcall.sources.store import Store

# Segment labels for each trait, as (below average, above average).
TRAITS = {
    "size": ("small", "large"),
    "frequency": ("rarely meeting", "often meeting"),
    "spacing": ("in bursts", "well spaced"),
    "irregularity": ("regular", "irregular"),
    "silence": ("current", "lapsed"),
    "acceptance": ("reluctant", "keen"),
    "participation": ("few answering", "most answering"),
}
_TRAIT_Z_SCORE_THRESHOLD = 0.5
# Clip z-scores so that a single outlier team does not get its own segment.
_MAX_Z_SCORE = 3.0


def compute_event_cadence(events: DataFrame, as_of: date) -> DataFrame:
    """Return each team's median gap between event days, its variation, and days since the last.

    A team with all its events on one day has a gap of 0. Each window holds one row per day.
    """
    event_days = (
        events.select("team_id", cast_to_date("event_start_time").alias("day"))
        .dropna()
        .distinct()
    )
    gap = datediff("day", lag("day").over(Window.partitionBy("team_id").orderBy("day")))
    return (
        event_days.withColumn("gap", gap)
        .groupBy("team_id")
        .agg(
            coalesce(median("gap"), lit(0.0)).alias("median_gap_days"),
            F.round(stddev_pop("gap") / avg("gap"), DECIMALS).alias("gap_variation"),
            greatest(datediff(day(as_of), F.max("day")), lit(0)).alias("days_silent"),
        )
    )


def with_standardized_traits(scorecards: DataFrame) -> DataFrame:
    """Add clipped trait z-scores to scorecards with cadence columns, imputing nulls as the mean."""
    raw_traits = {
        "size": log1p("member_count"),
        "frequency": log1p("event_count"),
        "spacing": log1p("median_gap_days"),
        "irregularity": log1p("gap_variation"),
        "silence": log1p("days_silent"),
        "acceptance": col("attendance_rate"),
        "participation": try_divide(
            "answering_members", greatest("member_count", "answering_members")
        ),
    }
    moments = (
        array(*(F.round(statistic(value), DECIMALS) for value in raw_traits.values()))
        for statistic in (avg, stddev_pop)
    )
    means, stddevs = scorecards.agg(*moments).first()
    z_scores = {
        name: coalesce((value - (mean or 0.0)) / (stddev or 1.0), lit(0.0))
        for (name, value), mean, stddev in zip(raw_traits.items(), means, stddevs)
    }
    return scorecards.withColumns(
        {
            name: greatest(least(z, lit(_MAX_Z_SCORE)), lit(-_MAX_Z_SCORE))
            for name, z in z_scores.items()
        }
    )


def build_segment_label(centroid: list[float]) -> str:
    """Build a segment label from the traits whose absolute z-score reaches the threshold."""
    trait_labels = [
        labels[z > 0]
        for labels, z in zip(TRAITS.values(), centroid)
        if abs(z) >= _TRAIT_Z_SCORE_THRESHOLD
    ]
    return ", ".join(trait_labels) or "typical"


def segment_teams_by_engagement(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    count: int = 5,
    as_of: date = date(2025, 1, 1),
) -> DataFrame:
    """Save each team's k-means segment and underlying metrics, along with the segment centroids.

    Cluster separation is reported as the mean silhouette score, from 0 to 1.
    """
    staged = Staged(spark, data_dir)
    store = Store(spark, target)
    with intermediate_scope(spark):
        scorecards = build_scorecard(
            staged.teams, staged.memberships, staged.events, staged.rsvps
        )
        scorecards = scorecards.join(
            compute_event_cadence(staged.events, as_of), "team_id", "left"
        )
        teams = with_standardized_traits(materialize(scorecards))
        points = teams.select(
            "team_id", array(*TRAITS).alias("point"), lit(1).alias("weight")
        )
        centroids = fit_kmeans_centroids(points, "team_id", count, "weight")

        labels = [build_segment_label(centroid) for centroid in centroids]
        schema = ", ".join(
            ["segment_id int, name string", *(f"{trait} double" for trait in TRAITS)]
        )
        segments = [(i, labels[i], *centroid) for i, centroid in enumerate(centroids)]
        store.save("segments", create_small_dataframe(spark, segments, schema))
        assigned = teams.withColumn(
            "segment_id", find_nearest_centroid(list(TRAITS), centroids)
        ).select(
            "team_id",
            "segment_id",
            get(lit(labels), "segment_id").cast("string").alias("segment_name"),
            "member_count",
            "event_count",
            "answering_members",
            "attendance_rate",
            "median_gap_days",
            "gap_variation",
            "days_silent",
            F.round(compute_silhouette(list(TRAITS), centroids), DECIMALS).alias(
                "silhouette"
            ),
        )
        metrics = {"mean_silhouette": avg("silhouette")}
        return save_estimates(store, "team_segments", assigned, metrics)
