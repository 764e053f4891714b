"""Group events into regions by bounding box, host country or spatial density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
)

from rollcall.functions.geo import has_valid_coordinates
from rollcall.functions.times import truncate_to_month
from rollcall.operators.boxes import assign_regions
from rollcall.operators.graphs import connected_components
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.plans.attendance import (
    attendance_per_event,
    sum_columns,
    with_attendance_rate,
)
from rollcall.plans.staging import EVENTS, TEAMS, Staged, deduplicate_by_id
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store

UNKNOWN_REGION = "unknown"


def events_with_region(events: DataFrame, region_bounds: DataFrame) -> DataFrame:
    """Deduplicate events and assign each the ``region`` of the bounding box that contains it."""
    located = assign_regions(
        deduplicate_by_id(EVENTS, events, through="longitude"), region_bounds, "region"
    )
    return located.fillna({"region": UNKNOWN_REGION})


def event_dimension(
    events: DataFrame, teams: DataFrame, region_bounds: DataFrame
) -> DataFrame:
    """Return one row per event, enriched with its region and its team's activity and country."""
    located = events_with_region(events, region_bounds)
    host_teams = deduplicate_by_id(TEAMS, teams, through="country_code")
    enriched = salted_join(
        located, host_teams, "team_id", hot=HotKeys.of(events, "team_id")
    )
    return enriched.select("event_id", *host_teams.columns, *located.columns[2:])


def count_by_box(
    events: DataFrame, region_bounds: DataFrame, rsvps: DataFrame
) -> DataFrame:
    """Count events, distinct teams and events with at least one RSVP per region."""
    events_with_rsvps = rsvps.select(
        "event_id", lit(True).alias("has_rsvps")
    ).distinct()
    return (
        events_with_region(events, region_bounds)
        .join(events_with_rsvps, "event_id", "left")
        .groupBy("region")
        .agg(
            count("*").alias("num_events"),
            count_distinct("team_id").alias("num_teams"),
            count("has_rsvps").alias("events_with_rsvps"),
        )
    )


def count_by_country(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Count events and distinct teams by the host team's country."""
    return (
        deduplicate_by_id(EVENTS, events, through="team_id")
        .groupBy("team_id")
        .count()
        .join(
            deduplicate_by_id(TEAMS, teams, through="country_code"), "team_id", "left"
        )
        .groupBy(coalesce("country_code", lit(UNKNOWN_REGION)).alias("region"))
        .agg(F.sum("count").alias("num_events"), count("team_id").alias("num_teams"))
    )


def monthly_attendance(
    located_events: DataFrame, event_attendance: DataFrame
) -> DataFrame:
    """Aggregate events and attendance by region and start month, including events without RSVPs."""
    return with_attendance_rate(
        located_events.join(event_attendance, "event_id", "left")
        .groupBy("region", truncate_to_month("event_start_time").alias("month_start"))
        .agg(count("*").alias("num_events"), *sum_columns("accepted", "invited"))
    )


def dense_regions(
    events: DataFrame, cells_per_degree: int = 16, min_events: int = 2
) -> DataFrame:
    """Label each grid cell that has at least ``min_events`` events with its connected region.

    Cells are adjacent if they share a side or corner. A region is identified by its minimum cell.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    row, col = F.col("cell.row"), F.col("cell.col")
    cells = materialize(
        events.where(
            F.col("event_id").isNotNull() & has_valid_coordinates(latitude, longitude)
        )
        .groupBy(
            _cell(
                floor(latitude * cells_per_degree), floor(longitude * cells_per_degree)
            )
        )
        .agg(count_distinct("event_id").alias("num_events"))
        .where(F.col("num_events") >= min_events)
    )
    # Check only the four neighbours that sort before each cell, so each edge is emitted once.
    lower_neighbours = array(
        *(_cell(row + dr, col + dc) for dr, dc in ((0, -1), (-1, -1), (-1, 0), (-1, 1)))
    )
    edges = cells.select(
        F.col("cell").alias("high"), explode(lower_neighbours).alias("low")
    ).join(cells.select(F.col("cell").alias("low")), "low", "left_semi")
    labels = connected_components(materialize(edges)).toDF("cell", "region")
    labelled = cells.join(labels, "cell", "left").withColumn(
        "region", coalesce("region", "cell")
    )
    totals = labelled.groupBy("region").agg(
        count("*").alias("region_cells"), F.sum("num_events").alias("region_events")
    )
    # The grid bounds the number of cells, so join skew is not a concern even for the largest region.
    return labelled.join(totals, "region").select(
        row.alias("cell_row"),
        col.alias("cell_col"),
        "num_events",
        F.col("region.row").alias("region_row"),
        F.col("region.col").alias("region_col"),
        "region_cells",
        "region_events",
    )


def dim_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and overwrite the event dimension table."""
    staged = Staged(spark, data_dir)
    dimension = event_dimension(
        staged.events, staged.teams, staged.store.read("region_bounds")
    )
    return Store(spark, target).save("dim_events", dimension)


def events_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per region, with regions defined by bounding boxes."""
    staged = Staged(spark, data_dir)
    return count_by_box(staged.events, staged.store.read("region_bounds"), staged.rsvps)


def events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per region, using the host team's country as the region."""
    staged = Staged(spark, data_dir)
    return count_by_country(staged.events, staged.teams)


def region_monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly event counts and attendance for each region."""
    staged = Staged(spark, data_dir)
    located = events_with_region(staged.events, staged.store.read("region_bounds"))
    return monthly_attendance(located, attendance_per_event(staged.rsvps))


def event_regions_by_density(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store regions derived from event density, for use when no bounding boxes are defined."""
    with intermediate_scope(spark):
        regions = dense_regions(Staged(spark, data_dir).events)
        return Store(spark, target).save("dense_regions", regions)


def _cell(row: Column, col: Column) -> Column:
    return struct(row.cast("int").alias("row"), col.cast("int").alias("col")).alias(
        "cell"
    )
