"""Impute missing event coordinates and cluster events into geographic areas."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    get,
    lit,
    max_by,
    struct,
    when,
)

from rollcall.functions.geo import distance_km, has_valid_coordinates, to_unit_vector
from rollcall.functions.times import cast_to_date, day
from rollcall.learning.behaviour import CUTOFF_DATE
from rollcall.learning.common import (
    DECIMALS,
    fit_kmeans_centroids,
    find_nearest_centroid,
    save_estimates,
)
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.plans.staging import EVENTS, TEAMS, Staged, deduplicate_by_id
from rollcall.session import intermediate_scope, materialize, create_small_dataframe
from rollcall.sources.store import Store

NEAR_KM = 25

_CELLS_PER_DEGREE = 4
_CENTROID_SCHEMA = "area_id int, centre_latitude double, centre_longitude double"


def has_position() -> Column:
    return has_valid_coordinates(col("latitude"), col("longitude"))


def aggregate_grid_cells(located_events: DataFrame, *keys: str) -> DataFrame:
    """Count ``events`` and sum their coordinates per key and grid cell.

    The sums use decimals so that they do not depend on task completion order.
    """
    cell = struct(
        *(floor(col(c) * _CELLS_PER_DEGREE) for c in ("latitude", "longitude"))
    )
    return located_events.groupBy(*keys, cell.alias("cell")).agg(
        F.count("*").alias("events"),
        *(
            F.sum(col(c).cast("decimal(9,6)")).alias(c)
            for c in ("latitude", "longitude")
        ),
    )


def get_modal_locations(cells: DataFrame, *keys: str) -> DataFrame:
    """Return the mean position in each key's most frequent grid cell as ``spot``.

    Using only that cell makes the result robust to outliers such as away games.
    """
    cell_totals = cells.groupBy(*keys, "cell").agg(
        *(F.sum(name).alias(name) for name in ("events", "latitude", "longitude"))
    )
    location = struct(
        *(_mean_coordinate(name).alias(name) for name in ("latitude", "longitude"))
    )
    return cell_totals.groupBy(*keys).agg(
        max_by(location, struct("events", "cell")).alias("spot")
    )


def estimate_positions(
    events: DataFrame, teams: DataFrame, held_out_from: date
) -> DataFrame:
    """Estimate coordinates for events that lack them and for those on or after ``held_out_from``.

    Each event gets its team's modal location, falling back to that of the team's country and then
    of all events. Only events that have valid coordinates and are not held out are used to train.
    """
    is_after_cutoff = (
        cast_to_date("event_start_time") >= day(held_out_from)
    ).eqNullSafe(True)
    countries = deduplicate_by_id(TEAMS, teams, through="country_code").drop("activity")
    hot_keys = HotKeys.of(events, "team_id")
    events = materialize(
        salted_join(
            deduplicate_by_id(EVENTS, events, through="longitude"),
            countries,
            "team_id",
            hot=hot_keys,
        )
    )
    cells = aggregate_grid_cells(
        events.where(has_position() & ~is_after_cutoff), "team_id", "country_code"
    )
    global_location = get_modal_locations(cells).first().spot or (None, None)

    to_impute = events.where(~has_position() | is_after_cutoff)
    keys = ("team_id", "country_code")
    for key, hot_keys in zip(keys, HotKeys.of_each(to_impute, *keys)):
        to_impute = salted_join(
            to_impute,
            get_modal_locations(cells, key).toDF(key, f"{key}_spot"),
            key,
            hot=hot_keys,
        )
    location = coalesce("team_id_spot", "country_code_spot")
    estimates = [
        coalesce(location[name], lit(fallback).cast("double")).alias(f"est_{name}")
        for name, fallback in zip(("latitude", "longitude"), global_location)
    ]
    return to_impute.select(
        "event_id",
        has_position().alias("held_out"),
        *estimates,
        "latitude",
        "longitude",
    )


def fit_area_centroids(
    located_events: DataFrame, count: int
) -> list[tuple[int, float, float]]:
    """Return the id, latitude and longitude of up to ``count`` area centroids.

    K-means runs on grid cells weighted by event count, so the cost of an iteration does not depend
    on the number of events.
    """
    with intermediate_scope(located_events.sparkSession):
        cells = materialize(aggregate_grid_cells(located_events))
        point = array(
            *to_unit_vector(_mean_coordinate("latitude"), _mean_coordinate("longitude"))
        ).alias("point")
        centroids = fit_kmeans_centroids(
            cells.select("cell", point, "events"), "cell", count, "events"
        )
    positions = {
        tuple(
            round(math.degrees(angle), DECIMALS)
            for angle in _vector_to_lat_lon(*centroid)
        )
        for centroid in centroids
    }
    return [(area_id, *position) for area_id, position in enumerate(sorted(positions))]


def assign_areas(located_events: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign each event to its nearest area. ``areas`` must be small enough to collect.

    Chord distance is used, since it gives the same ranking as great-circle distance.
    """
    vector = array(*to_unit_vector(col("centre_latitude"), col("centre_longitude")))
    centroids = sorted(areas.withColumn("vector", vector).collect())
    axes = dict(zip("xyz", to_unit_vector(col("latitude"), col("longitude"))))
    nearest_index = find_nearest_centroid(
        list(axes), [centroid.vector for centroid in centroids]
    )
    area_cols = (
        get(lit([centroid[name] for centroid in centroids]), "closest")
        .cast(dtype)
        .alias(name)
        for name, dtype in areas.dtypes
    )
    assigned = located_events.withColumns(axes).withColumn("closest", nearest_index)
    return assigned.select(*located_events.columns, *area_cols)


def impute_event_coordinates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    held_out_from: date = CUTOFF_DATE,
) -> DataFrame:
    """Save imputed coordinates for events that lack them, plus held-out events to measure error."""
    staged = Staged(spark, data_dir)
    actual_cols = ["latitude", "longitude"]
    coordinates = map(col, [*actual_cols, "est_latitude", "est_longitude"])
    error_km = when(col("held_out"), distance_km(*coordinates))
    metrics = {
        "held_out_events": F.count(error_km),
        "mean_error_km": avg(error_km),
        "share_near": avg((error_km <= NEAR_KM).cast("int")),
    }
    with intermediate_scope(spark):
        estimates = estimate_positions(staged.events, staged.teams, held_out_from)
        store = Store(spark, target)
        return save_estimates(
            store, "event_positions", estimates, metrics, helpers=actual_cols
        )


def cluster_event_areas(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 20
) -> DataFrame:
    """Fit and save up to ``count`` area centroids, and assign each located event to the nearest."""
    events = deduplicate_by_id(
        EVENTS, Staged(spark, data_dir).events, through="longitude"
    )
    located_events = events.where(has_position()).select(
        "event_id", "latitude", "longitude"
    )
    areas = create_small_dataframe(
        spark, fit_area_centroids(located_events, count), _CENTROID_SCHEMA
    )
    return assign_areas(located_events, Store(spark, target).save("event_areas", areas))


def _mean_coordinate(coordinate: str) -> Column:
    return col(coordinate).cast("double") / col("events")


def _vector_to_lat_lon(x: float, y: float, z: float) -> tuple[float, float]:
    return math.atan2(z, math.hypot(x, y)), math.atan2(y, x)
