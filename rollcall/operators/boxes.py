"""Point-in-bounding-box lookup, implemented as an equi-join on one-degree grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from rollcall.operators.skew import salted_join

_MAX_BROADCAST_BOX_CELLS = 500_000
_CELL_COLUMNS = ["_cell_lat", "_cell_lon"]


def assign_regions(points: DataFrame, boxes: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``: the ``region_name`` of the bounding box that contains each point.

    Points are given by ``latitude`` and ``longitude``. Lower bounds are inclusive and upper bounds
    exclusive. Where boxes overlap, the lowest ``priority`` wins, then the lowest ``region_id``.
    Unmatched points get null. No point is dropped or duplicated.

    Each grid cell lists the boxes that intersect it, so a point is tested against only those boxes.
    """
    box = struct(
        "priority",
        "region_id",
        "region_name",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
    )
    box_cells = (
        boxes.where(
            (col("min_lat") < col("max_lat")) & (col("min_lon") < col("max_lon"))
        )
        .withColumn("_cell_lat", _explode_cells("min_lat", "max_lat", 90))
        .withColumn("_cell_lon", _explode_cells("min_lon", "max_lon", 180))
    )
    boxes_by_cell = box_cells.groupBy(*_CELL_COLUMNS).agg(
        sort_array(collect_list(box)).alias("_boxes")
    )
    indexed_points = points.withColumns(
        {
            "_cell_lat": _cell_index("latitude", 90),
            "_cell_lon": _cell_index("longitude", 180),
        }
    )
    if box_cells.count() <= _MAX_BROADCAST_BOX_CELLS:
        joined = indexed_points.join(broadcast(boxes_by_cell), _CELL_COLUMNS, "left")
    else:
        joined = salted_join(indexed_points, boxes_by_cell.hint("merge"), _CELL_COLUMNS)
    best_match = get(F.filter("_boxes", _contains_point), 0)
    return joined.select(*points.columns, best_match["region_name"].alias(output_col))


def _cell_index(coordinate_col: str, limit: int) -> Column:
    """Return the cell index, clamping out-of-range values to the edge cell on both join sides."""
    return floor(greatest(least(col(coordinate_col), lit(limit)), lit(-limit)))


def _explode_cells(min_col: str, max_col: str, limit: int) -> Column:
    return explode(sequence(_cell_index(min_col, limit), _cell_index(max_col, limit)))


def _contains_point(box: Column) -> Column:
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        (box["min_lat"] <= latitude)
        & (latitude < box["max_lat"])
        & (box["min_lon"] <= longitude)
        & (longitude < box["max_lon"])
    )
