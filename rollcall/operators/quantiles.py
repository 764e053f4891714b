"""Exact percentiles of large groups, without sorting any group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    shiftright,
    struct,
    when,
)

_BITS_PER_BAND = 14


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``row_count`` and the named nearest-rank percentiles of an integer column per group.

    Values are counted and then ranked in two stages: within bands of 2**14 consecutive integers,
    and across bands within the group. Only the bands that contain a target rank are sorted.
    """
    value_counts = (
        df.groupBy(struct(*keys).alias("group"), col(value_col).alias("value"))
        .count()
        .withColumn("band", shiftright("value", _BITS_PER_BAND))
    )
    group_window = Window.partitionBy("group")
    ranks = {
        name: expr(f"(row_count * {p} + 99) div 100") for name, p in percentiles.items()
    }
    bands = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("row_count", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
    )
    rank_in_band = [
        (rank - col("below")).between(1, col("size")) for rank in ranks.values()
    ]
    target_bands = bands.where(array_contains(array(*rank_in_band), True))

    band_window = Window.partitionBy("group", "band").orderBy("value")
    cumulative_count = col("reached")
    return (
        value_counts.join(target_bands, ["group", "band"])
        .withColumn("reached", col("below") + F.sum("count").over(band_window))
        .groupBy("group")
        .agg(
            F.max("row_count").alias("row_count"),
            *(
                F.min(when(cumulative_count >= r, col("value"))).alias(name)
                for name, r in ranks.items()
            ),
        )
        .select("group.*", "row_count", *percentiles)
    )
