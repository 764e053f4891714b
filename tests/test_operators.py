"""Tests for the generic operators: correctness against brute force, and skew handling."""

import math
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from rollcall.operators.boxes import assign_regions
from rollcall.operators.graphs import connected_components, to_undirected
from rollcall.operators.quantiles import exact_percentiles
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.session import materialize, create_small_dataframe
from rollcall.sources.store import Store
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def skewed_rows(skewed_spark):
    """Return a DataFrame with 50% duplicates of one hot key, 25% null keys and 25% unique keys."""
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 4 == 1, col("id").cast("string")
    )
    return materialize(
        skewed_spark.range(0, 400, numPartitions=8).select(key.alias("key"))
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_including_null(skewed_rows):
    hot_keys = HotKeys.of(skewed_rows, "key")
    assert to_multiset(
        skewed_rows.where(hot_keys.include("key")).distinct()
    ) == to_multiset([("hot",), (None,)])


def test_detects_hot_keys_per_column(skewed_rows):
    numbered_df = skewed_rows.withColumn("row", monotonically_increasing_id())
    assert [
        len(hot_keys.hashes) for hot_keys in HotKeys.of_each(numbered_df, "row", "key")
    ] == [0, 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed_spark, skewed_rows, how):
    dim_df = create_small_dataframe(
        skewed_spark, [("hot", 1), ("5", 2), (None, 3)], "key string, n int"
    )
    salted_df = salted_join(skewed_rows, dim_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(skewed_rows.join(dim_df, "key", how))


def test_duplicate_rows_are_distributed_across_partitions(skewed_spark, skewed_rows):
    dim_df = create_small_dataframe(skewed_spark, [("hot", 1)], "key string, n int")
    is_hot_key = col("key") == "hot"
    assert (
        largest_partition_fraction(
            skewed_rows.join(dim_df, "key", "left").where(is_hot_key)
        )
        == 1
    )
    assert (
        largest_partition_fraction(
            salted_join(skewed_rows, dim_df, "key").where(is_hot_key)
        )
        < 1
    )

    timelines = Timelines.of(
        skewed_rows.dropna().withColumn("time", lit(1)), "key", ["time"]
    )
    assert (
        timelines.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 100
    )


def test_sliced_timelines_match_sequential_scan(skewed_spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"k{n % 30}"]),
            n,
            rng.choice([None] * 9 + [n]),
        )
        for n in rng.sample(range(300), 300)
    ]
    value_col = col("value")
    input_df = materialize(
        create_small_dataframe(skewed_spark, rows, "key string, n int, value int")
    )
    result = (
        Timelines.of(input_df, "key", ["n"])
        .previous("previous", value_col)
        .where(col("n") % 7 != 0)
        .total_before("total", value_col)
        .following("next", col("n"))
    )
    assert result.sliced is not None

    expected = []
    for key, n, value in rows:
        preceding = [(m, v) for k, m, v in rows if k == key and m < n and v is not None]
        following = [m for k, m, _ in rows if k == key and m > n and m % 7]
        total = sum(v for m, v in preceding if m % 7)
        if n % 7:
            previous = max(preceding, default=(0, None))[1]
            expected.append(
                (key, n, value, previous, total, min(following, default=None))
            )
    assert to_multiset(result.rows()) == to_multiset(expected)


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1, 301), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (7000, 7000),
        (None, 1),
    ]
    labels_df = connected_components(
        to_undirected(create_small_dataframe(spark, edges, "a int, b int"))
    )
    expected = [*((n, 1) for n in chain), *((n, 500) for n in [*range(500, 600), 999])]
    assert to_multiset(labels_df) == to_multiset(expected)


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(501)],
        "tied": [5] * 40 + [2**40],
        None: [-1],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = {"low": 1, "middle": 50, "high": 100}
    result = exact_percentiles(
        create_small_dataframe(spark, rows, "g string, v long"), ["g"], "v", percentiles
    )
    assert to_multiset(result) == to_multiset(
        (
            name,
            len(v),
            *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles.values()),
        )
        for name, v in groups.items()
    )


def test_assign_regions_uses_shuffle_join_above_broadcast_limit(spark, messy_data):
    store = Store(spark, messy_data)
    points_df = store.read("team_events")
    boxes_df = store.read("region_bounds")
    broadcast_df = assign_regions(points_df, boxes_df, "region")
    with mock.patch("rollcall.operators.boxes._MAX_BROADCAST_BOX_CELLS", 0):
        shuffled_df = assign_regions(points_df, boxes_df, "region")
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert to_multiset(shuffled_df) == to_multiset(broadcast_df)
