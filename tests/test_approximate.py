"""Test that approximate jobs stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, when

from rollcall.operators.sketches import (
    KeyFilter,
    count_missing_keys,
    find_heavy_hitters,
    find_definite_orphans,
)
from rollcall.plans.answers import approx_response_delay_quantiles
from rollcall.plans.audits import (
    SKEW_PRONE_COLUMNS,
    approx_dominant_keys,
    approx_orphan_screen,
)
from rollcall.plans.members import approx_active_members
from tests.support import to_multiset, query_duckdb, get_physical_plan


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_data, sample_data):
    return messy_data if request.param == "messy" else str(sample_data / "sf0.1")


def test_active_members(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT kind, CAST(date_trunc(kind, responded_date) AS DATE),
            count(DISTINCT membership_id)
        FROM (SELECT *, unnest(['week', 'month']) AS kind FROM staged_rsvps)
        WHERE rsvp_status IN (1, 2) AND membership_id IS NOT NULL AND responded_date IS NOT NULL
        GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2] for row in approx_active_members(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_delay_quantiles(spark, data_dir):
    delays = defaultdict(list)
    for month, delay in query_duckdb(
        data_dir,
        """SELECT CAST(date_trunc('month', responded_time) AS DATE),
            floor((epoch_us(responded_time) - epoch_us(created)) / 1e6) AS delay
        FROM staged_rsvps
        JOIN (SELECT event_id, min(created_time) AS created FROM staged_events GROUP BY 1)
            USING (event_id)
        WHERE rsvp_status IN (1, 2) AND delay IS NOT NULL""",
    ):
        delays[month].append(delay)
    result = approx_response_delay_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in result} == {
        month: len(d) for month, d in delays.items()
    }
    for month, n, *estimates in result:
        sorted_delays = sorted(delays[month])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n), n)
            assert sorted_delays[low - 1] <= estimate <= sorted_delays[high - 1]


def test_dominant_keys(spark, data_dir):
    result = approx_dominant_keys(spark, data_dir).collect()
    for source in SKEW_PRONE_COLUMNS:
        table, column = source.split(".")
        values = query_duckdb(
            data_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        counts, total = Counter(value for (value,) in values), len(values)
        reported = {row.key_value: row for row in result if row.source_column == source}
        assert {key for key, n in counts.items() if n >= total / 100} <= set(reported)
        for key, row in reported.items():
            assert counts[key] >= total / 200
            assert row.total_rows == total
            assert abs(row.estimated_rows - counts[key]) <= total / 200


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 100 == 0, "one percent").otherwise(
        col("id").cast("string")
    )
    df = spark.range(0, 300_000, numPartitions=6).select(value.alias("value"))
    (heavy_hitter,) = find_heavy_hitters(df, "value", 0.01).collect()
    assert heavy_hitter.key_value == "one percent"
    assert heavy_hitter.estimated_rows == pytest.approx(3_000, abs=750)


def test_orphan_screen(spark, data_dir):
    orphans = to_multiset(
        query_duckdb(
            data_dir,
            """SELECT membership_id, count(*) FROM event_rsvps
            ANTI JOIN memberships USING (membership_id)
            WHERE membership_id IS NOT NULL GROUP BY 1""",
        )
    )
    reported = to_multiset(approx_orphan_screen(spark, data_dir))
    assert reported <= orphans
    assert (orphans - reported).total() <= max(3, 0.02 * orphans.total())


def test_bloom_filter_too_large_to_broadcast_finds_same_keys_in_one_scan(skewed_spark):
    children = skewed_spark.range(3_000)
    parents = skewed_spark.range(2_000)
    baseline = to_multiset(find_definite_orphans(children, parents, "id"))
    with mock.patch("rollcall.operators.sketches._BLOOM_ROWS_TO_BROADCAST", 6):
        assert to_multiset(find_definite_orphans(children, parents, "id")) == baseline
        plan = get_physical_plan(
            count_missing_keys(children, KeyFilter.of(parents, ["id"]))
        )
    assert plan.count("Range (0, 3000") == 1 and "Broadcast" not in plan
    assert (
        baseline <= to_multiset((n, 1) for n in range(2_000, 3_000))
        and baseline.total() >= 980
    )
