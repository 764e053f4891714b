"""Tests for type conversions and staging views. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from rollcall.functions.casts import parse
from rollcall.functions.times import seconds_between, truncate_to_week
from rollcall.plans.staging import EVENTS, RSVPS, Staged, deduplicate_by_id
from rollcall.session import create_small_dataframe
from tests.support import to_multiset, get_physical_plan

PARSE_CASES = {
    "timestamp_ntz": {
        "2024-03-01 23:30:00": datetime(2024, 3, 1, 23, 30),
        "2024-03-01T23:30:00-05:00": datetime(2024, 3, 1, 23, 30),
        "2024-03-01T23:30:00.5Z": datetime(2024, 3, 1, 23, 30, 0, 500_000),
        "2024-03-31 02:30:00+99:99": datetime(2024, 3, 31, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
        "9999-12-31 23:59:59.999999": datetime.max,
        "0000-01-01 00:00:00": None,
        "2023-02-29 00:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 23:59:60": None,
        "2024-03-01 10:00:00.": None,
        "2024-03-01 10:00:00.1234567": None,
        "2024-03-01 10:00:00\n": None,
        "2024-03-01 10:00": None,
        "2024-03-01": None,
        "２０２４-03-01 10:00:00": None,
        "": None,
    },
    "int": {
        "01": 1,
        "+2": 2,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        " 1": None,
    },
    "double": {
        "59.913868": 59.913868,
        "-1E+2": -100.0,
        "59,9": None,
        ".5": None,
        "NaN": None,
    },
}
PARSE_CASES["date"] = {
    text: timestamp and timestamp.date()
    for text, timestamp in PARSE_CASES["timestamp_ntz"].items()
}


@pytest.mark.parametrize("target", PARSE_CASES)
def test_parse_accepts_only_exact_formats(spark, target):
    text_df = create_small_dataframe(
        spark, [(text,) for text in PARSE_CASES[target]], "text string"
    )
    assert (
        dict(text_df.select("text", parse(col("text"), target)).collect())
        == PARSE_CASES[target]
    )


def test_calendar_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    timestamps = [
        (datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 2, 30)),
        (datetime(2024, 4, 1, 0, 0, 0, 1), datetime(2024, 4, 1)),
    ]
    df = create_small_dataframe(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    result_df = df.select(seconds_between("a", "b"), truncate_to_week("a"))
    assert to_multiset(result_df) == to_multiset(
        [(3600, date(2024, 3, 25)), (-1, date(2024, 4, 1))]
    )


def test_typed_and_string_sources_stage_identically(spark):
    id_schema = "event_rsvp_id string, event_id int, membership_id string"
    typed_df = create_small_dataframe(
        spark,
        [("r", 7, "007", 2**40, datetime(2024, 3, 1, 9))],
        f"{id_schema}, rsvp_status bigint, responded_at timestamp_ntz",
    )
    string_df = typed_df.select(
        *(col(name).cast("string") for name in typed_df.columns)
    )
    expected = to_multiset(
        [("r", "7", "007", None, datetime(2024, 3, 1, 9), date(2024, 3, 1))]
    )
    assert (
        to_multiset(RSVPS.stage(typed_df))
        == to_multiset(RSVPS.stage(string_df))
        == expected
    )


def test_missing_column_raises(spark):
    with pytest.raises(ValueError, match="rsvp_status"):
        RSVPS.stage(create_small_dataframe(spark, [], "event_rsvp_id string"))


def test_published_views_are_temporary_and_support_column_pruning_and_pushdown(
    spark, messy_data
):
    Staged(spark, messy_data).publish()
    assert spark.catalog.getTable("stg_events").isTemporary
    plan = get_physical_plan(
        spark.sql("SELECT team_id FROM stg_events WHERE event_id = 'e1'")
    )
    assert "ReadSchema: struct<event_id:string,team_id:string>" in plan
    assert "EqualTo(event_id,e1)" in plan


def test_deduplication_orders_nulls_last_and_nan_after_numbers(spark):
    start = datetime(2024, 1, 1)
    rows = [
        ("e", None, start, start, 1.0),
        ("e", "t", None, start, 1.0),
        ("e", "t", start, None, float("nan")),
        ("e", "t", start, None, 99.0),
        ("e", "t", start, None, None),
        (None, "a", start, start, 1.0),
    ]
    time_schema = "event_start_time timestamp_ntz, event_end_time timestamp_ntz"
    events_df = create_small_dataframe(
        spark, rows, f"event_id string, team_id string, {time_schema}, latitude double"
    )
    assert to_multiset(
        deduplicate_by_id(EVENTS, events_df, through="latitude")
    ) == to_multiset([rows[3]])
