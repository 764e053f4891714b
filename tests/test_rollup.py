"""Tests for each refresh mode of the stored rollup, using a small sample club."""

from datetime import date, datetime
from unittest import mock

import pytest

from rollcall.plans import refresh
from rollcall.plans.late_rows import RUN_LOG_TABLE, DirtyDateRefresher
from rollcall.plans.rollup import (
    ROLLUP,
    ROW_COUNTS,
    RollupTable,
    IncrementalRun,
    roll_up,
    stage_date_range,
    stage_dates,
)
from rollcall.plans.staging import RSVPS
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests import club
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    get_reference_sql,
    stopped_before_commit,
)

RAW_SCHEMA = (
    "event_rsvp_id string, event_id string, membership_id string,"
    " rsvp_status bigint, responded_at string"
)
FIRST = [row[:5] for row in club.TABLES["event_rsvps"]]
MOVED_RSVP = ("r5", "e2", "m9", 1, "2024-03-04 07:00:00")
LAST_DAY_RSVP = ("r8", "e1", "m3", 1, "2024-03-02 20:00:00")
LATE_RSVP = ("r9", "e2", "m1", 1, "2024-03-01 11:00:00")
SECOND_LOAD = [row for row in FIRST if row[0] != "r5"] + [
    MOVED_RSVP,
    LAST_DAY_RSVP,
    LATE_RSVP,
]

UNCHANGED_ROLLUP_ROWS = [club.EXPECTED_ROLLUP[0], *club.EXPECTED_ROLLUP[3:]]
RECOMPUTED_ROLLUP_ROWS = [
    ("e1", date(2024, 3, 2), 0, 1, 1, 0, 1, 1),
    ("e2", date(2024, 3, 4), 0, 1, 0, 0, 1, 0),
]
STALE_ROLLUP_ROW = club.EXPECTED_ROLLUP[2]
LATE_ROLLUP_ROW = ("e2", date(2024, 3, 1), 0, 1, 0, 0, 1, 0)


@pytest.fixture
def rollup(spark, tmp_path):
    rollup = RollupTable(Store(spark, str(tmp_path)), grain="day")
    rollup.rebuild(create_small_dataframe(spark, FIRST, RAW_SCHEMA))
    return rollup


def test_full_refresh_overwrites_entire_table(spark, rollup):
    assert to_multiset(rollup.read()) == to_multiset(club.EXPECTED_ROLLUP)
    rollup.rebuild(create_small_dataframe(spark, [LATE_RSVP], RAW_SCHEMA))
    assert to_multiset(rollup.read()) == to_multiset([LATE_ROLLUP_ROW])


def test_incremental_run_upserts_from_last_day_keeps_stale_keys_and_misses_late_rows(
    spark, rollup
):
    source_df = create_small_dataframe(spark, SECOND_LOAD, RAW_SCHEMA)
    first_day_df = rollup.table.read(["2024-03-01"])
    with stopped_before_commit(ROLLUP):
        rollup.refresh(source_df)
    assert to_multiset(rollup.read()) == to_multiset(club.EXPECTED_ROLLUP)

    first_run = rollup.refresh(source_df)
    second_run = rollup.refresh(source_df)
    assert first_run == IncrementalRun(
        "2024-03-02", 3, keys_inserted=1, keys_replaced=1, accepted_change=2
    )
    assert second_run == IncrementalRun(
        "2024-03-04", 1, keys_inserted=0, keys_replaced=1, accepted_change=0
    )
    assert to_multiset(rollup.read()) == to_multiset(
        [*UNCHANGED_ROLLUP_ROWS, *RECOMPUTED_ROLLUP_ROWS, STALE_ROLLUP_ROW]
    )
    assert rollup.table.read(["2024-03-01"]).inputFiles() == first_day_df.inputFiles()


def test_lookback_includes_late_rows_and_drops_stale_keys(spark, rollup):
    rollup.refresh_with_lookback(
        create_small_dataframe(spark, SECOND_LOAD, RAW_SCHEMA), days=1
    )
    assert to_multiset(rollup.read()) == to_multiset(
        [*UNCHANGED_ROLLUP_ROWS, *RECOMPUTED_ROLLUP_ROWS, LATE_ROLLUP_ROW]
    )


def test_backfill_drops_partition_with_no_source_rows(spark, rollup):
    rollup.backfill(
        create_small_dataframe(spark, [MOVED_RSVP], RAW_SCHEMA),
        date(2024, 3, 2),
        date(2024, 3, 3),
    )
    assert to_multiset(rollup.read()) == to_multiset(UNCHANGED_ROLLUP_ROWS)
    assert "2024-03-02" not in rollup.table.partitions


def test_refresh_without_high_watermark_reads_all_rows(spark, tmp_path):
    rollup = RollupTable(Store(spark, str(tmp_path)))
    rollup.refresh(create_small_dataframe(spark, FIRST[-1:], RAW_SCHEMA))
    run = rollup.refresh(create_small_dataframe(spark, FIRST, RAW_SCHEMA))
    assert run == IncrementalRun(
        None, 7, keys_inserted=4, keys_replaced=1, accepted_change=2
    )
    assert to_multiset(rollup.read()) == to_multiset(club.EXPECTED_ROLLUP)


def make_raw_rsvps(spark, *loads):
    """Build raw RSVPs from ``(month, rows)`` pairs, with ``loaded_at`` in that month of 2024."""
    rows = [
        (*row, datetime(2024, month, 3))
        for month, load_rows in loads
        for row in load_rows
    ]
    return create_small_dataframe(spark, rows, f"{RAW_SCHEMA}, loaded_at timestamp_ntz")


def test_late_arriving_row_rewrites_only_its_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    refresher = DirtyDateRefresher(store, RollupTable(store, grain="day"))
    refresher.run(make_raw_rsvps(spark, (3, FIRST)))
    folders_before = set(refresher.rollup.table.folders())
    source_df = make_raw_rsvps(spark, (3, FIRST), (5, [LATE_RSVP]))
    for table in (ROLLUP, RUN_LOG_TABLE):
        with stopped_before_commit(table):
            refresher.run(source_df)
    assert refresher.run(source_df) and not refresher.run(source_df)

    (rewritten_folder,) = folders_before - set(refresher.rollup.table.folders())
    assert rewritten_folder.endswith("=2024-03-01")
    expected = [
        (*row, 2 if row[1] == LATE_ROLLUP_ROW[1] else 1)
        for row in [*club.EXPECTED_ROLLUP, LATE_ROLLUP_ROW]
    ]
    assert to_multiset(refresher.read()) == to_multiset(expected)
    assert to_multiset(refresher.run_log.read().where("run_no = 2")) == to_multiset(
        [(2, LATE_ROLLUP_ROW[1], 1)]
    )

    refresher.rollup.rebuild(create_small_dataframe(spark, [MOVED_RSVP], RAW_SCHEMA))
    assert refresher.run(source_df)
    assert to_multiset(refresher.rollup.read()) == to_multiset(
        [*club.EXPECTED_ROLLUP, LATE_ROLLUP_ROW]
    )


def test_partially_processed_load_is_completed_by_next_run(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    noon = datetime(2024, 5, 1, 12)
    refresher = DirtyDateRefresher(store, RollupTable(store, "day"))
    undated_rsvp = ("r10", "e1", "m1", 1, None)
    evening = noon.replace(hour=18)
    batches = [
        [(*row, noon) for row in FIRST],
        [(*LATE_RSVP, noon), (*undated_rsvp, noon)],
        [(*undated_rsvp, noon), (*MOVED_RSVP, evening)],
        [(*undated_rsvp, evening), (*MOVED_RSVP, evening)],
    ]
    rows = []
    for run_no, new_rows in enumerate(batches, 1):
        rows += new_rows
        source_df = create_small_dataframe(
            spark, rows, f"{RAW_SCHEMA}, loaded_at timestamp_ntz"
        )
        if run_no == 3:
            with stopped_before_commit(RUN_LOG_TABLE):
                refresher.run(source_df)
        assert refresher.run(source_df) and not refresher.run(source_df)
        assert to_multiset(refresher.rollup.read()) == to_multiset(
            roll_up(RSVPS.stage(source_df))
        )
    logged_counts_df = refresher.run_log.read().groupBy("run_no").sum("rows_loaded")
    assert to_multiset(logged_counts_df) == to_multiset(enumerate(map(len, batches), 1))


def test_dirty_dates_are_pushed_down_as_merged_ranges(spark, messy_data, monkeypatch):
    monkeypatch.setattr("rollcall.plans.rollup._MAX_PUSHED_RANGES", 2)
    raw_df = Store(spark, messy_data).read(RSVPS.source)
    dates = [date(2024, 8, 1), date(2024, 12, 3), date(2024, 12, 1)]
    staged_df = stage_dates(raw_df, dates)
    plan = get_physical_plan(stage_dates(raw_df, dates))
    assert (
        "(responded_at,2024-08-01~)" in plan
        and "(responded_at,2024-12-01~)" not in plan
    )
    assert to_multiset(staged_df) == to_multiset(
        r for r in RSVPS.stage(raw_df).collect() if r.responded_date in dates
    )


def test_scheduled_runs_resume_after_interruption(spark, messy_data, tmp_path):
    def run():
        return refresh.rsvp_rollup_scheduled_runs(spark, messy_data, str(tmp_path))

    for table in ("rollup_runs", ROLLUP):
        with stopped_before_commit(table, after=1):
            run()
    assert_matches_sql(
        run(), messy_data, get_reference_sql("rsvp_rollup_scheduled_runs")
    )


def test_scheduled_runs_scan_rollup_only_after_external_write(
    spark, messy_data, tmp_path
):
    raw_df = Store(spark, messy_data).read(RSVPS.source)
    store = Store(spark, str(tmp_path))
    rollup = RollupTable(store)
    run_log = store.table("rollup_runs")

    def assert_last_log_entry_matches_rollup():
        entry = run_log.read().orderBy("run_time").tail(1)[0]
        rollup_rows = rollup.read().collect()
        assert entry.stored_rows == len(rollup_rows) > 0
        assert entry.stored_accepted == sum(
            row[ROW_COUNTS["accepted"]] for row in rollup_rows
        )

    with mock.patch.object(
        RollupTable, "read", side_effect=AssertionError("a whole scan")
    ):
        refresh.run_on_schedule(raw_df, rollup, run_log, refresh.MONTHLY_RUNS[-3:-1])
    assert_last_log_entry_matches_rollup()

    rollup.backfill(raw_df.limit(0), date.min, date(2024, 10, 31))
    refresh.run_on_schedule(raw_df, rollup, run_log, refresh.MONTHLY_RUNS[-1:])
    assert_last_log_entry_matches_rollup()


def test_plan_avoids_expand_and_pushes_down_date_filter(spark, messy_data):
    raw_df = Store(spark, messy_data).read(RSVPS.source)
    plan = get_physical_plan(roll_up(stage_date_range(raw_df, date(2024, 12, 1))))
    assert "Expand" not in plan
    assert "GreaterThanOrEqual(responded_at,2024-12-01)" in plan
    assert "event_rsvp_id" not in plan
