"""Any sequence of run types on one rollup produces the exact result or raises a clear error."""

import random
from datetime import date, datetime

import pytest

from rollcall.cli import main
from rollcall.plans.maintained import STATE_TABLE, MaintainedRollup, RollupConflictError
from rollcall.plans.refresh import rsvp_rollup_full_refresh
from rollcall.plans.rollup import ROLLUP, RollupTable, count_per_member
from rollcall.plans.staging import RSVPS
from rollcall.plans.upkeep import RollupUpkeep, rsvp_rollup_from_changes
from rollcall.session import create_small_dataframe
from rollcall.sources.captured import Position
from rollcall.sources.layered import BASE
from rollcall.sources.store import Store
from rollcall.streaming.arrivals import LiveRollup, stream_rsvp_daily_rollup
from rollcall.streaming.job import SCHEMAS
from tests import club, made_up
from tests.support import to_multiset, stopped_before_commit
from tests.test_rollup import FIRST, LATE_RSVP, MOVED_RSVP, LAST_DAY_RSVP, RAW_SCHEMA

NOON = datetime(2025, 1, 1, 12)
MARCH = (date(2024, 3, 1), date(2024, 3, 2))
NEWER_CHANGES = [
    (5, "U", NOON, 1, *MOVED_RSVP),
    (6, "D", NOON, 1, "r6", *[None] * 4),
    (7, "I", NOON, 1, *LATE_RSVP),
]
OLDER_CHANGES = [
    (1, "U", NOON, 2, "r5", "e7", "m9", 2, None),
    (2, "U", NOON, 2, *FIRST[5]),
]
LAST = [(8, "D", NOON, 3, "r1", *[None] * 4), (9, "I", NOON, 3, *LAST_DAY_RSVP)]


def reference_rollup(changes, rows=FIRST):
    latest_by_id = {
        change[4]: change for change in sorted(changes, key=lambda change: change[0])
    }
    rows = [row for row in rows if row[0] not in latest_by_id]
    rows += [change[4:] for change in latest_by_id.values() if change[1] != "D"]
    keys = [(row[1], row[4] and date.fromisoformat(row[4][:10])) for row in rows]

    def compute_measures(key):
        members_by_status = [
            [r[2] for r, k in zip(rows, keys) if (k, r[3]) == (key, s)]
            for s in range(3)
        ]
        return *map(len, members_by_status), *(
            len(set(members) - {None}) for members in members_by_status
        )

    return to_multiset((*key, *compute_measures(key)) for key in set(keys))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def upkeep(spark, warehouse):
    maintainer = RollupUpkeep(warehouse, "day")
    maintainer.full_refresh(create_small_dataframe(spark, FIRST, RAW_SCHEMA))
    return maintainer


def delivery(spark, changes):
    return create_small_dataframe(spark, changes, SCHEMAS["rsvp_changes"])


@pytest.mark.parametrize("table", ["current_rsvps", STATE_TABLE, ROLLUP])
def test_handles_interrupted_duplicate_and_late_cdc_batches(spark, upkeep, table):
    base_folders = upkeep.rsvps.entries.table.folders([BASE])
    with stopped_before_commit(table):
        upkeep.deliver(delivery(spark, NEWER_CHANGES))
    for changes in (OLDER_CHANGES, NEWER_CHANGES, NEWER_CHANGES):
        upkeep.deliver(delivery(spark, changes))
    assert to_multiset(upkeep.rsvps.read()) == to_multiset(
        [*FIRST[:4], FIRST[6], MOVED_RSVP, LATE_RSVP]
    )
    assert to_multiset(upkeep.read()) == reference_rollup(NEWER_CHANGES + OLDER_CHANGES)
    assert upkeep.rsvps.entries.table.folders([BASE]) == base_folders


@pytest.mark.parametrize("table", [STATE_TABLE, ROLLUP])
def test_interrupted_full_refresh_is_completed_by_next_run(spark, upkeep, table):
    with stopped_before_commit(table):
        upkeep.full_refresh(
            create_small_dataframe(spark, FIRST, RAW_SCHEMA),
            delivery(spark, NEWER_CHANGES),
        )
    assert to_multiset(upkeep.read()) == to_multiset(club.EXPECTED_ROLLUP)
    upkeep.deliver(delivery(spark, OLDER_CHANGES))
    assert to_multiset(upkeep.read()) == reference_rollup(NEWER_CHANGES + OLDER_CHANGES)


@pytest.mark.parametrize("seed", range(2))
def test_rollup_is_correct_for_run_types_in_any_order(
    spark, warehouse, upkeep, tmp_path, seed
):
    change_log = NEWER_CHANGES + OLDER_CHANGES + LAST
    source = made_up.write_tables(
        tmp_path / "source", {**club.TABLES, "rsvp_changes": change_log}
    )
    runs = [
        ["--batches", "1", "1"],
        ["--batches", "2", "3"],
        ["--backfill", *map(str, MARCH)],
    ]
    runs = random.Random(seed).sample(
        [*runs, ["--full-refresh"], [], "older refresh"], 6
    )
    applied_changes = []
    for run in [*runs, "older refresh", []]:
        if run == "older refresh":
            upkeep.full_refresh(
                create_small_dataframe(spark, FIRST, RAW_SCHEMA),
                delivery(spark, OLDER_CHANGES),
            )
            applied_changes = OLDER_CHANGES
        else:
            assert main(["upkeep", source, warehouse.folder, *run]) == 0
            if "--batches" in run:
                applied_changes = applied_changes + [
                    change for change in change_log if str(change[3]) in run
                ]
            elif "--backfill" not in run:
                applied_changes = change_log
        assert to_multiset(upkeep.read()) == reference_rollup(applied_changes), run


def test_consistent_external_refresh_or_backfill_is_accepted(spark, warehouse, upkeep):
    generation = upkeep.kept.position.generation
    external_writer = RollupTable(warehouse, "year")
    upkeep.deliver(delivery(spark, NEWER_CHANGES))
    external_writer.rebuild(upkeep.rsvps.read())
    upkeep.deliver(delivery(spark, OLDER_CHANGES))
    external_writer.backfill(upkeep.rsvps.read(), *MARCH)
    upkeep.deliver(delivery(spark, LAST))
    assert to_multiset(upkeep.read()) == reference_rollup(
        NEWER_CHANGES + OLDER_CHANGES + LAST
    )
    assert upkeep.kept.position == (generation, 3)


def test_conflicting_external_write_blocks_updates_until_full_refresh(
    spark, warehouse, upkeep, tmp_path
):
    RollupTable(warehouse).backfill(
        create_small_dataframe(spark, [LATE_RSVP], RAW_SCHEMA), *MARCH
    )
    rows_after_backfill = to_multiset(upkeep.read())
    with pytest.raises(RollupConflictError, match="full refresh"):
        upkeep.deliver(delivery(spark, NEWER_CHANGES))
    assert to_multiset(upkeep.read()) == rows_after_backfill and to_multiset(
        upkeep.rsvps.read()
    ) == to_multiset(FIRST)

    source = made_up.write_tables(
        tmp_path / "source", {**club.TABLES, "rsvp_changes": NEWER_CHANGES}
    )
    for _ in range(2):
        rollup_df = rsvp_rollup_from_changes(
            spark, source, warehouse.folder, cut_after=()
        )
        assert to_multiset(rollup_df) == reference_rollup(NEWER_CHANGES)
        rsvp_rollup_full_refresh(spark, source, warehouse.folder)


def test_refreshes_and_backfills_between_micro_batches(spark, warehouse, tmp_path):
    source = str(tmp_path / "source")
    external_writer = RollupTable(warehouse)

    def write_source_file(name, rows):
        path = tmp_path / "source" / "event_rsvps.parquet" / name
        made_up.write_rows(path, "event_rsvps", [(*row, NOON) for row in rows])

    def run_stream():
        return to_multiset(stream_rsvp_daily_rollup(spark, source, warehouse.folder))

    write_source_file("0.parquet", FIRST)
    run_stream()
    external_writer.rebuild(Store(spark, source).read(RSVPS.source))
    write_source_file("1.parquet", [LATE_RSVP])
    assert run_stream() == reference_rollup([], [*FIRST, LATE_RSVP])
    live_rollup = LiveRollup(warehouse, None)
    assert live_rollup.kept.position.step == 1

    # This backfill is ahead of the stream, which must not double-count the new row.
    write_source_file("2.parquet", [LAST_DAY_RSVP])
    external_writer.backfill(Store(spark, source).read(RSVPS.source), *MARCH)
    with pytest.raises(RollupConflictError):
        live_rollup.apply(
            RSVPS.stage(create_small_dataframe(spark, [LAST_DAY_RSVP], RAW_SCHEMA)), 2
        )
    assert run_stream() == reference_rollup([], [*FIRST, LATE_RSVP, LAST_DAY_RSVP])


def test_maintained_rollup_switches_to_daily_partitions_as_it_grows(
    spark, warehouse, monkeypatch
):
    maintained = MaintainedRollup(warehouse)
    start = Position.first("test")
    maintained.seed(
        count_per_member(
            RSVPS.stage(create_small_dataframe(spark, FIRST[:3], RAW_SCHEMA))
        ),
        start,
    )
    assert maintained.rollup.table.partitions == ["2024-03"]
    monkeypatch.setattr("rollcall.sources.table._DAILY_PARTITIONS_FROM_BYTES", 1)
    remaining_counts_df = count_per_member(
        RSVPS.stage(create_small_dataframe(spark, FIRST[3:], RAW_SCHEMA))
    )
    maintained.add(remaining_counts_df, start.next())
    assert (
        "2024-03-01" in maintained.rollup.table.partitions
        and maintained.position == start.next()
    )
    assert to_multiset(maintained.rollup.read()) == to_multiset(club.EXPECTED_ROLLUP)
    with pytest.raises(RollupConflictError, match="cannot go on"):
        maintained.add(remaining_counts_df, Position.first("other").next())
