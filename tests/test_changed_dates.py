"""Test that the rollup picks up in-place source updates and rewrites only the changed dates."""

from datetime import date

import pytest

from rollcall.cli import main
from rollcall.plans.changed_dates import refresh_changed_dates
from rollcall.plans.rollup import ROLLUP, RollupTable
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests import club, made_up
from tests.support import to_multiset, stopped_before_commit
from tests.test_rollup import RAW_SCHEMA
from tests.test_upkeep import reference_rollup

OLD, NEW = date(2023, 1, 5), date(2024, 3, 2)
INVALID_TIMESTAMP = "soon"
ROWS = [
    ("r1", "e1", "m1", 1, "2023-01-05 10:00:00"),
    ("r2", "e1", "m2", 1, "2023-01-05 11:00:00"),
    ("r3", "e2", None, 2, "2024-03-02 09:00:00"),
    ("r4", "e2", "m1", 0, INVALID_TIMESTAMP),
]


def expected_rollup(rows):
    return reference_rollup(
        [], [(*row, None if ts == INVALID_TIMESTAMP else ts) for *row, ts in rows]
    )


def replace_row(index, *values):
    return [*ROWS[:index], ("edited", *values), *ROWS[index + 1 :]]


EDITS = {
    "another order": (ROWS[::-1], []),
    "another time of day": (replace_row(0, "e1", "m1", 1, "2023-01-05T23:00:00Z"), []),
    "another member": (replace_row(1, "e1", "m1", 1, ROWS[1][4]), [OLD]),
    "a later date": (replace_row(0, "e1", "m1", 2, ROWS[2][4]), [OLD, NEW]),
    "the null in another column": (replace_row(2, None, "e2", 2, ROWS[2][4]), [NEW]),
    "two more copies": ([*ROWS, ROWS[0], ROWS[0]], [OLD]),
    "an emptied date": (ROWS[2:], [OLD]),
    "a time that became unreadable": (
        replace_row(2, *ROWS[2][1:4], INVALID_TIMESTAMP),
        [None, NEW],
    ),
    "no rows": ([], [None, OLD, NEW]),
}


@pytest.fixture
def rollup(spark, tmp_path):
    rollup = RollupTable(Store(spark, str(tmp_path)), "day")
    assert refresh_changed_dates(
        rollup, create_small_dataframe(spark, ROWS, RAW_SCHEMA)
    ) == [None, OLD, NEW]
    return rollup


@pytest.mark.parametrize(("rows", "dates"), EDITS.values(), ids=EDITS)
def test_rewrites_only_changed_date_partitions(spark, rollup, rows, dates):
    folders_before = set(rollup.table.folders())
    source = create_small_dataframe(spark, rows, RAW_SCHEMA)
    assert refresh_changed_dates(rollup, source) == dates
    assert to_multiset(rollup.read()) == expected_rollup(rows)
    assert len(folders_before - set(rollup.table.folders())) == len(dates)
    version = rollup.table.version
    assert (
        refresh_changed_dates(rollup, source) == [] and rollup.table.version == version
    )


def test_interrupted_refresh_leaves_table_unchanged_and_retry_succeeds(spark, rollup):
    source = create_small_dataframe(spark, ROWS[1:], RAW_SCHEMA)
    with stopped_before_commit(ROLLUP):
        refresh_changed_dates(rollup, source)
    assert to_multiset(rollup.read()) == expected_rollup(ROWS)
    assert refresh_changed_dates(rollup, source) == [OLD]
    assert to_multiset(rollup.read()) == expected_rollup(ROWS[1:])


def test_write_by_another_job_triggers_full_refresh(spark, rollup):
    rollup.backfill(create_small_dataframe(spark, ROWS[1:], RAW_SCHEMA), OLD, OLD)
    assert refresh_changed_dates(
        rollup, create_small_dataframe(spark, ROWS, RAW_SCHEMA)
    ) == [None, OLD, NEW]
    assert to_multiset(rollup.read()) == expected_rollup(ROWS)


def test_build_command_rerun_is_noop_for_unchanged_source(spark, tmp_path):
    source = made_up.write_tables(tmp_path / "source", club.TABLES)
    target = str(tmp_path / "out")
    for _ in range(2):
        assert main(["build", source, target, "--changed-dates"]) == 0
    stored = RollupTable(Store(spark, target))
    assert (
        to_multiset(stored.read()) == to_multiset(club.EXPECTED_ROLLUP)
        and stored.table.version == 1
    )
