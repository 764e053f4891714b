"""Resyncing from a source snapshot repairs missed CDC changes and sets the cutoff for new ones."""

from datetime import UTC, datetime
from unittest import mock

import pytest

from rollcall.cli import main
from rollcall.operators.reconciliation import find_mismatched_keys
from rollcall.operators.sketches import KeyFilter
from rollcall.plans.maintained import STATE_TABLE
from rollcall.plans.resync import DRIFT_TABLE, resync
from rollcall.plans.rollup import ROLLUP, RollupTable
from rollcall.plans.upkeep import RollupUpkeep
from rollcall.plans.warehouse import Warehouse, compute_event_deltas
from rollcall.session import create_small_dataframe
from rollcall.sources.captured import Replica
from rollcall.sources.layered import BASE
from rollcall.sources.store import Store
from tests import club, made_up
from tests.support import (
    to_multiset,
    measured,
    get_physical_plan,
    stopped_before_commit,
)
from tests.test_rollup import FIRST, LATE_RSVP, MOVED_RSVP, LAST_DAY_RSVP, RAW_SCHEMA
from tests.test_upkeep import (
    MARCH,
    NEWER_CHANGES,
    NOON,
    OLDER_CHANGES,
    delivery,
    reference_rollup,
)

MORNING = datetime(2025, 1, 1, 8)
EVENING = datetime(2025, 1, 1, 20)
ROW_SCHEMA = "id int, name string"
CHANGES_SCHEMA = f"change_seq long, op string, changed_at timestamp_ntz, {ROW_SCHEMA}"
NOON_SNAPSHOT = [*FIRST[:4], FIRST[6], MOVED_RSVP, LATE_RSVP]
POST_SNAPSHOT_CHANGES = [
    (8, "D", EVENING, 3, "r1", *[None] * 4),
    (9, "I", EVENING, 3, *LAST_DAY_RSVP),
]


@pytest.fixture
def target(spark, tmp_path):
    return Store(spark, str(tmp_path / "target"))


def test_find_mismatched_keys_compares_full_rows_and_counts(spark, monkeypatch):
    monkeypatch.setattr("rollcall.operators.reconciliation.MAX_RANGES", 4)
    common = [(1, "a", None), (1, "a", None), (2, "", ""), (None, "n", "n")]
    left = [
        (3, "a", None),
        (4, "a", "b"),
        (4, "a", "b"),
        (5, "x", "y"),
        (6, "y", "x"),
        (7, "", ""),
    ]
    right = [
        (3, None, "a"),
        (4, "a", "b"),
        (5, "y", "x"),
        (6, "x", "y"),
        (None, None, None),
    ]
    schema = "`the.id` int, sign string, key string"
    tables = [
        create_small_dataframe(spark, common + rows, schema) for rows in (left, right)
    ]
    assert to_multiset(find_mismatched_keys(*tables, "the.id")) == to_multiset(
        [(3, 1, 1), (4, 2, 1), (5, 1, 1), (6, 1, 1), (7, 1, 0), (None, 1, 2)]
    )
    assert find_mismatched_keys(
        tables[0], tables[0].select("key", "sign", "`the.id`"), "key"
    ).isEmpty()


def test_resync_corrects_drift_and_preserves_later_changes(spark, target):
    replica = Replica(target, "names", "id")
    dirty_rows = [(None, "no id"), (9, "twice"), (9, "twice")]
    initial_rows = [
        (1, "same"),
        (2, "old"),
        (3, "gone"),
        (5, "old"),
        (6, "old"),
        *dirty_rows,
    ]
    replica.load(create_small_dataframe(spark, initial_rows, ROW_SCHEMA))
    changes = [
        (1, "U", NOON, 2, "stale"),
        (7, "U", EVENING, 5, "ahead"),
        (8, "D", EVENING, 6, None),
    ]
    replica.merge(create_small_dataframe(spark, changes, CHANGES_SCHEMA))
    base_folders = replica.entries.table.folders([BASE])
    position_before = replica.position

    snapshot = [
        (1, "same"),
        (2, "new"),
        (4, "added"),
        (5, "behind"),
        (6, "old"),
        *dirty_rows,
    ]
    drift_df = replica.resync(create_small_dataframe(spark, snapshot, ROW_SCHEMA), NOON)
    assert to_multiset(drift_df) == to_multiset(
        [(2, "different", 1, 1), (3, "surplus", 1, 0), (4, "missing", 0, 1)]
    )
    assert replica.entries.table.folders([BASE]) == base_folders
    assert to_multiset(replica.moves_since(position_before)) == to_multiset(
        [(2, "stale", -1), (3, "gone", -1), (2, "new", 1), (4, "added", 1)]
    )

    # The missed changes arrive late. The first was reverted before the snapshot was taken.
    late_changes = [
        (0, "U", MORNING, 1, "undone"),
        (2, "U", NOON, 2, "mid"),
        (9, "I", EVENING, 3, "back"),
    ]
    replica.merge(create_small_dataframe(spark, late_changes, CHANGES_SCHEMA))
    other_rows = [(1, "same"), (3, "back"), (4, "added"), (5, "ahead"), *dirty_rows]
    assert to_multiset(replica.read()) == to_multiset([(2, "new"), *other_rows])

    snapshot[1] = (2, "amended")
    replica.resync(create_small_dataframe(spark, snapshot, ROW_SCHEMA), NOON)
    assert to_multiset(replica.read()) == to_multiset([(2, "amended"), *other_rows])
    for as_of, message in (
        (MORNING, "later extract"),
        (EVENING.replace(tzinfo=UTC), "no zone"),
    ):
        with pytest.raises(ValueError, match=message):
            replica.resync(
                create_small_dataframe(spark, initial_rows, ROW_SCHEMA), as_of
            )


def test_resync_avoids_full_table_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollcall.sources.keyed.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("rollcall.operators.reconciliation.MAX_RANGES", 512)
    store = Store(spark.newSession(), str(tmp_path))
    row_count = 400_000
    store.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    replica = Replica(store, "scores", "id")
    ids_df = store.spark.range(row_count, numPartitions=2)
    replica.load(ids_df.selectExpr("id", "id AS score"))
    snapshot_df = store.save(
        "extract", ids_df.selectExpr("id", "nullif(id, id - id % 40000) score")
    )
    with measured(store.spark) as metrics:
        drift_df = replica.resync(snapshot_df, NOON)
    assert drift_df.count() == 10 and metrics["shuffled"] < 0.03 * 2 * row_count
    assert replica.drift(snapshot_df, NOON).isEmpty()


def test_changes_older_than_full_refresh_snapshot_are_ignored(spark, target, tmp_path):
    tables = {
        "event_rsvps": [(*row, NOON) for row in NOON_SNAPSHOT],
        "rsvp_changes": OLDER_CHANGES[:1],
    }
    source = made_up.write_tables(tmp_path / "source", tables)
    assert (
        main(["upkeep", source, target.folder, "--full-refresh", "--as-of", str(NOON)])
        == 0
    )
    maintainer = RollupUpkeep(target)
    maintainer.deliver(delivery(spark, OLDER_CHANGES + POST_SNAPSHOT_CHANGES))
    assert to_multiset(maintainer.read()) == reference_rollup(
        OLDER_CHANGES + NEWER_CHANGES + POST_SNAPSHOT_CHANGES
    )


@pytest.mark.parametrize("table", ["current_rsvps", STATE_TABLE, ROLLUP])
def test_interrupted_resync_with_null_or_duplicate_ids_completes_on_retry(
    spark, target, table
):
    maintainer = RollupUpkeep(target)
    maintainer.full_refresh(
        create_small_dataframe(spark, FIRST, RAW_SCHEMA),
        delivery(spark, POST_SNAPSHOT_CHANGES[:1]),
    )
    generation = maintainer.kept.position.generation
    rows = [
        *NOON_SNAPSHOT,
        (None, *LATE_RSVP[1:]) if table == STATE_TABLE else FIRST[1],
    ]
    with stopped_before_commit(table):
        maintainer.resync(create_small_dataframe(spark, rows, RAW_SCHEMA), NOON)
    maintainer.resync(create_small_dataframe(spark, rows, RAW_SCHEMA), NOON)
    maintainer.deliver(delivery(spark, OLDER_CHANGES + POST_SNAPSHOT_CHANGES[1:]))
    assert to_multiset(maintainer.rsvps.read()) == to_multiset(
        [*rows[1:], LAST_DAY_RSVP]
    )
    assert to_multiset(maintainer.read()) == reference_rollup(
        POST_SNAPSHOT_CHANGES, rows
    )
    assert maintainer.kept.position.generation == generation


def test_resync_reverts_external_write_and_handles_empty_snapshot(spark, target):
    maintainer = RollupUpkeep(target)
    maintainer.full_refresh(create_small_dataframe(spark, FIRST, RAW_SCHEMA))
    generation = maintainer.kept.position.generation
    RollupTable(target).backfill(
        create_small_dataframe(spark, [LATE_RSVP], RAW_SCHEMA), *MARCH
    )
    maintainer.resync(create_small_dataframe(spark, NOON_SNAPSHOT, RAW_SCHEMA), NOON)
    assert to_multiset(maintainer.read()) == reference_rollup(NEWER_CHANGES)
    maintainer.resync(create_small_dataframe(spark, [], RAW_SCHEMA), EVENING)
    assert maintainer.read().isEmpty() and maintainer.kept.position == (generation, 2)


def test_team_metrics_update_incrementally_after_resync(spark, target, tmp_path):
    source = made_up.write_tables(tmp_path / "source", club.TABLES)
    first_event, *other_events = club.TABLES["team_events"]
    modified_tables = {
        "memberships": club.TABLES["memberships"][:2],
        "team_events": [("e1", "t2", *first_event[2:]), *other_events],
        "event_rsvps": [(*row, NOON) for row in NOON_SNAPSHOT],
    }
    snapshot_dir = made_up.write_tables(tmp_path / "extracts", modified_tables)
    with pytest.raises(FileNotFoundError, match="replicates no table"):
        resync(Store(spark, snapshot_dir), target, NOON)
    warehouse = Warehouse(Store(spark, source), target)
    warehouse.run()

    command = ["resync", snapshot_dir, target.folder, str(NOON)]
    assert main([*command, "--dry-run"]) == 1 and warehouse.runs == 1
    expected_drift = {"m3": "surplus", "r6": "surplus", "r9": "missing"}
    expected_drift |= {"e1": "different", "r5": "different"}
    assert to_multiset(
        target.read(DRIFT_TABLE).select("row_id", "drift")
    ) == to_multiset(expected_drift.items())

    with stopped_before_commit("team_figures"):
        main(command)
    with mock.patch.object(
        Replica, "read", side_effect=AssertionError("a whole table was read")
    ):
        assert warehouse.run()
    team_metrics_df = warehouse.figures.read(["2"]).drop("run_no")
    assert to_multiset(team_metrics_df) == to_multiset(
        [("t1", 2, 1, 0, 0), ("t2", 0, 2, 7, 4)]
    )
    assert main([*command, "--dry-run"]) == 0


def test_large_drift_lookup_uses_one_bloom_filter_and_no_in_lists(
    spark, target, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.keyed.SMALL_TABLE_BYTES", 0)
    replica = Replica(target, "scores", "id")
    ids_df = spark.range(4_000, numPartitions=2)
    replica.load(ids_df.selectExpr("id", "id AS score"))
    snapshot_df = target.save(
        "extract", ids_df.selectExpr("id", "nullif(id, id - id % 2) score")
    )
    with (
        mock.patch.object(KeyFilter, "of", wraps=KeyFilter.of) as bloom_filter_spy,
        mock.patch(
            "rollcall.sources.keyed._list_tests", return_value=["IS NOT NULL"]
        ) as in_list_mock,
    ):
        drift_df = replica.resync(snapshot_df, NOON)
    assert (bloom_filter_spy.call_count, in_list_mock.call_count) == (1, 0)
    assert to_multiset(drift_df) == to_multiset(
        (n, "different", 1, 1) for n in range(0, 4_000, 2)
    )
    assert to_multiset(replica.read()) == to_multiset(snapshot_df)


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_signed_rows_sum_to_current_row_counts(
    spark, target, monkeypatch, small_table_bytes
):
    monkeypatch.setattr("rollcall.sources.keyed.SMALL_TABLE_BYTES", small_table_bytes)
    replica = Replica(target, "names", "id")

    def assert_counts(expected: dict[str | None, int]) -> None:
        counts_df = (
            replica.signed_rows("name").groupBy("name").sum("sign").toDF("name", "rows")
        )
        assert dict(counts_df.where("rows != 0").collect()) == expected
        assert dict(replica.read().groupBy("name").count().collect()) == expected

    initial_rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (5, "e"),
    ]
    initial_changes = [(5, "U", NOON, 3, "newer"), (6, "D", NOON, 4, None)]
    replica.load(
        create_small_dataframe(spark, initial_rows, ROW_SCHEMA),
        create_small_dataframe(spark, initial_changes, CHANGES_SCHEMA),
    )
    assert_counts({"a": 3, "b": 1, None: 1, "newer": 1, "e": 1})
    late_changes = [
        (1, "U", MORNING, 3, "older"),
        (2, "U", MORNING, 4, "older"),
        (3, "I", NOON, None, "x"),
    ]
    new_changes = [
        (7, "U", EVENING, 1, "b"),
        (8, "D", EVENING, 5, None),
        (9, "I", EVENING, 6, "f"),
    ]
    replica.merge(
        create_small_dataframe(spark, late_changes + new_changes, CHANGES_SCHEMA)
    )
    assert_counts({"a": 1, "b": 2, None: 1, "newer": 1, "f": 1})


def test_rsvps_are_aggregated_before_union_with_events(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events_df = create_small_dataframe(
        session, [("0", "t", 1)], "event_id string, team_id string, sign int"
    )
    rsvps_df = session.range(60).selectExpr(
        "string(id % 2) event_id", "id % 3 rsvp_status", "1 sign"
    )
    deltas_df = compute_event_deltas(events_df, rsvps_df)
    assert to_multiset(deltas_df) == to_multiset(
        [("0", "t", True, 30, 10), ("1", None, False, 30, 10)]
    )
    assert "HashAggregate" in get_physical_plan(deltas_df).split("Union")[1]
