"""Tests that upsert cost scales with the update size and compaction bounds the directory count."""

from datetime import datetime

from rollcall.session import create_small_dataframe
from rollcall.sources.captured import Replica
from rollcall.sources.layered import BASE, DELTA, Counts, Revisions
from rollcall.sources.store import Store
from tests.support import to_multiset

ROW_SCHEMA = "id bigint, name string"
NOON = datetime(2025, 1, 1, 12)


def changes(spark, *rows):
    schema = f"change_seq bigint, op string, {ROW_SCHEMA}, changed_at timestamp_ntz"
    return create_small_dataframe(spark, [(*row, NOON) for row in rows], schema)


def test_small_merge_leaves_base_unchanged_and_large_delta_is_compacted(
    spark, tmp_path, monkeypatch
):
    replica = Replica(Store(spark, str(tmp_path)), "people", "id")
    replica.load_once(spark.range(50_000).selectExpr("id", "md5(string(id)) AS name"))
    table = replica.entries.table
    base_dirs = table.folders([BASE])
    monkeypatch.setattr("rollcall.sources.layered._SMALL_DELTA_BYTES", 0)
    replica.merge(
        changes(spark, (5, "U", 1, "new"), (6, "D", 2, None), (7, "I", None, "no id"))
    )
    assert table.folders([BASE]) == base_dirs
    assert table.read([DELTA]).count() == 2

    monkeypatch.setattr("rollcall.sources.layered._DELTA_SHARE", 0)
    replica.merge(changes(spark, (8, "I", -1, "added")))
    assert table.partitions == [BASE]
    replica.merge(
        changes(spark, (3, "U", 1, "late"), (4, "I", 2, "late"), (2, "U", 0, "edited"))
    )
    assert to_multiset(replica.read().where("id < 3")) == to_multiset(
        [(-1, "added"), (0, "edited"), (1, "new")]
    )
    assert replica.read().count() == 50_000


def test_directory_count_stays_bounded_across_updates(spark, tmp_path, monkeypatch):
    for module in ("layered", "table"):
        monkeypatch.setattr(f"rollcall.sources.{module}.MAX_FOLDERS_PER_PARTITION", 4)
    store = Store(spark, str(tmp_path))
    counts_table = store.layered(Counts, "counts", "name")
    log_table = store.table("log")
    for n in range(12):
        batch_df = create_small_dataframe(
            spark, [(1, None), (-1 if n % 2 else 1, "gone")], ROW_SCHEMA
        )
        counts_table.add(batch_df)
        log_table.append(batch_df)
        assert max(len(counts_table.table.folders()), len(log_table.folders())) <= 5
    assert to_multiset(store.read("counts")) == to_multiset([(12, None)])
    assert store.read("log").count() == 24


def test_revision_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = Store(spark, str(tmp_path)).layered(Revisions, "versions", "id")
    for rows in (
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d"), (1, "e"), (3, "f")],
        [(1, "g")],
    ):
        table.add(create_small_dataframe(spark, rows, ROW_SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, "g"), (2, "c"), (3, "f")])
