"""Tests for atomic writes to stored tables."""

from datetime import date
from unittest import mock
from urllib.parse import urlparse

import pytest

from rollcall.session import (
    intermediate_scope,
    materialize,
    shared_folder,
    create_small_dataframe,
)
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.store import Store
from rollcall.sources.table import NULL_PARTITION, Table, date_partition_expr
from tests.support import to_multiset, stopped_before_commit

JANUARY = (date(2024, 1, 31), 1)
MARCH = (date(2024, 3, 1), 2)


def rows_of(spark, *rows):
    return create_small_dataframe(spark, rows, "day date, n int")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, f"{tmp_path}/odd [name]*/days", date_partition_expr("day", "month")
    )
    table.replace(rows_of(spark, JANUARY, MARCH, (None, 3)), {"step": 1})
    return table


def test_partitions_are_found_by_date_range(table):
    assert table.partitions == ["2024-01", "2024-03", NULL_PARTITION]
    assert table.partitions_between(date(2024, 1, 31), date(2024, 2, 29)) == ["2024-01"]
    assert to_multiset(
        table.read(table.partitions_between(date(2024, 3, 15)))
    ) == to_multiset([MARCH])


def test_replace_partitions_drops_empty_partitions_and_preserves_other_files(
    spark, table
):
    january_files = table.read(["2024-01"]).inputFiles()
    table.replace_partitions(
        rows_of(spark, (None, 4)), ["2024-03", NULL_PARTITION], {"more": 2}
    )
    assert to_multiset(table.read()) == to_multiset([JANUARY, (None, 4)])
    assert table.read(["2024-01"]).inputFiles() == january_files
    assert table.notes == {"step": 1, "more": 2}


def test_uncommitted_write_is_invisible_and_listed_as_unused(spark, table):
    rows_before = to_multiset(table.read())
    with stopped_before_commit("days"):
        table.replace(rows_of(spark, MARCH), {"step": 2})
    reopened = Table(spark, table.path)
    assert (to_multiset(reopened.read()), reopened.notes) == (rows_before, {"step": 1})
    assert len(reopened.unused_folders()) == 1


def test_commit_fails_after_concurrent_write(spark, table):
    pending_write = table.write(rows_of(spark, JANUARY))
    Table(spark, table.path).append(rows_of(spark, MARCH))
    with pytest.raises(RuntimeError, match="Another job"):
        table.publish(pending_write)
    assert to_multiset(table.read()) == to_multiset([JANUARY, MARCH, MARCH, (None, 3)])


def test_partitioning_changes_only_when_table_is_replaced(spark, table):
    daily_table = Table(spark, table.path, date_partition_expr("day", "day"))
    daily_table.append(rows_of(spark, MARCH))
    assert "2024-03" in daily_table.partitions
    daily_table.replace(daily_table.read(["2024-03"]))
    assert daily_table.partitions == ["2024-03-01"]


def test_fragmented_partitions_are_compacted(spark, table):
    with mock.patch("rollcall.sources.table.MAX_FOLDERS_PER_PARTITION", 2):
        for _ in range(2):
            table.append(rows_of(spark, MARCH))
    march_df = table.read(["2024-03"])
    assert (table.folder_count("2024-03"), march_df.count()) == (2, 3)


def test_landed_batches_are_immutable_and_interrupted_batches_can_be_retried(
    spark, tmp_path
):
    lake = Store(spark, str(tmp_path)).lake("lake")
    initial_rows = [(1, "a"), (1, "a"), (2, None)]
    assert lake.land(
        create_small_dataframe(spark, initial_rows, "batch_no int, text string")
    ) == [1, 2]
    initial_files = set(lake.read().inputFiles())

    second_load_df = create_small_dataframe(
        spark, [(2, "changed"), (3, "c")], "batch_no int, text string"
    )
    with stopped_before_commit("lake"):
        lake.land(second_load_df)
    assert to_multiset(lake.read()) == to_multiset(initial_rows)
    assert lake.land(second_load_df) == [3]
    assert to_multiset(lake.read()) == to_multiset([*initial_rows, (3, "c")])
    assert initial_files < set(lake.read().inputFiles())


def test_lake_preserves_batch_schemas_and_merges_them_on_read(spark, tmp_path):
    batches = {
        1: ("batch_no int, id string, status bigint", [(1, "a", 7), (1, "", None)]),
        2: (
            "`meta.url` string, batch_no int, ID string, status bigint",
            [("u", 2, "b", 8)],
        ),
        3: ("batch_no int, id string, status string", [(3, "c", "09")]),
        4: ("batch_no int, status bigint", [(4, 1)]),
    }
    for schema, rows in batches.values():
        Store(spark, str(tmp_path)).lake("lake").land(
            create_small_dataframe(spark, rows, schema)
        )
    store = Store(spark.newSession(), str(tmp_path))
    lake = store.lake("lake")
    assert (
        lake.land(
            create_small_dataframe(spark, [(1, 0.5)], "batch_no int, other double")
        )
        == []
    )
    with pytest.raises(ValueError, match="without a batch_no"):
        lake.land(create_small_dataframe(spark, [(5,), (None,)], "batch_no int"))
    with pytest.raises(KeyError):
        lake.delivery(5)

    for batch_no, (schema, rows) in batches.items():
        assert (
            lake.delivery(batch_no).dtypes
            == create_small_dataframe(spark, [], schema).dtypes
        )
        assert to_multiset(lake.delivery(batch_no)) == to_multiset(rows)
    combined_df = store.read("lake")
    assert combined_df.dtypes == [("batch_no", "int")] + [
        (name, "string") for name in ("id", "status", "meta.url")
    ]
    first_batch_rows = [(1, "a", "7", None), (1, "", None, None)]
    later_batch_rows = [(2, "b", "8", "u"), (3, "c", "09", None), (4, None, "1", None)]
    assert to_multiset(combined_df) == to_multiset(first_batch_rows + later_batch_rows)


def test_intermediate_results_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    fs = HadoopFileSystem(spark, shared_folder(spark))
    with intermediate_scope(spark):
        materialized_df = materialize(spark.range(3, numPartitions=1))
        (path,) = materialized_df.inputFiles()
        assert materialized_df.count() == 3
        assert urlparse(path).path.startswith(urlparse(shared_folder(spark)).path)
        assert fs.exists(path)
    assert not fs.exists(path)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
