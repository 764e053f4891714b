"""Tests that a batch's read and shuffle volume scales with the batch size, not the state size."""

from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from rollcall.catalog import JOBS
from rollcall.plans.staging import MEMBERSHIPS
from rollcall.plans.views import StagingViews
from rollcall.plans.warehouse import Warehouse
from rollcall.session import create_small_dataframe
from rollcall.sources.captured import Replica
from rollcall.sources.keyed import MAX_PUSHED_KEYS, KeyProbe
from rollcall.sources.layered import BASE
from rollcall.sources.store import Store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_checks_in_background,
    measured,
    get_reference_sql,
    stopped_before_commit,
)

STATE_ROWS = 400_000
JOBS_WITH_KEYED_STATE = [
    "rsvp_rollup_from_changes",
    "stream_live_event_tally",
    "stream_event_history_scd2",
]


@pytest.fixture(autouse=True, scope="module")
def no_table_is_small():
    with mock.patch("rollcall.sources.keyed.SMALL_TABLE_BYTES", 0):
        yield


@pytest.fixture
def replica(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    replica = Replica(Store(session, str(tmp_path)), "people", "id")
    replica.load(
        session.range(STATE_ROWS).selectExpr("md5(string(id)) AS id", "id AS score")
    )
    return replica


def make_updates(spark, count):
    return spark.range(0, STATE_ROWS, STATE_ROWS // count).selectExpr(
        "md5(string(id)) AS id",
        "-1L AS score",
        "id AS change_seq",
        "'U' AS op",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS changed_at",
    )


def test_small_batch_reads_small_fraction_of_state(replica):
    start_position = replica.position
    with measured(replica.spark) as metrics:
        replica.merge_tracked(make_updates(replica.spark, 20))
    assert 20 <= metrics["read"] < 0.06 * STATE_ROWS and metrics["shuffled"] < 200
    assert to_multiset(
        replica.moves_since(start_position).select("sign")
    ) == to_multiset([(1,), (-1,)] * 20)

    (base_dir,) = replica.entries.table.folders([BASE])
    keys = pq.read_table(base_dir)["id"].to_pylist()
    assert keys == sorted(keys)
    bloom_sql = (
        f"SELECT bloom_filter_length > 0 FROM parquet_metadata('{base_dir}/*.parquet')"
    )
    assert set(
        duckdb.execute(f"{bloom_sql} WHERE path_in_schema = 'id'").fetchall()
    ) == {(True,)}


def test_large_batch_and_later_reads_do_not_shuffle_unchanged_state(
    replica, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.keyed.MAX_PUSHED_KEYS", 100)
    with measured(replica.spark) as metrics:
        replica.merge_tracked(make_updates(replica.spark, 1_000))
        counts = replica.read().selectExpr("count(*)", "count_if(score < 0)").first()
    assert tuple(counts) == (STATE_ROWS, 1_000)
    assert 1_000 < metrics["shuffled"] < 0.05 * STATE_ROWS


def test_persistent_replica_view_does_not_shuffle_unchanged_rows(
    skewed_spark, tmp_path
):
    def to_memberships(df, key_expr):
        string_cols = (
            "string(score) AS group_id",
            "'member' AS role_title",
            "'' AS joined_at",
        )
        return df.selectExpr(f"{key_expr} AS membership_id", *string_cols, "*").drop(
            "id", "score"
        )

    spark = skewed_spark
    store = Store(skewed_spark, str(tmp_path))
    replica = Replica(store, "current_memberships", "membership_id")
    snapshot_df = spark.range(40_000).selectExpr("id", "id AS score")
    replica.load(to_memberships(snapshot_df, "if(id = 1, NULL, md5(string(id)))"))
    views = StagingViews(store, "filtered_views")
    views.create([MEMBERSHIPS])
    replica.merge(to_memberships(make_updates(spark, 100), "id"))
    StagingViews.follow(store)

    def get_counts():
        return tuple(
            spark.table(views.name_of(MEMBERSHIPS)).selectExpr(*count_exprs).first()
        )

    count_exprs = "count(*)", "count_if(team_id = '-1')"
    with measured(spark) as metrics:
        assert get_counts() == (40_090, 100)
    assert metrics["shuffled"] < 2_000

    # A filter built before the latest merge is missing that merge's keys and must not be reused.
    replica.merge(to_memberships(make_updates(spark, 200), "id"))
    views.create([MEMBERSHIPS])
    assert get_counts() == (40_180, 200)
    spark.sql("DROP VIEW " + views.name_of(MEMBERSHIPS))


def test_full_load_with_changes_shuffles_rows_once(skewed_spark, tmp_path):
    replica = Replica(Store(skewed_spark, str(tmp_path)), "people", "id")
    snapshot_df = skewed_spark.range(40_000).selectExpr(
        "md5(string(id)) AS id", "id AS score"
    )
    with measured(skewed_spark) as metrics:
        replica.load(snapshot_df, make_updates(skewed_spark, 100))
    counts = replica.read().selectExpr("count(*)", "count_if(score < 0)").first()
    assert tuple(counts) == (40_090, 100) and metrics["shuffled"] < 1.1 * 40_000


def test_key_probe_scans_large_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollcall.sources.keyed.MAX_PUSHED_KEYS", 10)
    store = Store(spark, str(tmp_path))
    people_df = store.save("people", spark.range(200))
    batch_df = store.save("batch", spark.range(50_000).selectExpr("id % 100 AS id"))
    with measured(spark) as metrics:
        assert to_multiset(KeyProbe(batch_df, "id").rows_in(people_df)) == to_multiset(
            zip(range(100))
        )
    assert metrics["read"] < 1.1 * 50_000


@pytest.mark.parametrize("spelling", ["id", "lpad(id, 9, '0')"])
def test_large_batch_of_mostly_recent_ids_reads_small_fraction_of_state(
    spark, tmp_path, spelling
):
    def to_people(ids_df):
        return ids_df.selectExpr(f"{spelling} AS person", "id AS score")

    table = Store(spark, str(tmp_path / "warehouse")).table("people", key="person")
    table.replace(to_people(spark.range(STATE_ROWS)))
    is_changed = f"id >= {STATE_ROWS - MAX_PUSHED_KEYS - 2_000} OR id % 40000 = 7"
    changed_df = to_people(spark.range(STATE_ROWS).where(is_changed))
    batch_df = Store(spark, str(tmp_path / "source")).save("batch", changed_df)

    probe = KeyProbe(batch_df, "person")
    probe.narrow(table.read([]))
    with measured(spark) as metrics:
        candidates_df = probe.narrow(table.read())
    assert MAX_PUSHED_KEYS < metrics["read"] < 0.1 * STATE_ROWS
    assert not to_multiset(changed_df) - to_multiset(candidates_df)


@pytest.mark.parametrize("filter_rows", [0, 1_000])
@pytest.mark.parametrize("outermost", [1, 3, 20])
def test_key_probe_keeps_keys_at_range_boundaries(
    spark, tmp_path, monkeypatch, outermost, filter_rows
):
    monkeypatch.setattr("rollcall.sources.keyed.MAX_PUSHED_KEYS", 2)
    monkeypatch.setattr("rollcall.sources.keyed.OUTERMOST_KEYS", outermost)
    monkeypatch.setattr(
        "rollcall.operators.sketches._BLOOM_ROWS_TO_BROADCAST", filter_rows
    )
    keys = [None, "", "B", "a", "it's", "NULL", "é", "\uffff", "😀"]
    table = Store(spark, str(tmp_path)).table("rows", key="id")
    table.replace(
        create_small_dataframe(
            spark, zip([*keys, *keys, "A", "other", "😁"]), "id string"
        )
    )
    probe = KeyProbe(
        create_small_dataframe(spark, zip(keys), "id string"), "id", with_null=True
    )
    assert not to_multiset(zip(keys * 2)) - to_multiset(probe.narrow(table.read()))
    assert to_multiset(probe.rows_in(table.read())) == to_multiset(zip(keys[1:] * 2))


def test_key_pushdown_handles_special_characters(spark, tmp_path):
    special_keys = [
        "",
        " ",
        "it's",
        "back\\",
        '"',
        "${spark.app.name}",
        "😀",
        "a\nb",
        "\x00",
    ]
    keys = [*special_keys, *map(str, range(250))]
    table = Store(spark, str(tmp_path)).table("rows", key="id")
    table.replace(
        create_small_dataframe(
            spark, zip([*keys, *special_keys, None, "other"]), "id string"
        )
    )
    batch_df = create_small_dataframe(spark, zip([*keys, None, "absent"]), "id string")
    assert to_multiset(KeyProbe(batch_df, "id").rows_in(table.read())) == to_multiset(
        zip([*keys, *special_keys])
    )
    assert KeyProbe(batch_df.limit(0), "id").rows_in(table.read()).isEmpty()


def test_team_metrics_update_incrementally_and_match_full_recompute(
    spark, messy_data, tmp_path
):
    warehouse = Warehouse(Store(spark, messy_data), Store(spark, str(tmp_path)))
    warehouse.run(7)
    with mock.patch.object(
        Replica, "read", side_effect=AssertionError("a whole table was read")
    ):
        with stopped_before_commit("event_figures"):
            warehouse.run(14)
        warehouse.run(14)
        warehouse.run(21)

    # Another job's merge does not track its changes, so the next run must do a full recompute.
    warehouse.replicas["event_changes"].merge(warehouse.source.read("event_changes"))
    warehouse.run()
    assert_matches_sql(
        warehouse.figures.read(), messy_data, get_reference_sql("cdc_warehouse_runs")
    )


@pytest.fixture(scope="module")
def probing_runs(spark, messy_data, request):
    def assert_matches_reference(job):
        assert_matches_sql(
            JOBS[job](spark, messy_data), messy_data, get_reference_sql(job)
        )

    yield from run_checks_in_background(spark, assert_matches_reference, request)


@pytest.mark.parametrize("job", JOBS_WITH_KEYED_STATE)
def test_jobs_match_reference_sql_with_key_probing(probing_runs, job):
    probing_runs[job].result()
