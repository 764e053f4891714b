"""Tests that published data is queryable by name from the target and readable without Spark."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from rollcall.cli import main
from rollcall.plans.publishing import Publication
from rollcall.plans.refresh import rsvp_daily_rollup
from rollcall.plans.reloading import ReloadedWarehouse
from rollcall.plans.rollup import roll_up
from rollcall.plans.staging import RAW_TABLES, Staged
from rollcall.plans.warehouse import Warehouse
from rollcall.sources.store import Store
from tests import club, made_up
from tests.support import to_multiset, stopped_before_commit
from tests.test_upkeep import LAST, NEWER_CHANGES, OLDER_CHANGES, reference_rollup


def test_new_session_attaches_using_only_target_directory(spark, tmp_path, capsys):
    raw_dir = made_up.write_tables(tmp_path / "raw [1]", club.TABLES)
    target_dir = str(tmp_path / "out")
    assert main(["publish", raw_dir, target_dir, "--schema", "club"]) == 0
    export_dir = capsys.readouterr().out.strip()
    assert to_multiset(
        row.values() for row in pq.read_table(export_dir).to_pylist()
    ) == to_multiset(club.EXPECTED_ROLLUP)

    # Drop the schema to simulate a session without a metastore losing its catalog entries.
    spark.sql("DROP SCHEMA club CASCADE")
    with stopped_before_commit("rbt_event_rsvps"):
        main(["publish", raw_dir, target_dir, "--schema", "other"])
    new_session = spark.newSession()
    assert Publication(new_session, target_dir).export_folder == export_dir
    assert len(Publication(new_session, target_dir).attach()) == 5
    assert to_multiset(
        new_session.sql("SELECT * FROM club.rbt_event_rsvps")
    ) == to_multiset(club.EXPECTED_ROLLUP)
    assert to_multiset(new_session.table("club.stg_event_rsvps")) == to_multiset(
        Staged(spark, raw_dir).rsvps
    )

    assert (
        main(["sql", target_dir, "SELECT count(*) AS days FROM club.rbt_event_rsvps"])
        == 0
    )
    assert f"|{len(club.EXPECTED_ROLLUP)} " in capsys.readouterr().out
    assert main(["unused", target_dir]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def make_source_store(spark, data_dir, **overrides):
    return Store(
        spark,
        made_up.write_tables(data_dir, {**club.TABLES, **overrides}),
        only=RAW_TABLES,
    )


def test_views_reflect_reload_without_republishing(spark, tmp_path, capsys):
    raw_dir = str(tmp_path / "it's raw")
    target_dir = str(tmp_path / "out")
    updated_teams = [*club.TABLES["teams"], ("t3", "golf", "SE", None)]
    assert (
        main(["replicate", make_source_store(spark, tmp_path / "old").folder, raw_dir])
        == 0
    )
    assert main(["publish", raw_dir, target_dir, "--schema", "live"]) == 0
    assert spark.table("live.stg_teams").count() == 2

    new_source_dir = make_source_store(
        spark, tmp_path / "new", teams=updated_teams
    ).folder
    assert main(["replicate", new_source_dir, raw_dir, "--include", "teams"]) == 0
    teams_df = spark.newSession().table("live.stg_teams")
    assert teams_df.count() == 3
    capsys.readouterr()
    assert main(["unused", raw_dir]) == 0
    (expired_dir,) = capsys.readouterr().out.splitlines()
    assert not any(Path(expired_dir).name in path for path in teams_df.inputFiles())

    spark.sql("DROP SCHEMA live CASCADE")
    assert main(["sql", target_dir, "SELECT count(*) FROM live.stg_teams"]) == 0
    assert "|3 " in capsys.readouterr().out


def test_corrupt_table_affects_only_dependent_checks_until_next_reload(spark, tmp_path):
    source = make_source_store(spark, tmp_path / "source")
    warehouse_dir = str(tmp_path / "warehouse")
    pipeline = ReloadedWarehouse(Store(spark, warehouse_dir), "cycle")
    baseline = pipeline.reload(source)
    assert (
        len(baseline.report.results) == 29
        and baseline.row_counts["stg_event_rsvps"] == 7
    )

    # Simulate file corruption, then query from a session that has to attach first.
    for path in Path(*pipeline.warehouse.folders("teams")).glob("*.parquet"):
        path.write_text("not Parquet")
    spark.sql("DROP SCHEMA cycle CASCADE")
    Publication(spark, warehouse_dir).attach()
    with pytest.raises(SparkRuntimeException, match="teams cannot be read"):
        spark.table("cycle.stg_teams").count()
    assert pipeline.test().report.results == [
        (check, None if "stg_teams" in dict(check.needs()) else failures)
        for check, failures in baseline.report.results
    ]

    recovered = pipeline.reload(source)
    assert (recovered.test_no, recovered.report, recovered.row_counts) == (
        3,
        baseline.report,
        baseline.row_counts,
    )
    assert pipeline.results.read().count() == 3 * 29


def test_views_and_jobs_reflect_only_completed_cdc_runs(spark, tmp_path, monkeypatch):
    change_log = NEWER_CHANGES + OLDER_CHANGES + LAST
    warehouse_dir = str(tmp_path / "warehouse")
    source = make_source_store(spark, tmp_path / "source", rsvp_changes=change_log)
    warehouse = Warehouse(source, Store(spark, warehouse_dir))
    with pytest.raises(ValueError, match="has had no run"):
        warehouse.publish("captured")

    # Compact the newer changes into the base; older changes in the delta must not override them.
    with monkeypatch.context() as patch:
        patch.setattr("rollcall.sources.layered._SMALL_DELTA_BYTES", 0)
        warehouse.run(1)
    warehouse.publish("captured")
    with stopped_before_commit("event_figures"):
        warehouse.run()
    assert to_multiset(
        roll_up(spark.table("captured.stg_event_rsvps"))
    ) == reference_rollup(NEWER_CHANGES)

    assert main(["sync", source.folder, warehouse_dir]) == 0
    assert to_multiset(
        roll_up(spark.newSession().table("captured.stg_event_rsvps"))
    ) == reference_rollup(change_log)
    assert to_multiset(rsvp_daily_rollup(spark, warehouse_dir)) == reference_rollup(
        change_log
    )
