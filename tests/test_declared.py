"""Test user-defined checks and error isolation for invalid checks or tables."""

import json
from unittest import mock

import pytest
from py4j.protocol import Py4JError

from rollcall.cli import main
from rollcall.operators.checks import NotNull, run_checks
from rollcall.plans import declared, quality
from rollcall.sources.store import Store
from tests import made_up
from tests.support import to_multiset

TABLES = {
    "teams": [
        ("t1", "chess", "NO", None),
        ("t2", "golf", None, None),
        (None, "golf", None, None),
    ],
    "memberships": [
        ("m1", "t1", "7", None),
        ("m2", "t1", "coach", None),
        ("m3", "t9", None, None),
    ],
}


def write_checks(path, *checks):
    path.write_text(
        json.dumps([{"name": f"c{n}", **check} for n, check in enumerate(checks)])
    )
    return str(path)


def test_failing_rows_are_stored_in_full_and_overwritten_on_rerun(
    spark, tmp_path, capsys
):
    data_dir = made_up.write_tables(tmp_path, TABLES)
    target = str(tmp_path / "results")
    teams = {"model": "stg_teams"}
    members = {"model": "stg_memberships"}
    not_null_check = {**members, "type": "not_null", "column": "team_id"}
    checks_path = write_checks(
        tmp_path / "checks.json",
        {**teams, "type": "unique", "column": "activity"},
        {**members, "type": "relationship", "column": "team_id", "parent": "stg_teams"},
        not_null_check,
        {**members, "type": "expression", "condition": "CAST(role_title AS int) > 0"},
        {**members, "type": "expression", "condition": "no such ( syntax"},
        {"model": "stg_nothing", "type": "not_null", "column": "id"},
    )
    assert to_multiset(
        declared.run_declared_checks(spark, data_dir, target, checks_path)
    ) == to_multiset(
        [
            ("c0", "stg_teams", "fail", "t2"),
            ("c0", "stg_teams", "fail", None),
            ("c1", "stg_memberships", "fail", "m3"),
            ("c2", "stg_memberships", "pass", None),
            ("c3", "stg_memberships", "error", None),
            ("c4", "stg_memberships", "error", None),
            ("c5", "stg_nothing", "error", None),
        ]
    )
    failures = Store(spark, target).read(declared.FAILURES_TABLE)
    orphan = failures.where("check_name = 'c1'").select("stg_memberships.*")
    assert to_multiset(orphan) == to_multiset([("m3", "t9", None, None, None)])

    passing_checks_path = write_checks(tmp_path / "passing.json", not_null_check)
    assert (
        main(["check", data_dir, "--checks", passing_checks_path, "--save", target])
        == 0
    )
    assert Store(spark, target).read(declared.FAILURES_TABLE).count() == 0
    assert main(["check", data_dir, "--checks", checks_path]) == 1
    assert capsys.readouterr().out.count("|error") == 3


def test_rejects_malformed_check_definition(spark, tmp_path):
    checks_path = write_checks(
        tmp_path / "checks.json", {"model": "stg_teams", "type": "unique"}
    )
    with pytest.raises(ValueError, match="lacks 'column'"):
        declared.load_checks(spark, checks_path)


def test_missing_raw_column_affects_only_dependent_checks(spark, tmp_path):
    source = Store(spark, made_up.write_tables(tmp_path / "whole", TABLES))
    for name in ("teams", "memberships", "team_events", "event_rsvps"):
        source.read(name).drop("country_code").write.parquet(
            f"{tmp_path}/cut/{name}.parquet"
        )
    report = quality.staging_checks_report(
        spark, f"{tmp_path}/cut", quality.STAGING_CHECKS
    )
    errors = report.where("status = 'error'").select("model_name", "column_name")
    assert to_multiset(errors) == to_multiset([("stg_teams", "country_code")])


def test_cluster_failure_propagates_instead_of_becoming_check_error(spark):
    cluster_failure = mock.patch(
        "rollcall.operators.checks._count_together", side_effect=Py4JError("lost")
    )
    with cluster_failure, pytest.raises(Py4JError):
        run_checks({"numbers": spark.range(1)}, [NotNull("numbers", "id")])


def test_unreadable_table_affects_only_dependent_checks(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, TABLES)
    members = {"model": "stg_memberships"}
    # Simulate a corrupt Parquet file.
    (tmp_path / "teams.parquet").write_text("not Parquet")
    checks_path = write_checks(
        tmp_path / "checks.json",
        {"model": "stg_teams", "type": "unique", "column": "team_id"},
        {**members, "type": "relationship", "column": "team_id", "parent": "stg_teams"},
        {**members, "type": "not_null", "column": "role_title"},
    )
    results = declared.run_declared_checks(spark, data_dir, None, checks_path)
    statuses = [("c0", "error"), ("c1", "error"), ("c2", "fail")]
    assert to_multiset(results.select("check_name", "status")) == to_multiset(statuses)
    report = quality.staging_checks_report(spark, data_dir, quality.STAGING_CHECKS)
    expected_errors = [("stg_teams",)] * 5 + [("stg_memberships",), ("stg_events",)]
    assert to_multiset(
        report.where("status = 'error'").select("model_name")
    ) == to_multiset(expected_errors)


def test_null_in_accepted_values_does_not_mask_violations(spark, tmp_path):
    check = {"model": "stg_teams", "type": "accepted_values", "column": "activity"}
    checks_path = write_checks(
        tmp_path / "checks.json", {**check, "values": ["golf", None]}
    )
    data_dir = made_up.write_tables(tmp_path, TABLES)
    results = declared.run_declared_checks(spark, data_dir, None, checks_path)
    assert to_multiset(results) == to_multiset([("c0", "stg_teams", "fail", "t1")])
