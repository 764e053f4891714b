"""Test declarative data quality checks, and reports on the small club dataset."""

from datetime import date

import pytest

from rollcall.catalog import JOBS
from rollcall.operators.checks import (
    AcceptedValues,
    Expression,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from rollcall.plans.members import weekly_activity
from rollcall.plans.quality import rsvp_quarantine_split
from rollcall.plans.staging import Staged
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests import club, made_up
from tests.support import to_multiset, measured, settings


@pytest.fixture(scope="module")
def club_data(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("club"), club.TABLES)


@pytest.fixture
def models(spark):
    children = [
        ("a", 1),
        ("a", 1),
        ("x", 5),
        ("x", 5),
        (None, 0),
        (None, 0),
        ("b", None),
    ]
    return {
        "child": create_small_dataframe(spark, children, "id string, n int"),
        "parent": create_small_dataframe(
            spark, [("a",), ("a",), ("b",), (None,)], "id string"
        ),
    }


def test_orphan_count_preaggregates_by_key_when_parent_is_too_large_to_broadcast(spark):
    children = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id % 20) AS id"
    )
    models = {"child": children, "parent": spark.range(19).selectExpr("id % 100 AS id")}
    no_broadcast_conf = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), measured(spark) as metrics:
        ((_, orphan_count),) = run_checks(
            models, [Relationship("child", "id", "parent")]
        ).results
    assert orphan_count == 1_000 and metrics["shuffled"] < 200


def test_violation_counts_match_violating_rows(models):
    expected = {
        NotNull("child", "id"): 2,
        Unique("child", "id"): 2,
        Unique("child", "id,n"): 3,
        AcceptedValues("child", "n", (0, 1)): 1,
        Relationship("child", "id", "parent"): 2,
        Expression("child", "n", "small", "n < 5"): 2,
    }
    assert dict(run_checks(models, list(expected)).results) == expected
    assert {check: check.violations(models).count() for check in expected} == expected


def test_check_errors_do_not_abort_other_checks(spark, models):
    checks = [
        NotNull("child", "absent"),
        NotNull("absent", "id"),
        Expression("child", "n", "misspelt", "n >>> >"),
        Expression("child", "n", "explodes", "assert_true(n < 5) IS NULL"),
        Expression("child", "n", "sound", "n >= 0"),
        NotNull("child", "n"),
    ]
    report = run_checks(models, checks)
    statuses = [row.status for row in report.to_frame(spark).collect()]
    assert statuses == ["error"] * 4 + ["pass", "fail"]
    assert not report.passed
    assert run_checks(models, [checks[4]]).passed


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "attendance_rate_by_event",
            [("e1", 2, 4, 0.5), ("e2", 0, 2, 0.0), ("e9", 0, 0, None)],
        ),
        ("events_per_country", [("NO", 2, 1), ("NA", 1, 1)]),
        ("new_vs_returning_members", [(date(2024, 2, 26), 1, 1)]),
        (
            "daily_active_teams",
            [
                (date(2024, 3, 5), 2, 1),
                (date(2024, 3, 6), 1, 0),
                (date(2024, 3, 7), 1, 0),
            ],
        ),
    ],
)
def test_reports_on_club_dataset(spark, club_data, job, expected):
    assert to_multiset(JOBS[job](spark, club_data)) == to_multiset(expected)


def test_attendance_uses_stored_rollup_when_available(
    spark, club_data, messy_data, tmp_path
):
    JOBS["rsvp_rollup_full_refresh"](spark, club_data, str(tmp_path))
    stored = JOBS["attendance_rate_by_event"](spark, messy_data, str(tmp_path))
    assert to_multiset(stored) == to_multiset(
        JOBS["attendance_rate_by_event"](spark, club_data)
    )


def test_weekly_activity_includes_extra_feeds_but_excludes_weeks_before_joining(
    spark, club_data
):
    staged = Staged(spark, club_data)
    posts = [
        ("m3", date(2024, 2, 1)),
        ("m3", date(2023, 1, 1)),
        ("m9", date(2024, 2, 1)),
    ]
    feed = create_small_dataframe(
        spark, posts, "membership_id string, activity_time date"
    )
    weeks = weekly_activity(staged.memberships, staged.rsvps, [feed]).where(
        "membership_id = 'm3'"
    )
    assert to_multiset(weeks) == to_multiset(
        [
            ("m3", date(2024, 1, 8), "new", 0, 0),
            ("m3", date(2024, 1, 29), "returning", 0, 0),
        ]
    )


def test_quarantine_split_rerun_overwrites_both_tables(
    spark, club_data, messy_data, tmp_path
):
    for data_dir in (messy_data, club_data):
        rsvp_quarantine_split(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert sorted(row[0] for row in store.read("clean_rsvps").collect()) == [
        "r1",
        "r2",
        "r4",
    ]
    assert dict(
        store.read("quarantined_rsvps").select("event_rsvp_id", "outcome").collect()
    ) == {
        "r3": "null_value",
        "r5": "unknown_member",
        "r6": "bad_status",
        "r7": "null_value",
    }
