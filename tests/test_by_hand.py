"""Test history and timeline jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from rollcall.catalog import JOBS
from tests import made_up
from tests.support import to_multiset, run_checks_in_background

START = "2025-02-01 10:00:00"
LATER = "2025-02-02 10:00:00"


def at(day, hour=0, minute=0, second=0):
    return datetime(2025, 1, day, hour, minute, second)


def event(event_id, team_id, start=START, end=None):
    return event_id, team_id, start, end, None, None, None


def make_change(seq, op, changed_at, row):
    return seq, op, changed_at, 1, *row


def rsvp(membership_id, event_id, status=1, responded_at=None, rsvp_id=None):
    return rsvp_id, event_id, membership_id, status, responded_at


def with_loaded_at(*rsvps):
    return [(*row, at(1)) for row in rsvps]


def version(event_id, version_num, team_id, valid_from, valid_to):
    start = datetime.fromisoformat(START)
    return (
        event_id,
        version_num,
        team_id,
        start,
        None,
        None,
        None,
        valid_from,
        valid_to,
        valid_to is None,
    )


EVENT_LOG = {
    "team_events": [event("e1", "b"), event("e1", "a"), event(None, "a")],
    "event_changes": [
        # Only the timestamp format changes.
        make_change(1, "U", at(1, 9), event("e1", "a", "2025-02-01T10:00:00Z")),
        # Two changes share a timestamp: sequence breaks the tie, leaving a zero-duration version.
        make_change(3, "U", at(2, 12), event("e1", "c")),
        make_change(2, "U", at(2, 12), event("e1", "b")),
        make_change(2, "U", at(2, 12), event("e1", "b")),
        make_change(4, "D", at(3), event("e1", None, None)),
        make_change(5, "I", at(4, 18), event("e1", "c")),
        make_change(6, "D", at(4), event("e2", None, None)),
    ],
}
EXPECTED_HISTORY = [
    version("e1", 1, "a", None, at(2, 12)),
    version("e1", 2, "b", at(2, 12), at(2, 12)),
    version("e1", 3, "c", at(2, 12), at(3)),
    version("e1", 4, "c", at(4, 18), None),
]

CASES = {
    "event_history_scd2": (EVENT_LOG, EXPECTED_HISTORY),
    "stream_event_history_scd2": (EVENT_LOG, EXPECTED_HISTORY),
    "snapshot_blind_spots": (
        EVENT_LOG,
        [
            (1, date(2025, 1, 3), 2, 1, 12 * 3600.0),
            (1, date(2025, 1, 5), 1, 0, 6 * 3600.0),
            (7, date(2025, 1, 6), 3, 2, 30 * 3600.0),
        ],
    ),
    "rsvps_with_event_version": (
        {
            **EVENT_LOG,
            "rsvp_changes": [
                make_change(1, "I", at(2, 11, 59, 59), rsvp("m", "e1")),
                *[make_change(2, "U", at(2, 12), rsvp("m", "e1"))] * 2,
                make_change(3, "I", at(3), rsvp("m", "e1")),
                make_change(4, "I", at(3), rsvp("m", "e2")),
                make_change(5, "I", at(3), rsvp("m", None)),
                make_change(6, "D", at(3), rsvp(None, None)),
            ],
        },
        [
            (1, "e1", at(2, 11, 59, 59), "live", "a", datetime.fromisoformat(START)),
            (2, "e1", at(2, 12), "live", "c", datetime.fromisoformat(START)),
            (3, "e1", at(3), "deleted", None, None),
            (4, "e2", at(3), "unknown", None, None),
            (5, None, at(3), "unknown", None, None),
        ],
    ),
    "event_snapshot_scd2": (
        {
            "event_extracts": [
                (*event("e1", "a"), at(1)),
                (*event("e1", "z"), at(1)),
                (*event("e2", "a"), at(1)),
                (*event("e1", "b"), at(8)),
                (*event("e1", "a"), at(15)),
                (*event("e2", "a", "2025-02-01T10:00:00"), at(15)),
            ]
        },
        [
            version("e1", 1, "a", at(1), at(8)),
            version("e1", 2, "b", at(8), at(15)),
            version("e1", 3, "a", at(15), None),
            version("e2", 1, "a", at(1), None),
        ],
    ),
    "stream_member_sessions": (
        {
            "rsvp_changes": [
                make_change(1, "I", at(1, 23, 45), rsvp("m", "e1")),
                *[make_change(2, "U", at(2, 0, 15), rsvp("m", "e1"))] * 2,
                make_change(3, "D", at(2, 0, 30), rsvp("m", None)),
                make_change(4, "I", at(2, 0, 45, 1), rsvp("m", None)),
                make_change(5, "I", at(2), rsvp(None, "e1")),
            ]
        },
        [
            ("m", at(1, 23, 45), at(2, 0, 15), 2, 1),
            ("m", at(2, 0, 45, 1), at(2, 0, 45, 1), 1, 0),
        ],
    ),
    "member_attendance_streaks": (
        {
            "team_events": [
                *(event(event_id, "t") for event_id in "abc"),
                *(event(event_id, "t", LATER) for event_id in "de"),
                event("undated", "t", "soon"),
            ],
            "event_rsvps": with_loaded_at(
                *(rsvp("m", event_id) for event_id in ("a", "b", "b", "e", "undated")),
                rsvp("m", "c", 2),
                rsvp("m", "c", 1, START),
                rsvp("m", "d", 0),
                rsvp("n", "a", 1, START, "r1"),
                rsvp("n", "a", 2, START, "r2"),
                rsvp("o", "a", 9),
            ),
        },
        [("m", 5, 4, 3, 1), ("n", 1, 0, 0, 0)],
    ),
    "team_daily_headcount": (
        {
            "memberships": [
                ("m", "b", None, None),
                ("m", "a", None, None),
                ("n", "a", None, None),
            ],
            "membership_changes": [
                make_change(2, "U", at(1, 9), ("m", "b", None, None)),
                make_change(1, "U", at(1, 9), ("m", "c", None, None)),
                make_change(3, "D", at(3), ("n", None, None, None)),
                make_change(4, "I", at(4), ("n", "b", None, None)),
            ],
        },
        [
            *(("a", date(2025, 1, day), 1) for day in (1, 2)),
            *(("b", date(2025, 1, day), 1) for day in (1, 2, 3)),
            ("b", date(2025, 1, 4), 2),
        ],
    ),
    "event_invite_coverage": (
        {
            "team_events": [
                event("e", "t"),
                event("alone", "u"),
                event("no team", None),
            ],
            "memberships": [
                ("on time", "t", None, START),
                ("forgotten", "t", None, "2024-01-01 00:00:00"),
                ("late", "t", None, LATER),
                ("undated", "t", None, None),
            ],
            "event_rsvps": with_loaded_at(
                *(
                    rsvp(m, "e", 9)
                    for m in ("on time", "on time", "late", "guest", None)
                )
            ),
        },
        [("e", "t", 2, 1, 1, 2), ("alone", "u", 0, 0, 0, 0)],
    ),
    "rsvp_orphan_causes": (
        {
            "team_events": [event("e", "t")],
            "memberships": [("m", "t", None, None)],
            "membership_changes": [
                make_change(1, "I", at(1), ("new", "t", None, None)),
                make_change(2, "U", at(1), ("lost", "t", None, None)),
                make_change(3, "I", at(2), ("lost", "t", None, None)),
            ],
            "event_rsvps": with_loaded_at(
                *(rsvp(m, "e") for m in ("m", "new", "new", "lost", " M", None)),
                rsvp("m", "x"),
            ),
        },
        [
            ("membership_id", "parent_inserted_later", 1, 2),
            ("membership_id", "parent_missing_from_load", 1, 1),
            ("membership_id", "other_case_or_spacing", 1, 1),
            ("event_id", "unexplained", 1, 1),
        ],
    ),
    "dormant_teams": (
        {
            "team_events": [
                event("e", "running", "2024-10-01 10:00:00", "2025-06-01 10:00:00"),
                event("e", "ended", "2024-10-01 10:00:00", "2024-11-02 10:00:00"),
                event("e", "reversed", "2024-12-03 10:00:00", "2024-01-01 10:00:00"),
                event("e", "28 days", "2024-12-04 10:00:00"),
                *(
                    event("e", "seasonal", f"2024-{m}-01 10:00:00")
                    for m in ("01", "07")
                ),
            ]
        },
        [
            ("ended", 1, date(2024, 11, 2), None, 60),
            ("reversed", 1, date(2024, 12, 3), None, 29),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, request):
    root = tmp_path_factory.mktemp("by_hand")

    def check_job(job):
        tables, expected = CASES[job]
        assert to_multiset(
            JOBS[job](spark, made_up.write_tables(root / job, tables))
        ) == to_multiset(expected)

    yield from run_checks_in_background(spark, check_job, request)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(comparisons, job):
    comparisons[job].result()
