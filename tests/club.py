"""Synthetic test data for a club, small enough to verify results by hand."""

from datetime import date, datetime

from tests.made_up import COLUMNS

_CREATED_AT = "2024-02-20 09:00:00"
_LOADED_AT = datetime(2024, 3, 3)

TABLES = {
    "teams": [
        ("t1", "football", "NO", "2024-01-01 00:00:00"),
        ("t2", "handball", "NA", "2024-01-02 00:00:00"),
    ],
    "memberships": [
        ("m1", "t1", "admin", "2024-02-26 00:00:00"),
        ("m2", "t1", "member", "2024-02-25 23:59:59"),
        ("m3", "t9", "member", "2024-01-10 12:00:00"),
    ],
    "team_events": [
        (
            "e1",
            "t1",
            "2024-03-05 10:00:00",
            "2024-03-05 12:00:00",
            59.9,
            10.7,
            _CREATED_AT,
        ),
        (
            "e2",
            "t2",
            "2024-03-05 22:00:00",
            "2024-03-07 00:00:00",
            None,
            None,
            _CREATED_AT,
        ),
        (
            "e3",
            "t1",
            "2024-03-09 10:00:00",
            "2024-03-08 10:00:00",
            60.4,
            5.3,
            _CREATED_AT,
        ),
    ],
    "event_rsvps": [
        ("r1", "e1", "m1", 1, "2024-03-01 09:00:00", _LOADED_AT),
        ("r2", "e1", "m1", 1, "2024-03-01 18:00:00", _LOADED_AT),
        ("r3", "e1", None, 0, "2024-03-01 10:00:00", _LOADED_AT),
        ("r4", "e1", "m2", 2, "2024-03-02 08:00:00", _LOADED_AT),
        ("r5", "e2", "m9", 0, "2024-03-02 23:59:59", _LOADED_AT),
        ("r6", "e9", "m2", 3, "2024-03-01 12:00:00", _LOADED_AT),
        ("r7", "e2", "m3", 0, None, _LOADED_AT),
    ],
}

EXPECTED_ROLLUP = [
    ("e1", date(2024, 3, 1), 1, 2, 0, 0, 1, 0),
    ("e1", date(2024, 3, 2), 0, 0, 1, 0, 0, 1),
    ("e2", date(2024, 3, 2), 1, 0, 0, 1, 0, 0),
    ("e2", None, 1, 0, 0, 1, 0, 0),
    ("e9", date(2024, 3, 1), 0, 0, 0, 0, 0, 0),
]


def _as_csv(table_name: str) -> str:
    """Render a table as the source's CSV export, without the loader's ``loaded_at`` column."""
    header = [column for column in COLUMNS[table_name] if column != "loaded_at"]
    records = [header, *(row[: len(header)] for row in TABLES[table_name])]
    return "\n".join(
        ",".join("" if v is None else str(v) for v in record) for record in records
    )


CSV_FILES = {f"{name}.csv": _as_csv(name) for name in TABLES}
