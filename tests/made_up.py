"""Small raw tables for tests. All data is synthetic, including the deliberately corrupted values.

Values have low cardinality, so ties, duplicates and conflicting ids are common. Keys are skewed:
one team, event, member and RSVP id each account for about a third of the values in their columns.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_CDC_FIELDS = {
    "change_seq": pa.int64(),
    "op": _TEXT,
    "changed_at": _TIME,
    "batch_no": pa.int32(),
}
_MEMBERSHIP_FIELDS = dict.fromkeys(
    ["membership_id", "group_id", "role_title", "joined_at"], _TEXT
)
_EVENT_FIELDS = {
    **dict.fromkeys(["event_id", "team_id", "event_start", "event_end"], _TEXT),
    **dict.fromkeys(["latitude", "longitude"], pa.float64()),
    "created_at": _TEXT,
}
_RSVP_FIELDS = {
    **dict.fromkeys(["event_rsvp_id", "event_id", "membership_id"], _TEXT),
    "rsvp_status": pa.int64(),
    "responded_at": _TEXT,
}
COLUMNS = {
    "teams": dict.fromkeys(
        ["team_id", "team_activity", "country_code", "created_at"], _TEXT
    ),
    "memberships": _MEMBERSHIP_FIELDS,
    "team_events": _EVENT_FIELDS,
    "event_rsvps": {**_RSVP_FIELDS, "loaded_at": _TIME},
    "rsvp_changes": {**_CDC_FIELDS, **_RSVP_FIELDS},
    "event_changes": {**_CDC_FIELDS, **_EVENT_FIELDS},
    "membership_changes": {**_CDC_FIELDS, **_MEMBERSHIP_FIELDS},
    "event_extracts": {**_EVENT_FIELDS, "extracted_at": _TIME},
    "csv_files": {"file_name": _TEXT, "header_text": _TEXT},
    "csv_lines": {"line_id": pa.int64(), "file_name": _TEXT, "line_text": _TEXT},
    "region_bounds": {
        "region_id": pa.int64(),
        "region_name": _TEXT,
        "priority": pa.int32(),
        **dict.fromkeys(["min_lat", "max_lat", "min_lon", "max_lon"], pa.float64()),
    },
}

CSV_HEADERS = {
    "teams.csv": "team_id,legacy_no,team_activity,country_code,created_at",
    "memberships.csv": "membership_id,group_id,role_title,joined_at",
    "team_events.csv": "title,event_id,team_id,created_at,event_start,event_end,latitude,longitude",
    "event_rsvps.csv": "event_rsvp_id,event_id,membership_id,rsvp_status,responded_at",
    "seasons.csv": "season_id,season_name",
    "archive/teams.csv": "team_id",
    "notes.CSV": "note",
}

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-11-05",
    "2024-02-30 10:00:00",
    "2024-11-05 24:00:00",
    " 2024-11-05 10:00:00",
    "0000-01-01 00:00:00",
    "2024-11-05 10:00:00.1234567",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
    "2024-03-31 02:30:00",
    "2024-10-27 02:30:00",
]
_EDGE_CASE_NUMBERS = [
    "01",
    "+2",
    "1.0",
    "yes",
    "59,9",
    "1e2",
    ".5",
    "NaN",
    "NULL",
    " 1",
    str(2**31),
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables to ``data_dir``. Any missing from ``tables`` are written empty."""
    for name in COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(COLUMNS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    events = generator.rows(160, generator.event)
    extract_times = [datetime(2024, 12, day, 3) for day in (2, 9, 16)]
    return {
        "teams": generator.rows(30, generator.team),
        "memberships": generator.rows(120, generator.membership),
        "team_events": events,
        "event_rsvps": generator.rows(
            900, lambda: (*generator.rsvp(), generator.time() + timedelta(days=2))
        ),
        "rsvp_changes": generator.changes(400, generator.rsvp),
        "event_changes": generator.changes(200, lambda: generator.choice(events[:60])),
        "membership_changes": generator.changes(150, generator.membership),
        "event_extracts": generator.rows(
            120, lambda: (*generator.edit(events), generator.choice(extract_times))
        ),
        "csv_files": list(CSV_HEADERS.items()),
        "csv_lines": [(100 + n, *generator.csv_line()) for n in range(500)],
        "region_bounds": [
            (3, "north", 20, 60.0, 61.0, 10.0, 11.0),
            (2, "twin", 20, 60.0, 60.125, 10.0, 11.0),
            (1, "north", 10, 59.875, 60.0625, 9.0, 10.125),
            (4, "beyond", 30, 80.0, 400.0, -1000.0, 1000.0),
            (5, "inside out", 1, 61.0, 59.0, 9.0, 12.0),
            (6, "unknown", 30, -1.0, 1.0, -1.0, 1.0),
        ],
    }


class _RandomDataGenerator(random.Random):
    def rows(self, count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def key(self, prefix: str, cardinality: int) -> str | None:
        if self.random() < 0.33:
            return f"{prefix}0"
        if self.random() < 0.12:
            return self.choice(
                [None, None, "", f"{prefix.upper()}0", f"{prefix}0 ", "～", "😀"]
            )
        return f"{prefix}{self.randrange(cardinality)}"

    def time(self) -> datetime:
        base_date = self.choice(
            [datetime(2024, 7, 25), datetime(2024, 9, 26), datetime(2024, 11, 20)]
        )
        return base_date + timedelta(
            days=self.randrange(40), hours=self.choice([0, 0, 12, 18])
        )

    def text_of(self, timestamp: datetime) -> str | None:
        if self.random() < 0.1:
            return self.choice(_EDGE_CASE_TIMESTAMPS)
        suffix = self.choice(["", "", "", "Z", ".000", ".25", "-05:00", "+99:99"])
        return timestamp.isoformat(self.choice(" T")) + suffix

    def degrees(self, center: float) -> float | None:
        if self.random() < 0.2:
            return self.choice([None, None, 0.0, -0.0, math.nan, 95.0, -181.0, 90.0])
        return center + self.randrange(-3, 5) / 16

    def team(self) -> tuple:
        activity = self.choice(["football", "Football", "skiing", " ski ", "", None])
        country = self.choice(["NO", "NO", "NO", "no", "NA", "unknown", "", None])
        return self.key("t", 18), activity, country, self.text_of(self.time())

    def membership(self) -> tuple:
        role = self.choice(["member", "Member", "coach", "", None])
        joined_at = self.time() - timedelta(days=self.choice([0, 60]))
        return self.key("m", 70), self.key("t", 20), role, self.text_of(joined_at)

    def event(self) -> tuple:
        start = self.time()
        end = start + timedelta(hours=self.choice([-6, 0, 2, 6, 12, 24, 24 * 20]))
        timestamps = [
            self.text_of(timestamp) for timestamp in (start, end, self.time())
        ]
        coordinates = self.degrees(60.0), self.degrees(10.0)
        return (
            self.key("e", 140),
            self.key("t", 20),
            *timestamps[:2],
            *coordinates,
            timestamps[2],
        )

    def edit(self, events: Sequence[tuple]) -> tuple:
        original = self.choice(events[:40])
        replacement = self.event()
        return tuple(
            new if self.random() < 0.08 else old
            for old, new in zip(original, replacement)
        )

    def rsvp(self) -> tuple:
        status = self.choice([0, 0, 1, 1, 1, 1, 2, 2, 2, 3, -1, None, 2**32 + 1])
        ids = self.key("r", 700), self.key("e", 60), self.key("m", 80)
        return *ids, status, self.text_of(self.time())

    def changes(self, count: int, row_factory) -> list[tuple]:
        def make_change(seq: int) -> tuple:
            day = self.choice([0, 1, 2, 4, 13, 14])
            minutes = self.choice([0, 0, 14, 15, 30, 60, 61, 91, 1410, 1439])
            op, row = self.choice("IUUUD"), row_factory()
            values = (row[0], *[None] * (len(row) - 1)) if op == "D" else row
            changed_at = datetime(2025, 1, 1) + timedelta(days=day, minutes=minutes)
            return seq, op, changed_at, day + self.choice([1, 1, 1, 5, 13]), *values

        sequence_numbers = iter(self.sample(range(10 * count), count))
        return self.rows(count, lambda: make_change(next(sequence_numbers)))

    def csv_line(self) -> tuple[str, str]:
        file_name = self.choice([name for name in CSV_HEADERS if name != "seasons.csv"])
        if self.random() < 0.05:
            return file_name, self.choice(["", " ", ",", '""', CSV_HEADERS[file_name]])
        fields = [
            self.csv_field(column) for column in CSV_HEADERS[file_name].split(",")
        ]
        corruption = self.choice(
            [None] * 12 + ["short", "surplus", 'a"b', '"open', '"a"b']
        )
        if corruption == "short":
            fields.pop()
        elif corruption == "surplus":
            fields.append("")
        elif corruption:
            fields[self.randrange(len(fields))] = corruption
        return file_name, ",".join(fields)

    def csv_field(self, column: str) -> str:
        if column.endswith(("_at", "_start", "_end")):
            value = self.text_of(self.time())
        elif column in ("rsvp_status", "latitude", "longitude", "legacy_no"):
            value = self.choice(
                ["0", "1", "1", "2", self.choice(_EDGE_CASE_NUMBERS), None]
            )
        elif column.endswith("_id"):
            value = self.key(column[0], 5)
        else:
            value = self.choice(
                ["NA", "n/a", 'the "big", hall', "back\\", "ø😀", '"', None]
            )
        value = value or ""
        must_quote = "," in value or '"' in value
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or self.random() < 0.1
            else value
        )
