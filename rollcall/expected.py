"""Reference SQL for each job's expected output, used to validate the Spark jobs against DuckDB.

Each query is a ``.sql`` file in the ``sql`` directory next to its job. It references the raw
tables by name and may use the CTEs in ``plans/sql/staged_tables.sql``.
Two macros keep the files short: ``read_time(column)`` parses a timestamp string, and
``rollup_of(table)`` computes the daily rollup of a table of staged RSVPs.
"""

from __future__ import annotations

import re
from importlib.resources import files

PARSE_TIMESTAMP_SQL = r"""CASE WHEN regexp_full_match({0},
    '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
    AND NOT starts_with({0}, '0000')
    THEN TRY_CAST(regexp_replace({0}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""

ROLLUP_SQL = """(SELECT event_id, responded_date,
    count(*) FILTER (rsvp_status_code = 0) AS num_unanswered_event_rsvps,
    count(*) FILTER (rsvp_status_code = 1) AS num_accepted_event_rsvps,
    count(*) FILTER (rsvp_status_code = 2) AS num_declined_event_rsvps,
    count(DISTINCT membership_id) FILTER (rsvp_status_code = 0)
        AS unique_members_with_unanswered_event_rsvps,
    count(DISTINCT membership_id) FILTER (rsvp_status_code = 1)
        AS unique_members_with_accepted_event_rsvps,
    count(DISTINCT membership_id) FILTER (rsvp_status_code = 2)
        AS unique_members_with_declined_event_rsvps
    FROM {0} GROUP BY event_id, responded_date)"""

_SQL_MACROS = {"read_time": PARSE_TIMESTAMP_SQL, "rollup_of": ROLLUP_SQL}
_SQL_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.\[\]']+)\)")


def load_expected_sql(package: str, name: str) -> str:
    """Load and render the query ``name`` from a subpackage's ``sql`` directory."""
    return render_sql(_read_sql_file(package, name))


def render_sql(statement: str) -> str:
    """Prepend the shared CTEs to a statement and expand the macros."""
    full_sql = f"{_read_sql_file('plans', 'staged_tables')}\nSELECT * FROM (\n{statement}\n) AS expected"
    return _SQL_MACRO_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].format(match[2]), full_sql
    )


def _read_sql_file(package: str, name: str) -> str:
    return (files("rollcall") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
