"""Fingerprint-based rollup refresh for sources updated in place without change data capture.

An incremental run misses old rows and retains stale keys, and tracking ``loaded_at`` only detects
inserts. This module instead commits a per-date fingerprint of the RSVPs with the rollup. Each run
scans four source columns, shuffles one row per date and task, and recomputes only the dates whose
fingerprint was added, changed or removed. It requires neither load timestamps nor a change log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rollcall.operators.reconciliation import fingerprint
from rollcall.plans.rollup import RollupTable, stage_dates
from rollcall.plans.staging import RSVPS

# Updates to anything else, such as the time of day, cannot affect the rollup.
_FINGERPRINT_COLUMNS = ("event_id", "membership_id", "rsvp_status_code")
_FINGERPRINTS = "date_fingerprints"
_VERSION = "fingerprinted_version"
_NULL_DATE_KEY = ""


def refresh_changed_dates(rollup: RollupTable, raw: DataFrame) -> list[date | None]:
    """Sync the stored rollup with the ``raw`` RSVPs and return the refreshed dates.

    ``None`` represents rows with a null date. Each run makes one commit, or none if nothing
    changed, so it is safe to interrupt or retry. Fingerprints are only valid for the table version
    they were committed with, so the first run and the first run after another job's write do a
    full rebuild.
    """
    table = rollup.table
    current = _fingerprint_by_date(raw)
    metadata = {_FINGERPRINTS: current, _VERSION: table.version + 1}
    if table.notes.get(_VERSION) != table.version:
        rollup.rebuild(raw, metadata)
        return _find_changed_dates({}, current)
    if dates := _find_changed_dates(table.notes[_FINGERPRINTS], current):
        rollup.refresh_dates(stage_dates(raw, dates), dates, metadata)
    return dates


def _fingerprint_by_date(raw: DataFrame) -> dict[str, str]:
    per_date = (
        RSVPS.stage(raw)
        .groupBy("responded_date")
        .agg(fingerprint(_FINGERPRINT_COLUMNS))
    )
    # Safe to collect: there is one row per date regardless of input size.
    return {
        day.isoformat() if day else _NULL_DATE_KEY: value
        for day, value in per_date.collect()
    }


def _find_changed_dates(
    previous: dict[str, str], current: dict[str, str]
) -> list[date | None]:
    days = sorted({day for day, _ in previous.items() ^ current.items()})
    return [None if day == _NULL_DATE_KEY else date.fromisoformat(day) for day in days]
