"""Incremental rollup refresh that handles arbitrarily late rows by tracking dirty dates.

A lookback assumes a maximum delay and reprocesses its entire window on every run. This module
instead uses a ``loaded_at`` watermark to find the dates that received rows since the last run, and
recomputes only those. The latest load may still be in progress, so the next run recounts its rows.
The source must be append-only; use ``changed_dates`` for sources that are updated in place.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.plans.refresh import filter_loaded_as_of
from rollcall.plans.rollup import RollupTable, stage_dates
from rollcall.plans.staging import RSVPS
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from rollcall.sources.table import Table

RUN_LOG_TABLE = "rollup_refreshed_dates"
MONTH_STARTS = tuple(datetime(2024, month, 1) for month in (10, 11, 12))

_MARK = "loaded_until"
_ROWS_AT_MARK = "rows_at_mark"
_KEPT_BEFORE = "loaded_before"


class DirtyDateRefresher:
    """Refreshes the dirty dates of a ``rollup`` and records them per run in ``run_log``.

    A run is complete once it is logged. Recomputing a date is idempotent, so an interrupted run
    can safely be retried.
    """

    def __init__(self, warehouse: Store, rollup: RollupTable):
        self.rollup = rollup
        self.run_log = warehouse.table(RUN_LOG_TABLE)
        self._undated = warehouse.table("undated_rsvps")

    @property
    def runs(self) -> int:
        return self.run_log.notes.get("runs", 0)

    @property
    def mark(self) -> datetime | None:
        """The high watermark: the latest load time known to be included in the rollup.

        A full refresh by another job clears the rollup's watermark, as that job's input is unknown.
        """
        watermarks = [_read_watermark(self.run_log), _read_watermark(self.rollup.table)]
        return min(watermarks) if all(watermarks) else None

    def run(self, raw: DataFrame, even_if_idle: bool = False) -> bool:
        """Refresh dates with unprocessed rows and return whether a run was logged."""
        watermark = self.mark
        log_watermark = _read_watermark(self.run_log)
        processed = (
            self.run_log.notes.get(_ROWS_AT_MARK, {})
            if watermark and watermark == log_watermark
            else {}
        )
        # Safe to collect: there is one row per date regardless of input size.
        stats = _load_stats_by_date(_filter_loaded_since(raw, watermark)).collect()
        dirty_dates = {
            day: delta
            for day, count, _ in stats
            if (delta := count - processed.get(str(day), 0)) > 0
        }
        if self.runs and not (dirty_dates or even_if_idle):
            return False

        latest_ts = max((ts for _, _, (ts, _) in stats if ts), default=watermark)
        if dirty_dates:
            processed = {
                str(day): count for day, _, (ts, count) in stats if ts == latest_ts
            }
        metadata = {_MARK: latest_ts and latest_ts.isoformat()}
        if not watermark:
            if self._undated.exists:
                self._undated.annotate({_KEPT_BEFORE: None})
            self.rollup.rebuild(raw, metadata)
        elif dirty_dates:
            self.rollup.refresh_dates(
                self._rsvps_of(raw, dirty_dates, latest_ts), dirty_dates, metadata
            )
        entries = [(self.runs + 1, day, count) for day, count in dirty_dates.items()]
        schema = "run_no int, responded_date date, rows_loaded bigint"
        log_df = create_small_dataframe(raw.sparkSession, entries, schema).coalesce(1)
        self.run_log.append(
            log_df, {**metadata, _ROWS_AT_MARK: processed, "runs": self.runs + 1}
        )
        return True

    def read(self) -> DataFrame:
        """Return the rollup with ``refreshed_run``, the last run that refreshed each row's date."""
        last_runs = self.run_log.read().groupBy(
            col("responded_date").alias("refreshed_date")
        )
        last_runs = last_runs.agg(F.max("run_no").alias("refreshed_run"))
        join_condition = col("responded_date").eqNullSafe(col("refreshed_date"))
        # With one row per date, the lookup is small enough to broadcast.
        joined = self.rollup.read().join(broadcast(last_runs), join_condition, "left")
        return joined.drop("refreshed_date")

    def _rsvps_of(
        self, raw: DataFrame, dates: Collection[date | None], latest_ts: datetime
    ) -> DataFrame:
        """Return all staged RSVPs for ``dates`` loaded up to ``latest_ts``.

        Finding unparseable timestamps requires a full scan, so null-date rows from earlier loads
        are stored in a separate table with its own watermark.
        """
        raw = filter_loaded_as_of(raw, latest_ts)
        rsvps = stage_dates(raw, [day for day in dates if day])
        if None not in dates:
            return rsvps
        watermark = _read_watermark(self._undated, _KEPT_BEFORE)
        write = self._undated.append if watermark else self._undated.replace
        completed_loads = _filter_loaded_since(raw, watermark).where(
            col("loaded_at") < timestamp_ntz_literal(latest_ts)
        )
        write(
            stage_dates(completed_loads, [None]), {_KEPT_BEFORE: latest_ts.isoformat()}
        )
        return rsvps.union(self._undated.read()).union(
            stage_dates(_filter_loaded_since(raw, latest_ts), [None])
        )


def _read_watermark(table: Table, name: str = _MARK) -> datetime | None:
    value = table.notes.get(name)
    return value and datetime.fromisoformat(value)


def _filter_loaded_since(raw: DataFrame, watermark: datetime | None) -> DataFrame:
    return (
        raw.where(col("loaded_at") >= timestamp_ntz_literal(watermark))
        if watermark
        else raw
    )


def _load_stats_by_date(raw: DataFrame) -> DataFrame:
    """Return each date's row count, plus the timestamp and row count of its latest load."""
    loads = (
        RSVPS.stage(raw, keep=["loaded_at"])
        .groupBy("responded_date", "loaded_at")
        .count()
    )
    latest_load = F.max(struct("loaded_at", "count"))
    return loads.groupBy("responded_date").agg(F.sum("count"), latest_load)


def rsvp_rollup_late_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = MONTH_STARTS,
    grain: str | None = None,
) -> DataFrame:
    """Refresh the rollup's dirty dates as of each of ``run_times``, then once more on all rows.

    Later calls resume after the last completed run, and add a run if new rows have arrived.
    """
    source = Store(spark, data_dir)
    warehouse = Store(spark, target)
    refresher = DirtyDateRefresher(
        warehouse, RollupTable.for_source(source, warehouse, grain)
    )
    raw = source.read(RSVPS.source)
    pending = [*sorted(run_times), None][refresher.runs :]
    for run_time in pending or [None]:
        refresher.run(
            filter_loaded_as_of(raw, run_time) if run_time else raw,
            even_if_idle=bool(pending),
        )
    return refresher.read()
