"""Full and incremental refreshes of the stored RSVP rollup.

``build`` is the standard run. The other entry points replay a series of runs over one folder, using
``loaded_at`` and the change log to reconstruct the source as of each run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.operators.changes import apply_changes
from rollcall.plans.rollup import ROW_COUNTS, RollupTable, roll_up
from rollcall.plans.staging import RSVPS, Staged
from rollcall.sources.store import Store
from rollcall.sources.table import Table

FIRST_RUN = datetime(2024, 12, 1, 12)
MONTHLY_RUNS = (
    *(datetime(2024, month, 1) for month in range(8, 13)),
    datetime(2025, 1, 1),
)


def build(
    staged: Staged,
    rollup: RollupTable,
    full_refresh: bool = False,
    lookback_days: int | None = None,
) -> None:
    """Publish the staging views and refresh the rollup, building it in full if it is missing."""
    staged.publish()
    raw = staged.store.read(RSVPS.source)
    if full_refresh or not rollup.table.exists:
        rollup.rebuild(raw)
    elif lookback_days is None:
        rollup.refresh(raw)
    else:
        rollup.refresh_with_lookback(raw, lookback_days)


def filter_loaded_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw RSVPs loaded at or before ``as_of``."""
    return raw.where(col("loaded_at") <= timestamp_ntz_literal(as_of))


def run_on_schedule(
    raw: DataFrame, rollup: RollupTable, run_log: Table, run_times: Sequence[datetime]
) -> None:
    """Execute the pending incremental runs in order and log their metrics.

    A run's metrics are committed with its rows. If the job is interrupted between that commit and
    the log write, a retry only needs to write the log entry.
    """
    for run_time in sorted(set(run_times)):
        run_id = run_time.isoformat()
        if run_id <= run_log.notes.get("last_run_id", ""):
            continue
        if rollup.table.notes.get("last_run_id") != run_id:
            rollup.refresh(filter_loaded_as_of(raw, run_time), run_id)
        last_run = rollup.table.notes["last_run"]
        totals = _stored_totals(rollup, run_log)
        metrics = {**last_run, **totals}
        entry = raw.sparkSession.range(1, numPartitions=1).select(
            timestamp_ntz_literal(run_time).alias("run_time"),
            lit(last_run["mark"]).cast("date").alias("mark"),
            *(
                lit(metrics[name]).cast("bigint").alias(name)
                for name in ("rows_read", "keys_inserted", "keys_replaced", *totals)
            ),
        )
        metadata = {
            "last_run_id": run_id,
            "rollup_version": rollup.table.version,
            **totals,
        }
        run_log.append(entry, metadata)


def _stored_totals(rollup: RollupTable, run_log: Table) -> dict[str, int]:
    """Return the rollup's row and accepted RSVP counts by adding its last run to the logged totals.

    The rollup is scanned only if another write has changed it since the last log entry.
    """
    log_metadata = run_log.notes
    last_run = rollup.table.notes["last_run"]
    if rollup.table.version == log_metadata.get("rollup_version", 0) + 1:
        row_count = log_metadata.get("stored_rows", 0) + last_run["keys_inserted"]
        accepted_count = (
            log_metadata.get("stored_accepted", 0) + last_run["accepted_change"]
        )
    else:
        row_count, accepted_count = (
            rollup.read().agg(count("*"), F.sum(ROW_COUNTS["accepted"])).first()
        )
    return {"stored_rows": row_count, "stored_accepted": accepted_count or 0}


def split_into_deliveries(
    changes: DataFrame, cut_after: Sequence[int]
) -> list[DataFrame]:
    """Split a change log into consecutive batch ranges after each batch number in ``cut_after``."""
    batch_no = col("batch_no")
    boundaries = sorted(cut_after)
    lower_bounds = [lit(True), *(batch_no > boundary for boundary in boundaries)]
    upper_bounds = [*(batch_no <= boundary for boundary in boundaries), lit(True)]
    return [
        changes.where(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def get_or_build_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> RollupTable:
    """Return the rollup stored in ``target``, building it first if it does not exist."""
    source = Store(spark, data_dir)
    rollup = RollupTable.for_source(source, Store(spark, target))
    if not rollup.table.exists:
        rollup.rebuild(source.read(RSVPS.source))
    return rollup


def rsvp_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSVPs and distinct members per event, day and status, without storing the result."""
    return roll_up(Staged(spark, data_dir).rsvps)


def rsvp_rollup_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the staging views and rebuild the stored rollup from all history."""
    staged = Staged(spark, data_dir)
    rollup = RollupTable.for_source(staged.store, Store(spark, target))
    build(staged, rollup, full_refresh=True)
    return rollup.read()


def rsvp_rollup_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Build the rollup as of ``first_run`` if missing, then refresh incrementally from all rows."""
    source = Store(spark, data_dir)
    raw = source.read(RSVPS.source)
    rollup = RollupTable.for_source(source, Store(spark, target))
    if not rollup.table.exists:
        rollup.rebuild(filter_loaded_as_of(raw, first_run))
    rollup.refresh(raw)
    return rollup.read()


def rsvp_rollup_incremental_after_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh incrementally after in-place source edits. Stale keys are not removed."""
    rollup = get_or_build_rollup(spark, data_dir, target)
    rollup.refresh(_apply_rsvp_changes(Store(spark, data_dir)))
    return rollup.read()


def rsvp_rollup_lookback(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Refresh the rollup after source edits, recomputing the last ``lookback_days`` days."""
    rollup = get_or_build_rollup(spark, data_dir, target)
    rollup.refresh_with_lookback(
        _apply_rsvp_changes(Store(spark, data_dir)), lookback_days
    )
    return rollup.read()


def rsvp_rollup_backfill_range(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date = date(2024, 10, 1),
    last: date = date(2024, 10, 27),
    built_before: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Backfill a date range in a rollup built only from rows loaded before ``built_before``."""
    source = Store(spark, data_dir)
    raw = source.read(RSVPS.source)
    rollup = RollupTable.for_source(source, Store(spark, target))
    if not rollup.table.exists:
        rollup.rebuild(
            raw.where(col("loaded_at") < timestamp_ntz_literal(built_before))
        )
    rollup.backfill(raw, first, last)
    return rollup.read()


def rsvp_rollup_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
) -> DataFrame:
    """Execute the scheduled incremental runs, resuming if interrupted, and return the run log."""
    source = Store(spark, data_dir)
    warehouse = Store(spark, target)
    rollup = RollupTable.for_source(source, warehouse)
    run_log = warehouse.table("rollup_runs")
    run_on_schedule(source.read(RSVPS.source), rollup, run_log, run_times)
    return run_log.read()


def _apply_rsvp_changes(source: Store) -> DataFrame:
    raw = source.read(RSVPS.source).select(*RSVPS.raw_names)
    return apply_changes(raw, source.read("rsvp_changes"), RSVPS.key)
