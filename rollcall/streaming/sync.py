"""Streaming jobs that keep warehouse tables in sync with the CDC streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollcall.operators.changes import CAPTURE_COLUMNS, build_scd2_history
from rollcall.operators.skew import HotKeys
from rollcall.plans.history import (
    EVENT_TRACKED_COLUMNS,
    changed_event_states,
    initial_event_states,
)
from rollcall.plans.staging import EVENTS, RSVPS, STATUSES, Staged
from rollcall.session import materialize
from rollcall.sources.captured import ChangeLog, Replica, to_signed_deltas
from rollcall.sources.keyed import KeyProbe
from rollcall.sources.layered import Counts, Revisions
from rollcall.sources.store import Store
from rollcall.streaming.job import (
    Pace,
    StreamJob,
    read_table_stream,
    batch_metadata,
    is_batch_uncommitted,
)


class RsvpSync(StreamJob):
    """Logs each distinct RSVP change once, and merges it into the RSVP replica table."""

    def __init__(self, warehouse: Store):
        self.log = ChangeLog(warehouse, "rsvp_change_log")
        self.rsvps = Replica(warehouse, "synced_rsvps", RSVPS.key)
        super().__init__(self.rsvps.entries)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch)
        self.rsvps.merge(batch)


class EventHistorySync(StreamJob):
    """Maintains the SCD Type 2 history of events.

    A late change can split a version or turn a former no-op into a new one, so all states are
    retained and a changed event's history is rebuilt. Only that event's states are read.
    """

    def __init__(self, warehouse: Store):
        self.states = warehouse.table("event_states", key=EVENTS.key)
        super().__init__(warehouse.layered(Revisions, "live_event_history", EVENTS.key))

    def seed_once(self, events: DataFrame) -> None:
        """Initialize the tables from the staged full load, unless they already exist."""
        if not self.states.exists:
            self.states.replace(initial_event_states(events))
        if not self.output.exists:
            self.output.add(
                build_scd2_history(
                    self.states.read(), EVENTS.key, EVENT_TRACKED_COLUMNS, HotKeys()
                )
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = changed_event_states(batch.where(col(EVENTS.key).isNotNull()))
        if is_batch_uncommitted(self.states, batch_id):
            self.states.append(changes, batch_metadata(batch_id))
        states = KeyProbe(changes, EVENTS.key).rows_in(self.states.read())
        self.output.add(build_scd2_history(states, EVENTS.key, EVENT_TRACKED_COLUMNS))


class LiveEventTally(StreamJob):
    """Counts each event's current RSVPs. A change retracts its RSVP's previous contribution."""

    COLUMNS = (RSVPS.key, "event_id", "rsvp_status")

    def __init__(self, warehouse: Store):
        self.standing = Replica(warehouse, "standing_rsvps", RSVPS.key)
        super().__init__(warehouse.layered(Counts, "live_event_tally", "event_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(*self.COLUMNS, *CAPTURE_COLUMNS)
        self.standing.load_once(changes.select(*self.COLUMNS).limit(0))
        # Commit the counts first, because merging the changes overwrites the previous entries.
        if is_batch_uncommitted(self.output, batch_id):
            previous_entries = materialize(self.standing.entries.rows_for(changes))
            deltas = to_signed_deltas(
                previous_entries, self.standing.entries_after(previous_entries, changes)
            )
            self.output.add(self._difference(deltas), batch_metadata(batch_id))
        self.standing.merge(changes)

    @staticmethod
    def _difference(deltas: DataFrame) -> DataFrame:
        status = col("rsvp_status")
        conditions = {name: status == code for name, code in STATUSES.items()}
        conditions["other"] = status.isNull() | ~status.isin(*STATUSES.values())
        signed_counts = {
            name: when(cond, col("sign")).otherwise(0)
            for name, cond in conditions.items()
        }
        return deltas.groupBy("event_id").agg(
            *(F.sum(expr).alias(name) for name, expr in signed_counts.items())
        )


def stream_rsvp_cdc_sync(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Run a one-time full load of RSVPs, apply the CDC stream, and return the current table."""
    source = Store(spark, data_dir)
    job = RsvpSync(Store(spark, target))
    job.rsvps.load_once(source.read(RSVPS.source).select(*RSVPS.raw_names))
    job.run(read_table_stream(source, "rsvp_changes", pace), pace)
    return job.rsvps.read(change_seq_as="last_change_seq")


def stream_event_history_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Seed the SCD Type 2 event history from the full load, and update it as changes arrive."""
    staged = Staged(spark, data_dir)
    job = EventHistorySync(Store(spark, target))
    job.seed_once(staged.events)
    job.run(read_table_stream(staged.store, "event_changes", pace), pace)
    return job.output.read()


def stream_live_event_tally(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain live counts of each event's current RSVPs, using only the CDC stream."""
    source = Store(spark, data_dir)
    job = LiveEventTally(Store(spark, target))
    job.run(read_table_stream(source, "rsvp_changes", pace), pace)
    return job.output.read()
