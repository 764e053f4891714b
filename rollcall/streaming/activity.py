"""Event-time analytics on the CDC streams: traffic, sessions, and declines that follow edits."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, window

from rollcall.functions.times import add_days, cast_to_date
from rollcall.operators.changes import CHANGE_ORDER, DELETE, INSERT, UPDATE, is_delete
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines, as_of_join
from rollcall.plans.staging import ACCEPTED, DECLINED
from rollcall.session import materialize
from rollcall.sources.captured import ChangeLog
from rollcall.sources.store import Store
from rollcall.sources.table import date_partition_expr
from rollcall.streaming.job import Pace, StreamJob, add_batch_counts, read_table_stream

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
SESSION_GAP = timedelta(minutes=30)
DECLINE_WINDOW = timedelta(hours=24)


def count_traffic(changes: DataFrame) -> DataFrame:
    """Count deduplicated RSVP changes in sliding windows, pre-aggregating by slide interval."""
    op = col("op")
    counts = {
        "change_count": F.count("*"),
        "inserts": count_if(op == INSERT),
        "updates": count_if(op == UPDATE),
        "deletes": count_if(op == DELETE),
        "acceptances": count_if((col("rsvp_status") == ACCEPTED) & ~is_delete()),
    }
    return (
        changes.groupBy(window("changed_at", WINDOW_SLIDE)["start"].alias("slide"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(window("slide", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *counts,
        )
    )


def sessionize(
    changes: DataFrame, gap: timedelta, hot: HotKeys | None = None
) -> DataFrame:
    """Group each member's deduplicated changes into sessions, split by inactivity over ``gap``."""
    changed_at = col("changed_at")
    is_new_session = coalesce(
        changed_at - col("previous_time") > lit(gap), lit(True)
    ).cast("int")
    return (
        Timelines.of(changes, "membership_id", CHANGE_ORDER, hot)
        .previous("previous_time", changed_at)
        .total_before("earlier_sessions", is_new_session)
        .rows()
        .groupBy(
            "membership_id",
            (col("earlier_sessions") + is_new_session).alias("session_no"),
        )
        .agg(
            F.min(changed_at).alias("session_start"),
            F.max(changed_at).alias("session_end"),
            F.count("*").alias("change_count"),
            count_distinct("event_id").alias("event_count"),
        )
        .drop("session_no")
    )


def match_declines(
    declines: DataFrame, edits: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join each decline to its event's latest prior edit, keeping matches within ``tolerance``."""
    edit = col("edit")
    return (
        as_of_join(declines, edits, "event_id", *CHANGE_ORDER, "edit")
        .where(col("changed_at") - edit["changed_at"] <= lit(tolerance))
        .select(
            col("change_seq").alias("rsvp_change_seq"),
            "event_id",
            "membership_id",
            col("changed_at").alias("declined_at"),
            edit["change_seq"].alias("event_change_seq"),
            edit["changed_at"].alias("edited_at"),
        )
    )


class TrafficWindows(StreamJob):
    """Deduplicates changes against the log and adds the new ones to the window counts."""

    def __init__(self, warehouse: Store):
        self.log = ChangeLog(warehouse, "counted_rsvp_changes")
        super().__init__(
            warehouse.table(
                "rsvp_traffic", date_partition_expr("window_start", "month")
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_changes = materialize(self.log.unseen(batch))
        # Commit the counts first: once the changes are logged, a retry treats them as duplicates.
        keys = ["window_start", "window_end"]
        add_batch_counts(self.output, count_traffic(new_changes), keys, batch_id)
        self.log.table.append(new_changes.select(*CHANGE_ORDER))


class MemberSessions(StreamJob):
    """Maintains member sessions incrementally. A late change may extend a session or merge two.

    For each member in a micro-batch, the sessions from their earliest change onward are
    rebuilt from the log. Older session and log partitions are not read.
    """

    def __init__(self, warehouse: Store, gap: timedelta = SESSION_GAP):
        self.gap = gap
        self.log = ChangeLog(warehouse, "member_changes")
        super().__init__(
            warehouse.table(
                "member_sessions", date_partition_expr("session_end", "day")
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch)
        cutoff_time = F.min("changed_at") - lit(self.gap)
        cutoffs = batch.groupBy("membership_id").agg(cutoff_time.alias("since"))
        if not self.output.exists:
            self.output.replace(self._rebuild(cutoffs))
            return

        partitions = self.output.partitions_between(_earliest_affected_date(cutoffs))
        recent_sessions = materialize(
            salted_join(self.output.read(partitions), cutoffs, "membership_id")
        )
        is_affected = (col("session_end") >= col("since")).eqNullSafe(True)
        affected = recent_sessions.where(is_affected).select(
            "membership_id", "session_start"
        )
        cutoffs = (
            cutoffs.union(affected)
            .groupBy("membership_id")
            .agg(F.min("since").alias("since"))
        )
        unaffected = recent_sessions.where(~is_affected).drop("since")
        self.output.replace_partitions(
            unaffected.unionByName(self._rebuild(cutoffs)), partitions
        )

    def _rebuild(self, cutoffs: DataFrame) -> DataFrame:
        """Recompute each member's sessions from the changes logged at or after ``since``."""
        logged_changes = self.log.table.read(
            self.log.table.partitions_between(_earliest_affected_date(cutoffs))
        )
        hot_keys = HotKeys.of(logged_changes, "membership_id")
        changes = salted_join(
            logged_changes, cutoffs, "membership_id", "inner", hot_keys
        )
        return sessionize(
            changes.where(col("changed_at") >= col("since")), self.gap, hot_keys
        )


class DeclinesAfterEdits(StreamJob):
    """Matches declines to edits. Either may arrive late, so affected days are recomputed."""

    def __init__(self, warehouse: Store, tolerance: timedelta = DECLINE_WINDOW):
        self.within = tolerance
        self.log = ChangeLog(warehouse, "declines_and_edits", ["is_edit", "change_seq"])
        super().__init__(
            warehouse.table(
                "declines_after_edits", date_partition_expr("declined_at", "day")
            )
        )

    @staticmethod
    def merge_streams(rsvp_changes: DataFrame, event_changes: DataFrame) -> DataFrame:
        """Union declines and edits into one stream so that they share a checkpoint."""
        declines = rsvp_changes.where((col("rsvp_status") == DECLINED) & ~is_delete())
        edits = event_changes.where(col("op") == UPDATE)
        common_columns = [*CHANGE_ORDER, "event_id"]
        return (
            declines.select(
                lit(False).alias("is_edit"), *common_columns, "membership_id"
            )
            .unionByName(
                edits.select(lit(True).alias("is_edit"), *common_columns), True
            )
            .where(col("event_id").isNotNull())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch)
        tolerance_days = math.ceil(self.within / timedelta(days=1))
        affected_days = _shift_dates(
            self.log.table.partitions_of(batch), range(tolerance_days + 1)
        )
        declines = (
            self.log.table.read(affected_days).where(~col("is_edit")).drop("is_edit")
        )
        edits = self.log.table.read(
            _shift_dates(affected_days, range(-tolerance_days, 1))
        ).where("is_edit")
        matches = match_declines(
            declines, edits.select(*CHANGE_ORDER, "event_id"), self.within
        )
        self.output.replace_partitions(matches, affected_days)


def stream_rsvp_sliding_activity(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count deduplicated RSVP changes in one-hour windows that slide every 15 minutes."""
    changes = read_table_stream(Store(spark, data_dir), "rsvp_changes", pace)
    job = TrafficWindows(Store(spark, target))
    job.run(changes.select(*CHANGE_ORDER, "op", "rsvp_status"), pace)
    return job.output.read()


def stream_member_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each member's RSVP changes and return all sessions, including open ones."""
    changes = read_table_stream(Store(spark, data_dir), "rsvp_changes", pace)
    responses = changes.where(col("membership_id").isNotNull() & ~is_delete())
    job = MemberSessions(Store(spark, target))
    job.run(responses.select(*CHANGE_ORDER, "membership_id", "event_id"), pace)
    return job.output.read()


def stream_declines_after_event_edit(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Return the declines that occur within 24 hours after an edit to their event."""
    source = Store(spark, data_dir)
    streams = (
        read_table_stream(source, name, pace)
        for name in ("rsvp_changes", "event_changes")
    )
    job = DeclinesAfterEdits(Store(spark, target))
    job.run(job.merge_streams(*streams), pace)
    return job.output.read()


def _earliest_affected_date(cutoffs: DataFrame) -> date:
    """Return the earliest ``since`` date, or ``date.max`` (past all partitions) if none exists."""
    return cutoffs.agg(F.min(cast_to_date("since"))).first()[0] or date.max


def _shift_dates(days: Iterable[str], offsets: range) -> set[str]:
    return {
        add_days(date.fromisoformat(day), n).isoformat()
        for day in days
        for n in offsets
    }
