"""Maintain a stored rollup with change data capture (CDC), allowing run types in any order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rollcall.plans.maintained import MaintainedRollup
from rollcall.plans.refresh import split_into_deliveries
from rollcall.plans.rollup import (
    MEMBER_COUNTS,
    ROW_COUNTS,
    count_deltas_per_member,
    count_per_member,
)
from rollcall.plans.staging import RSVPS
from rollcall.session import intermediate_scope
from rollcall.sources.captured import Replica
from rollcall.sources.store import Store
from rollcall.streaming.job import Pace, StreamJob, read_table_stream

CHANGES_TABLE = "rsvp_changes"


class RollupUpkeep:
    """Maintains an RSVP replica and its rollup, which is exact after every run.

    Each run updates the replica first, then the rollup. The replica tracks the latest change per
    RSVP, so changes already applied by a refresh or another run are no-ops, as are older changes.
    If a run is interrupted, the next run of any type completes it.
    """

    def __init__(self, warehouse: Store, grain: str | None = None):
        self.rsvps = Replica(warehouse, "current_rsvps", RSVPS.key)
        self.kept = MaintainedRollup(warehouse, grain)

    def read(self) -> DataFrame:
        return self.kept.rollup.read()

    def needs_full_refresh(self) -> bool:
        """Return whether no full refresh has run yet, or another job has since changed the rows."""
        return not (self.rsvps.entries.exists and self.kept.is_sound())

    def full_refresh(
        self,
        raw: DataFrame,
        changes: DataFrame | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Start a new generation from the ``raw`` RSVPs and any subsequent ``changes``.

        If ``raw`` was extracted while CDC was already running, pass its snapshot time as ``as_of``.
        This prevents an older, late-arriving change from overwriting a newer one.
        """
        self.rsvps.load(raw.select(*RSVPS.raw_names), changes, as_of)
        self._catch_up()

    def resync(self, extract: DataFrame, as_of: datetime) -> DataFrame:
        """Repair missed changes and external writes from an extract, and return the replica drift.

        Only groups with missed changes are recomputed. The generation and its stream are preserved.
        """
        self.kept.restore()
        self._catch_up()
        drift = self.rsvps.resync(extract, as_of)
        self._catch_up()
        return drift

    def deliver(self, changes: DataFrame) -> None:
        """Merge CDC changes into the replica and apply the resulting count deltas to the rollup."""
        self._catch_up()
        self.rsvps.merge_tracked(changes)
        self._catch_up()

    def backfill(self, first: date, last: date) -> None:
        """Recompute an inclusive date range from the replica, leaving other dates unchanged."""
        self._catch_up()
        with intermediate_scope(self.rsvps.spark):
            self.kept.backfill(self.rsvps.read(), first, last)

    def follow(self, changes: DataFrame, pace: Pace = Pace()) -> None:
        """Apply a stream of changes. After a full refresh, it is replayed from the beginning."""
        self._catch_up()
        _ChangeStream(self).run(changes, pace)

    def _catch_up(self) -> None:
        if not self.rsvps.entries.exists:
            raise FileNotFoundError(
                "The rollup's upkeep must begin with a full refresh"
            )
        position = self.rsvps.position
        with intermediate_scope(self.rsvps.spark):
            if self.kept.position == position:
                self.kept.require_sound()
            elif deltas := self.rsvps.moves_since(self.kept.position):
                self.kept.add(
                    count_deltas_per_member(RSVPS.stage(deltas, keep=["sign"])),
                    position,
                )
            else:
                self.kept.seed(
                    count_per_member(RSVPS.stage(self.rsvps.read())), position
                )


class _ChangeStream(StreamJob):
    def __init__(self, maintainer: RollupUpkeep):
        self.upkeep = maintainer
        super().__init__(
            maintainer.kept.rollup.table, maintainer.rsvps.position.generation
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.upkeep.deliver(batch)


def daily_totals(rollup: DataFrame) -> DataFrame:
    """Return each date's rollup row count, RSVPs by status and sum of distinct-member counts."""
    return rollup.groupBy("responded_date").agg(
        count("*").alias("rollup_rows"),
        *(F.sum(column).alias(status) for status, column in ROW_COUNTS.items()),
        F.sum(sum(map(col, MEMBER_COUNTS.values()))).alias("member_total"),
    )


def rsvp_rollup_from_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_after: Sequence[int] = (14,),
) -> DataFrame:
    """Keep the rollup exact by applying inserts, updates and deletes one batch at a time."""
    source = Store(spark, data_dir)
    maintainer = RollupUpkeep(Store(spark, target))
    if maintainer.needs_full_refresh():
        maintainer.full_refresh(source.read(RSVPS.source))
    for batch in split_into_deliveries(source.read(CHANGES_TABLE), cut_after):
        maintainer.deliver(batch)
    return maintainer.read()


def rsvp_rollup_mixed_upkeep(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    cut_after: tuple[int, int, int] = (7, 14, 21),
    first: date = date(2024, 12, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Apply every run type to one rollup, and return its daily totals after each run.

    The change log is split into four parts. The runs are a full refresh, a merge of part one, a
    full refresh including parts one and two, a merge of parts two and three, a backfill from
    ``first`` to ``last``, and a stream of part four. If interrupted, it resumes where it left off.
    """
    source = Store(spark, data_dir)
    warehouse = Store(spark, target)
    maintainer = RollupUpkeep(warehouse)
    totals = warehouse.table("rollup_totals_by_run")
    raw = source.read(RSVPS.source)
    changes = source.read(CHANGES_TABLE)
    batch_no = col("batch_no")
    part1_end, part2_end, part3_end = sorted(cut_after)
    runs = [
        lambda: maintainer.full_refresh(raw),
        lambda: maintainer.deliver(changes.where(batch_no <= part1_end)),
        lambda: maintainer.full_refresh(raw, changes.where(batch_no <= part2_end)),
        lambda: maintainer.deliver(
            changes.where(batch_no.between(part1_end + 1, part3_end))
        ),
        lambda: maintainer.backfill(first, last),
        lambda: maintainer.follow(
            read_table_stream(source, CHANGES_TABLE, pace).where(batch_no > part3_end),
            pace,
        ),
    ]
    for run_no, run in enumerate(runs, 1):
        if run_no > totals.notes.get("runs", 0):
            run()
            run_totals = daily_totals(maintainer.read()).select(
                lit(run_no).alias("run_no"), "*"
            )
            totals.append(run_totals, {"runs": run_no})
    return totals.read()
