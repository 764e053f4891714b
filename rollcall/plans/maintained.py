"""The stored rollup and the state needed to keep it exact under inserts and deletes.

Distinct member counts are not additive, so per-member counts are also stored, as a log of deltas.
That state is only valid while the rollup is derived from it. Each update therefore has a
*position*: the feed's generation, which changes on every reload, and a sequence number within it.
The position is committed to the state first, then to the rollup along with the rollup's version.

Any external write to the rollup, such as a plain full refresh or backfill, invalidates that sync
marker, and the tables are reconciled before the next update. If they still match, the marker is
renewed. Otherwise the update raises ``RollupConflictError`` and changes nothing, since it cannot
tell which is correct. A caller that can validate the state against the source may ``restore`` the
rollup from the state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.operators.keys import merge_counts
from rollcall.operators.reconciliation import Measure, reconcile
from rollcall.plans.rollup import (
    KEYS,
    MEASURES,
    RollupTable,
    filter_by_rollup_keys,
    count_per_member,
    replace_dates,
    stage_date_range,
    sum_over_members,
)
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.captured import Position
from rollcall.sources.keyed import KeyProbe
from rollcall.sources.store import Store
from rollcall.sources.table import date_partition_expr, choose_partition_grain

STATE_TABLE = "rsvps_per_member"


class RollupConflictError(RuntimeError):
    """The rollup and its state have diverged, and resolving the conflict requires the source."""


class MaintainedRollup:
    """A ``rollup`` and its ``per_member`` state. Retrying an interrupted update completes it.

    Without a fixed ``grain``, both switch from monthly to daily partitions as the state grows.
    """

    def __init__(self, warehouse: Store, grain: str | None = None):
        self._grain = grain
        self.rollup = RollupTable(warehouse, grain or choose_partition_grain(0))
        self.per_member = warehouse.table(
            STATE_TABLE, self.rollup.layout, key="event_id"
        )

    @property
    def position(self) -> Position | None:
        """The position of the last completed update, if any."""
        saved = self.per_member.notes.get(
            "previous" if self._is_half_done else "position"
        )
        return saved and Position(*saved)

    def is_sound(self) -> bool:
        """Return whether updates can be applied, reconciling the tables after an external write."""
        table = self.rollup.table
        if not (self.position and table.exists):
            return False
        if self._is_half_done or table.notes.get("tie") == [
            *self.position,
            table.version,
        ]:
            return True
        measures = [Measure("groups"), *(Measure(name, name) for name in MEASURES)]
        expected = _rollup_from_deltas(self.per_member.read())
        is_consistent = reconcile(table.read(), expected, KEYS, measures).isEmpty()
        if is_consistent:
            table.annotate(self._tie())
        return is_consistent

    def require_sound(self) -> None:
        if not self.is_sound():
            raise RollupConflictError(
                f"Another job changed {self.rollup.table.path}, and it no longer matches its "
                "counts per member. Give its upkeep a resync or a full refresh, or start its "
                "stream again."
            )

    def restore(self) -> None:
        """Revert an external write that conflicts with the state, keeping the same generation."""
        if self.position and not self.is_sound():
            self.rollup.table.replace(
                _rollup_from_deltas(self.per_member.read()), self._tie()
            )
            self._outgrow_months()

    def seed(self, counts: DataFrame, position: Position) -> None:
        """Overwrite both tables from a full ``count_per_member`` snapshot at ``position``."""
        self.per_member.replace(counts, self._begin(position, previous=None))
        full_rollup = sum_over_members(self.per_member.read()).drop("source_rows")
        self.rollup.table.replace(full_rollup, self._tie())
        self._outgrow_months()

    def add(self, deltas: DataFrame, position: Position) -> None:
        """Apply ``count_per_member`` deltas and advance to the next position.

        Only the affected groups are recomputed, from the state pages that hold their events.
        """
        previous = self.position
        if not previous or previous.next() != position:
            raise RollupConflictError(
                f"{self.rollup.table.path} stands at {previous} and cannot go on to {position}. "
                "Another job has taken it over; start this one again."
            )
        self.require_sound()
        state = self.per_member
        draft = state.write(deltas)
        if not self._is_half_done:
            state.publish(draft, notes=self._begin(position, previous))
        with intermediate_scope(state.spark):
            added = state.preview(draft, dropping=state.partitions)
            affected_keys = materialize(added.select(*KEYS).distinct())
            counts = KeyProbe(affected_keys, "event_id", with_null=True).narrow(
                state.read(draft.folders)
            )
            self.rollup.replace_groups(
                affected_keys,
                _rollup_from_deltas(filter_by_rollup_keys(counts, affected_keys)),
                self._tie(),
            )
        state.gather_scattered()
        self._outgrow_months()

    def backfill(self, raw: DataFrame, first: date, last: date) -> None:
        """Recompute a date range in both tables from the raw RSVPs at the current position."""
        self.require_sound()
        state = self.per_member
        replace_dates(
            state, count_per_member(stage_date_range(raw, first, last)), first, last
        )
        counts = state.read(state.partitions_between(first, last))
        replace_dates(
            self.rollup.table, _rollup_from_deltas(counts), first, last, self._tie()
        )

    @property
    def _is_half_done(self) -> bool:
        """Whether an update is committed to the state but not yet to the rollup."""
        return self.per_member.notes.get("rollup_version") == self.rollup.table.version

    def _begin(self, position: Position, previous: Position | None) -> dict:
        version = self.rollup.table.version
        return {"position": position, "previous": previous, "rollup_version": version}

    def _tie(self) -> dict:
        """Return the sync marker for the rollup's next commit, valid only for that version."""
        return {
            "tie": [*self.per_member.notes["position"], self.rollup.table.version + 1]
        }

    def _outgrow_months(self) -> None:
        daily_layout = date_partition_expr("responded_date", "day")
        if (
            self._grain
            or self.rollup.table.layout == self.per_member.layout == daily_layout
        ):
            return
        if choose_partition_grain(self.per_member.size()) == "day":
            self.per_member.lay_out(daily_layout)
            self.rollup.table.lay_out(daily_layout)
            self.rollup.table.annotate(self._tie())


def _rollup_from_deltas(deltas: DataFrame) -> DataFrame:
    """Aggregate per-member deltas into rollup groups, dropping groups with no remaining rows."""
    groups = sum_over_members(merge_counts([deltas], [*KEYS, "membership_id"]))
    return groups.where(col("source_rows") > 0).drop("source_rows")
