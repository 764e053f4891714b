"""Tables populated by change data capture (CDC). Any batch can safely be replayed."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.operators.changes import (
    DELETE,
    as_initial_inserts,
    to_current_rows,
    get_latest_changes,
    filter_changes_after,
    filter_unchanged_rows,
)
from rollcall.operators.reconciliation import find_mismatched_keys
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import intermediate_scope, materialize_and_clean_up
from rollcall.sources.keyed import KeyProbe, split_by_key_filter
from rollcall.sources.layered import BASE, DELTA, LastChanges
from rollcall.sources.store import Store
from rollcall.sources.table import Draft, date_partition_expr

_DISPLACED, _PLACED = "displaced", "placed"
# Corrections are numbered from here so they sort after all CDC changes with the same timestamp.
_FIRST_CORRECTION_SEQ = 2**63 - 2**32


class Position(NamedTuple):
    """An offset in a feed. Every full load starts a new ``generation`` at step 0."""

    generation: str
    step: int

    @classmethod
    def first(cls, feed: str) -> Position:
        return cls(f"{feed}-{uuid.uuid4().hex}", 0)

    def is_of(self, feed: str) -> bool:
        return self.generation.startswith(f"{feed}-")

    def next(self) -> Position:
        return Position(self.generation, self.step + 1)


class ChangeLog:
    """A deduplicated change log, partitioned by change date.

    A redelivered change is an exact duplicate, so only its date partition is searched. This keeps
    deduplication cheap without a watermark, which would drop late-arriving changes.
    """

    def __init__(
        self, store: Store, name: str, dedup_keys: Collection[str] = ("change_seq",)
    ):
        self.table = store.table(name, date_partition_expr("changed_at", "day"))
        self._identity = list(dedup_keys)

    def unseen(self, changes: DataFrame) -> DataFrame:
        deduplicated = changes.distinct()
        if not self.table.exists:
            return deduplicated
        existing_keys = self.table.read(self.table.partitions_of(changes)).select(
            *self._identity
        )
        return deduplicated.join(existing_keys, self._identity, "left_anti").select(
            *changes.columns
        )

    def append(self, changes: DataFrame) -> None:
        self.table.append(self.unseen(changes))


class Replica:
    """A copy of a source table, kept up to date by merging CDC changes into it.

    Each changed row records the change that produced it, and a deleted key leaves a tombstone, so
    a late-arriving older change has no effect. A merge writes only its own changes.

    A *snapshot* is the source table ``as_of`` a time on the same clock as ``changed_at``. After a
    load or resync from a snapshot, changes up to that time are ignored whenever they arrive.
    """

    def __init__(self, store: Store, name: str, key: str):
        self.spark, self.name = store.spark, name
        self.entries = store.layered(LastChanges, name, key)
        self.key = key

    @property
    def position(self) -> Position:
        """The current full-load generation and the number of merges since that load."""
        return Position(*self.entries.notes.get("position", ("load", 0)))

    @property
    def as_of(self) -> datetime | None:
        """The timestamp of the latest snapshot, if one was provided."""
        iso_timestamp = self.entries.notes.get("as_of")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def load(
        self,
        snapshot: DataFrame,
        changes: DataFrame | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Rebuild the replica from a full ``snapshot`` and any subsequent ``changes``."""
        metadata = {
            "position": Position.first("load"),
            "as_of": as_of and _format_sortable_timestamp(as_of),
        }
        entries = as_initial_inserts(snapshot)
        with intermediate_scope(self.spark):
            if changes is not None:
                entries = self._with_changes(
                    entries, filter_changes_after(changes, as_of)
                )
            self.entries.add(entries, metadata, afresh=True)

    def load_once(self, snapshot: DataFrame) -> None:
        """Run the initial full load, unless an earlier run already did."""
        if not self.entries.exists:
            self.load(snapshot)

    def merge(
        self, changes: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        new_changes = filter_changes_after(changes, self.as_of)
        latest = get_latest_changes(
            _align_schema(self.entries.table.read([]), new_changes), self.key
        )
        self.entries.add(latest, {**(metadata or {}), "position": self.position.next()})

    def merge_tracked(
        self, changes: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Merge changes, storing pre- and post-images in the same commit for ``moves_since``."""
        table = self.entries.table
        new_changes = filter_changes_after(changes, self.as_of)
        with intermediate_scope(self.spark):
            preimage_write = table.write(
                self.entries.rows_for(new_changes), into=_DISPLACED
            )
        before = table.preview(preimage_write, dropping=table.partitions)
        postimage_write = self.entries.write(self.entries_after(before, new_changes))
        image_folders = {
            **preimage_write.folders,
            _PLACED: postimage_write.folders[DELTA],
        }
        self._publish_tracked(postimage_write, image_folders, metadata or {})

    def drift(self, snapshot: DataFrame, as_of: datetime) -> DataFrame:
        """Return each key, including null, for which the replica differs from a snapshot.

        ``drift`` is ``missing``, ``surplus`` or ``different``, based on ``stored_rows`` and
        ``source_rows``. Keys changed after ``as_of`` are newer than the snapshot and are excluded.
        """
        if _format_sortable_timestamp(as_of) < (self.entries.notes.get("as_of") or ""):
            raise ValueError(
                f"{self.entries.path} already holds a later extract, of {self.as_of}"
            )
        current_rows = self.read()
        newer_changes = filter_changes_after(self.entries.table.read([DELTA]), as_of)
        (newer_key_count,) = newer_changes.agg(approx_count_distinct(self.key)).first()
        mismatches = find_mismatched_keys(
            current_rows,
            _align_schema(current_rows, snapshot),
            self.key,
            newer_key_count,
        )
        drift_type = (
            when(col("left_rows") == 0, "missing")
            .when(col("right_rows") == 0, "surplus")
            .otherwise("different")
        )
        return filter_unchanged_rows(
            mismatches, self._ahead_of(as_of), self.key, HotKeys()
        ).select(
            self.key,
            drift_type.alias("drift"),
            col("left_rows").alias("stored_rows"),
            col("right_rows").alias("source_rows"),
        )

    def resync(self, snapshot: DataFrame, as_of: datetime) -> DataFrame:
        """Reconcile the replica with a snapshot in one tracked merge, and return the ``drift``.

        Only corrections are written, unless a drifted key is null or duplicated in the source.
        Change records cannot represent those cases, so the snapshot then becomes the new base.
        """
        table, key = self.entries.table, col(self.key)
        snapshot_entries = _align_schema(table.read([]), as_initial_inserts(snapshot))
        drift = materialize_and_clean_up(
            self.spark, lambda: self.drift(snapshot, as_of)
        )
        invalid_key_aggs = count_if(key.isNull()), count_if(col("source_rows") > 1)
        null_key_count, duplicate_key_count = drift.agg(*invalid_key_aggs).first()
        with intermediate_scope(self.spark):
            probe = KeyProbe(drift, self.key, scattered=True)
            before, after = self.entries.rows_of(probe), probe.rows_in(
                snapshot_entries, ordered=False
            )
            if null_key_count:
                before = before.union(table.read([BASE]).where(key.isNull()))
                after = after.union(snapshot_entries.where(key.isNull()))
            preimage_write = table.write(before, into=_DISPLACED)
            postimage_write = table.write(after, into=_PLACED)
        if null_key_count or duplicate_key_count:
            with intermediate_scope(self.spark):
                new_base = self._with_changes(snapshot_entries, self._ahead_of(as_of))
                staged_write = table.write(new_base, afresh=True, into=BASE)
        else:
            source_rows = table.preview(postimage_write, dropping=table.partitions)
            staged_write = self.entries.write(
                self._corrections(drift, source_rows, as_of)
            )
        metadata = {**table.notes, "as_of": _format_sortable_timestamp(as_of)}
        self._publish_tracked(
            staged_write,
            {**preimage_write.folders, **postimage_write.folders},
            metadata,
        )
        return drift

    def moves_since(self, position: Position | None) -> DataFrame | None:
        """Return the rows removed (``sign`` -1) and added (``sign`` 1) since ``position``.

        Deltas are available only if at most one merge has happened since, and it was tracked.
        Otherwise the result is ``None``, and anything derived from the table must be recomputed.
        """
        table, current = self.entries.table, self.position
        if position == current:
            return to_signed_deltas(table.read([]), table.read([]))
        if (
            position
            and position.next() == current
            and table.notes.get("tracked_step") == current.step
        ):
            return to_signed_deltas(table.read([_DISPLACED]), table.read([_PLACED]))
        return None

    def entries_after(self, before: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the latest entry per key after applying ``changes`` to the ``before`` entries."""
        return get_latest_changes(
            before.union(_align_schema(before, changes)), self.key
        )

    def read(self, change_seq_as: str | None = None) -> DataFrame:
        """Return the current rows, optionally with ``change_seq`` (null for full-load rows)."""
        df = self.entries.read()
        if change_seq_as:
            df = df.withColumn(change_seq_as, col("change_seq"))
        return to_current_rows(df)

    def signed_rows(self, *columns: str) -> DataFrame:
        """Return ``columns`` with a ``sign``, such that signed row counts match those of ``read``.

        All base rows are counted and changed ones are retracted, to avoid scanning other columns.
        """
        table = self.entries.table
        projection = [*columns, "op"]
        base = table.read([BASE])
        retracted = table.read([])
        added = base.select(*projection)
        if DELTA in table.partitions:
            delta = table.read([DELTA])
            _, candidates = split_by_key_filter(
                base.select(*dict.fromkeys([self.key, *projection])), delta, [self.key]
            )
            retracted = salted_join(
                candidates, delta.select(self.key).distinct(), self.key, "left_semi"
            )
            added = added.union(self.entries.standing(base, delta).select(*projection))
        return to_signed_deltas(retracted.select(*projection), added)

    def _with_changes(self, entries: DataFrame, changes: DataFrame) -> DataFrame:
        return self.entries.overlay(entries, _align_schema(entries, changes))

    def _ahead_of(self, as_of: datetime) -> DataFrame:
        return filter_changes_after(self.entries.table.read([BASE, DELTA]), as_of)

    def _corrections(
        self, drift: DataFrame, source_rows: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Build one change per drifted key: upsert its source row, or delete it if it has none."""
        cdc_columns = {
            "op": coalesce("op", lit(DELETE)),
            "changed_at": timestamp_ntz_literal(as_of),
            "change_seq": lit(_FIRST_CORRECTION_SEQ + self.position.step),
        }
        joined = drift.select(self.key).join(source_rows, self.key, "left")
        return _align_schema(source_rows, joined.withColumns(cdc_columns))

    def _publish_tracked(
        self,
        staged_write: Draft,
        image_folders: Mapping[str, str],
        metadata: Mapping[str, Any],
    ) -> None:
        position = self.position.next()
        tracking_metadata = {"position": position, "tracked_step": position.step}
        self.entries.publish(
            staged_write, {**metadata, **tracking_metadata}, image_folders
        )


def to_signed_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Convert entries to rows with a ``sign``: -1 for ``before`` and 1 for ``after``."""
    deltas = after.withColumn("sign", lit(1)).unionByName(
        before.withColumn("sign", lit(-1))
    )
    return to_current_rows(deltas)


def _format_sortable_timestamp(as_of: datetime) -> str:
    """Format a naive timestamp as an ISO string that sorts chronologically."""
    if as_of.tzinfo:
        raise ValueError(
            f"Change times have no zone, so the extract's cannot have one: {as_of}"
        )
    return as_of.isoformat(timespec="microseconds")


def _align_schema(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select and cast ``df`` to the schema of ``target_df``, in case a source type has changed."""
    return df.select(
        *(col(field.name).cast(field.dataType) for field in target_df.schema)
    )
