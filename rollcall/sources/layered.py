"""Merge-on-read tables whose keyed updates scale with the update size, not the table size.

Changed keys are spread across a table, so merging in place would rewrite all of it. Instead, each
update is appended to a small *delta* that readers merge with the *base*. Once the delta exceeds a
fraction of the base, both are compacted into a new base. This bounds write amplification and
avoids a fixed layout that the table could outgrow. Both layers are sorted by key, so an update
also reads only the rows it replaces.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from rollcall.operators.changes import get_latest_changes, filter_unchanged_rows
from rollcall.operators.keys import merge_counts
from rollcall.operators.sketches import KeyFilter
from rollcall.operators.skew import salted_join
from rollcall.session import intermediate_scope
from rollcall.sources.keyed import KeyProbe, build_key_filter, split_by_key_filter
from rollcall.sources.table import MAX_FOLDERS_PER_PARTITION, Draft, Table

BASE, DELTA = "base", "delta"

_DELTA_SHARE = 0.25
_SMALL_DELTA_BYTES = 32 * 2**20
_METADATA_KEY = "layers"
_REVISION_COLUMN = "_revision"


class LayeredTable(ABC):
    """Base and delta layers stored in one ``table``, so that each step is a single commit."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = Table(spark, path, key=keys[0])
        self.path = self.table.path
        self.keys = list(keys)

    @staticmethod
    def stored_in(table: Table) -> LayeredTable | None:
        """Open ``table`` as a layered table, or return ``None`` if it was not written as one."""
        if _METADATA_KEY not in table.notes:
            return None
        subclasses = {
            subclass.__name__: subclass for subclass in LayeredTable.__subclasses__()
        }
        class_name, keys = table.notes[_METADATA_KEY]
        return subclasses[class_name](table.spark, table.path, keys)

    @property
    def exists(self) -> bool:
        return self.table.exists

    @property
    def notes(self) -> dict[str, Any]:
        return self.table.notes

    def read(self) -> DataFrame:
        return self._whole().drop(_REVISION_COLUMN)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return rows whose first key column matches a non-null key in ``batch_df``."""
        return self.rows_of(KeyProbe(batch_df, self.keys[0]))

    def rows_of(self, probe: KeyProbe) -> DataFrame:
        """Return rows whose first key column matches ``probe``, which is reusable across tables."""
        matched_df = probe.rows_in(self.table.read([BASE]))
        if DELTA in self.table.partitions:
            matched_df = self.combine(
                matched_df, probe.rows_in(self.table.read([DELTA]))
            ).select(*matched_df.columns)
        return matched_df.drop(_REVISION_COLUMN)

    def add(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        afresh: bool = False,
    ) -> None:
        """Apply an update. The first write, or an ``afresh`` overwrite, becomes the base as is."""
        staged_write = (
            self.table.write(df, afresh=True, into=BASE) if afresh else self.write(df)
        )
        self.publish(staged_write, notes=notes)

    def write(self, df: DataFrame) -> Draft:
        return self.table.write(df, into=DELTA if self.exists else BASE)

    def publish(
        self,
        staged_write: Draft,
        notes: Mapping[str, Any] | None = None,
        extra_partitions: Mapping[str, str] | None = None,
    ) -> None:
        """Commit an update and overwrite any ``extra_partitions``, which readers do not see."""
        extra_partitions = extra_partitions or {}
        staged_write = replace(
            staged_write, folders={**staged_write.folders, **extra_partitions}
        )
        layer_metadata = {_METADATA_KEY: [type(self).__name__, self.keys]}
        self.table.publish(
            staged_write, extra_partitions, {**(notes or {}), **layer_metadata}
        )
        self._compact()

    @abstractmethod
    def combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the base with all updates in the delta applied."""

    def overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the layers via ``combine``. Most of a large base is unchanged and not shuffled."""
        unchanged_df, candidates_df = split_by_key_filter(base_df, delta_df, self.keys)
        merged_df = self.combine(candidates_df, delta_df).select(*base_df.columns)
        return merged_df if unchanged_df is None else unchanged_df.union(merged_df)

    def _whole(self) -> DataFrame:
        base_df = self.table.read([BASE])
        if DELTA not in self.table.partitions:
            return base_df
        return self.overlay(base_df, self.table.read([DELTA]))

    def _compact(self) -> None:
        table = self.table
        delta_bytes = table.size([DELTA])
        if (
            delta_bytes > _SMALL_DELTA_BYTES
            and delta_bytes > _DELTA_SHARE * table.size([BASE])
        ):
            with intermediate_scope(table.spark):
                table.publish(table.write(self._whole(), into=BASE), [BASE, DELTA])
        elif table.folder_count(DELTA) > MAX_FOLDERS_PER_PARTITION:
            table.publish(
                table.write(table.read([DELTA]).hint("rebalance"), into=DELTA), [DELTA]
            )


class Counts(LayeredTable):
    """Additive counts with null-safe key matching. Keys whose counts are all zero are dropped."""

    def add(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        afresh: bool = False,
    ) -> None:
        super().add(self._without_zeros(df), notes, afresh)

    def combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self._without_zeros(merge_counts([base_df, delta_df], self.keys))

    def _without_zeros(self, df: DataFrame) -> DataFrame:
        nonzero_checks = [
            col(name) != 0 for name in df.columns if name not in self.keys
        ]
        return df.where(greatest(lit(False), *nonzero_checks))


class Revisions(LayeredTable):
    """Rows grouped by a single non-null key. An update replaces all rows for each of its keys."""

    def add(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        afresh: bool = False,
    ) -> None:
        revision = self.notes.get(_REVISION_COLUMN, 0) + 1
        versioned_df = df.withColumn(_REVISION_COLUMN, lit(revision).cast("bigint"))
        super().add(versioned_df, {**(notes or {}), _REVISION_COLUMN: revision}, afresh)

    def last_update(self) -> DataFrame:
        """Return the rows of the latest revision. Parquet statistics prune the other files."""
        return (
            self.table.read()
            .where(col(_REVISION_COLUMN) == self.notes[_REVISION_COLUMN])
            .drop(_REVISION_COLUMN)
        )

    def combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        (key,) = self.keys
        max_revisions_df = delta_df.groupBy(key).agg(
            F.max(_REVISION_COLUMN).alias(_REVISION_COLUMN)
        )
        latest_df = salted_join(
            delta_df, max_revisions_df, [key, _REVISION_COLUMN], "left_semi"
        )
        return filter_unchanged_rows(base_df, delta_df, key).unionByName(latest_df)


class LastChanges(LayeredTable):
    """CDC table that keeps the latest change per key, regardless of arrival order.

    Full-load rows have a null ``change_seq`` and may contain duplicate keys. Any change to a key
    supersedes its full-load rows.
    """

    def store_filter(self) -> None:
        """Save a Bloom filter of the delta's keys so persistent views avoid shuffling the base."""
        table = self.table
        if DELTA not in table.partitions or self.stored_filter():
            return
        with intermediate_scope(table.spark):
            if key_filter := build_key_filter(
                table.read([BASE]), table.read([DELTA]), self.keys
            ):
                metadata = {"version": table.version, "rows": key_filter.rows}
                self._changed_keys().replace(key_filter.table, metadata)

    def stored_filter(self) -> tuple[KeyFilter, list[str]] | None:
        """Return the saved Bloom filter and its folders, or ``None`` if it is missing or stale."""
        filter_table = self._changed_keys()
        if filter_table.notes.get("version") != self.table.version:
            return None
        return (
            KeyFilter(self.keys, filter_table.notes["rows"], filter_table.read()),
            filter_table.folders(),
        )

    def combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return filter_unchanged_rows(base_df, delta_df, *self.keys).unionByName(
            self.standing(base_df, delta_df)
        )

    def standing(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the latest change across both layers for each key in the delta."""
        (key,) = self.keys
        # The base is only semi-joined to the delta's keys, so a small delta avoids shuffling it.
        base_changes_df = base_df.where(col("change_seq").isNotNull())
        matched_df = base_changes_df.join(
            delta_df.select(key).distinct(), key, "left_semi"
        )
        return get_latest_changes(matched_df.unionByName(delta_df), key)

    def _changed_keys(self) -> Table:
        return Table(self.table.spark, f"{self.path}/_changed_keys")
