"""Apply change data capture (CDC) logs to a table and build SCD Type 2 history.

A change log has the columns ``op``, ``changed_at`` and ``change_seq`` in addition to those of its
table. Changes are applied in order of timestamp, then sequence number. ``op`` is ``D`` for a
delete; any other change carries the full new row. Changes may be duplicated, and those with a null
key are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.operators.keys import join_old_and_new
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines

INSERT, UPDATE, DELETE = "I", "U", "D"
CHANGE_ORDER = ("changed_at", "change_seq")
CAPTURE_COLUMNS = ("op", *CHANGE_ORDER)


def is_delete() -> Column:
    return col("op") == DELETE


def as_initial_inserts(df: DataFrame) -> DataFrame:
    """Convert the rows of a full load to inserts that sort before every captured change."""
    return df.withColumns(
        {
            "op": lit(INSERT),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_seq": lit(None).cast("bigint"),
        }
    )


def to_current_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the current table state, given the latest change for each key."""
    return latest_changes.where(~is_delete()).drop(*CAPTURE_COLUMNS)


def filter_changes_after(
    changes: DataFrame, snapshot_time: datetime | None
) -> DataFrame:
    """Return the changes made after ``snapshot_time``, or all changes if it is ``None``."""
    return (
        changes.where(col("changed_at") > timestamp_ntz_literal(snapshot_time))
        if snapshot_time
        else changes
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    value_cols = [name for name in changes.columns if name not in (key, *CHANGE_ORDER)]
    return (
        changes.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(*CHANGE_ORDER, *value_cols)).alias("last"))
        .select(key, "last.*")
        .select(*changes.columns)
    )


def filter_unchanged_rows(
    df: DataFrame, changes: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key is null or absent from ``changes``."""
    return salted_join(
        df, changes.select(key).distinct(), key, "left_anti", hot_keys
    ).select(*df.columns)


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes into the table: a key's latest change deletes it or upserts its only row."""
    latest_changes = get_latest_changes(
        changes.select(*df.columns, *CAPTURE_COLUMNS), key
    )
    upserts = latest_changes.where(~is_delete()).select(*df.columns)
    return filter_unchanged_rows(df, changes, key).unionByName(upserts)


def build_scd2_history(
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a key's ``tracked_cols`` are constant.

    A version is valid from its change (inclusive) to the next change that modifies or deletes it
    (exclusive). No-op changes open no version, so duplicate deliveries need no special handling.
    """
    state = col("state")
    states = changes.where(col(key).isNotNull()).select(
        key, *CHANGE_ORDER, when(~is_delete(), struct(*tracked_cols)).alias("state")
    )
    transitions = (
        Timelines.of(states, key, CHANGE_ORDER, hot_keys)
        .previous("before", struct(state))
        .where(~state.eqNullSafe(col("before.state")))
        .total_before("earlier_versions", state.isNotNull().cast("int"))
        .following("valid_to", col("changed_at"))
        .rows()
    )
    return transitions.where(state.isNotNull()).select(
        key,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def apply_scd2_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_time: Column,
) -> DataFrame:
    """Merge a snapshot with one row per key into the current SCD Type 2 versions.

    Returns the versions that are open afterwards and those just closed. A key missing from the
    snapshot stays open, since a snapshot may cover only part of the table.
    """

    def get_tracked_values(side: str) -> list[Column]:
        return [col(side)[name].alias(name) for name in tracked_cols]

    def build_version(
        side: str, version_no: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        return struct(
            version_no.alias("version_no"),
            *get_tracked_values(side),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )

    old, new = col("old"), col("new")
    has_changed = struct(*get_tracked_values("old")) != struct(
        *get_tracked_values("new")
    )
    opens_version = new.isNotNull() & (old.isNull() | has_changed)
    old_version = build_version(
        "old", old["version_no"], old["valid_from"], when(opens_version, snapshot_time)
    )
    next_version_no = coalesce(old["version_no"], lit(0)) + 1
    new_version = build_version(
        "new", next_version_no, snapshot_time, lit(None).cast("timestamp_ntz")
    )
    versions = array(
        when(old.isNotNull(), old_version), when(opens_version, new_version)
    )
    return (
        join_old_and_new(current, snapshot.select(key, *tracked_cols), [key])
        .select(key, explode(versions).alias("version"))
        .where(col("version").isNotNull())
        .select(key, "version.*")
    )
