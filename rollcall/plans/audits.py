"""Cross-table consistency checks and ingestion metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from rollcall.functions.times import cast_to_date, timestamp_ntz_literal
from rollcall.operators.changes import CAPTURE_COLUMNS, CHANGE_ORDER, DELETE, INSERT
from rollcall.operators.keys import merge_counts, union_all
from rollcall.operators.sketches import find_heavy_hitters, find_definite_orphans
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.operators.timelines import Timelines
from rollcall.plans.refresh import FIRST_RUN, rsvp_rollup_incremental
from rollcall.plans.rollup import KEYS, ROW_COUNTS
from rollcall.plans.staging import (
    EVENTS,
    MEMBERSHIPS,
    RSVPS,
    STATUSES,
    Staged,
    has_status,
    deduplicate_by_id,
)
from rollcall.session import materialize
from rollcall.sources.store import Store

CHANGE_LOG_KEYS = {
    "rsvp_changes": RSVPS.key,
    "event_changes": EVENTS.key,
    "membership_changes": MEMBERSHIPS.key,
}
SKEW_PRONE_COLUMNS = (
    "event_rsvps.event_id",
    "memberships.group_id",
    "team_events.team_id",
)


def reconcile(rollup: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Return count mismatches between the rollup and staged RSVPs by event, date and status."""
    status = "rsvp_status_code"
    count_cols = [
        col(ROW_COUNTS[name]).alias(str(code)) for name, code in STATUSES.items()
    ]
    stored = rollup.unpivot(list(KEYS), count_cols, status, "stored_count")
    source = rsvps.where(has_status()).select(
        *KEYS, status, lit(1).alias("source_count")
    )
    merged = merge_counts(
        [stored.withColumn(status, col(status).cast("int")), source], [*KEYS, status]
    )
    difference = col("source_count") - col("stored_count")
    return merged.withColumn("difference", difference).where(col("difference") != 0)


def compare_events(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return staged source events that are missing or different in ``copy``.

    Mismatched columns are reported by their raw names.
    """
    value_cols = EVENTS.columns[1:]
    copy_df = deduplicate_by_id(EVENTS, copy).select(
        EVENTS.key, struct(*(name for _, name, _ in value_cols)).alias("copy")
    )
    differs = {
        raw: ~col(name).eqNullSafe(col("copy")[name]) for raw, name, _ in value_cols
    }
    diff_cols = concat_ws(
        ",", *(when(condition, raw) for raw, condition in differs.items())
    )
    is_missing = col("copy").isNull()
    return (
        deduplicate_by_id(EVENTS, source)
        .join(copy_df, EVENTS.key, "left")
        .where(is_missing | (diff_cols != ""))
        .select(
            EVENTS.key,
            when(is_missing, "missing").otherwise("different").alias("finding"),
            when(is_missing, "").otherwise(diff_cols).alias("differing_columns"),
        )
    )


def count_inconsistent_rsvps(
    rsvps: DataFrame, events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count RSVPs that are inconsistent with their event or membership, per hosting team.

    RSVPs with an unknown event or member are excluded.
    """
    hot_events, hot_members = HotKeys.of_each(rsvps, "event_id", "membership_id")
    members = deduplicate_by_id(MEMBERSHIPS, memberships).withColumnRenamed(
        "team_id", "member_team_id"
    )
    joined = salted_join(
        rsvps, deduplicate_by_id(EVENTS, events), "event_id", "inner", hot_events
    )
    joined = salted_join(joined, members, "membership_id", "inner", hot_members)
    responded_time = col("responded_time")
    return joined.groupBy("team_id").agg(
        count("*").alias("rsvp_count"),
        count_if(col("member_team_id") != col("team_id")).alias("other_team"),
        count_if(responded_time < col("joined_time")).alias("before_joining"),
        count_if(responded_time < col("created_time")).alias("before_creation"),
        count_if(responded_time > col("event_end_time")).alias("after_end"),
    )


def audit_deliveries(change_logs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Report duplicates, late changes and invalid operation sequences per change log and batch.

    ``change_logs`` maps each log name to its DataFrame and key column. A change is late if an
    earlier batch contained a later change. An insert is the only valid operation after a delete,
    and is invalid after any other operation.
    """
    batch_keys = ["log_name", "batch_no"]
    all_changes = union_all(
        changes.select(lit(name), "batch_no", key, *CAPTURE_COLUMNS)
        for name, (changes, key) in change_logs.items()
    ).toDF(*batch_keys, "id", *CAPTURE_COLUMNS)
    hot_ids, hot_batches = HotKeys.of_each(all_changes, ["log_name", "id"], batch_keys)
    window = Window.partitionBy("log_name").orderBy("batch_no")
    watermarks = materialize(
        all_changes.groupBy(*batch_keys)
        .agg(F.max("changed_at").alias("latest"))
        .select(
            *batch_keys,
            F.max("latest")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("seen"),
        )
    )

    deduplicated = all_changes.groupBy(*all_changes.columns).count()
    has_id = col("id").isNotNull()
    sequenced = (
        Timelines.of(
            deduplicated.where(has_id), ["log_name", "id"], CHANGE_ORDER, hot_ids
        )
        .previous("previous_op", col("op"))
        .rows()
        .unionByName(deduplicated.where(~has_id), allowMissingColumns=True)
    )
    is_bad_sequence = (col("op") == INSERT) != (col("previous_op") == DELETE)
    return (
        salted_join(sequenced, watermarks, batch_keys, hot=hot_batches)
        .groupBy(*batch_keys)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("change_count"),
            count_if(~has_id).alias("null_ids"),
            count_if(col("changed_at") < col("seen")).alias("late_changes"),
            count_if(is_bad_sequence).alias("bad_sequence"),
        )
    )


def classify_orphans(
    children: DataFrame, parents: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Count orphaned child keys and their rows by most likely cause.

    If the key's first operation in the parent change log is an insert, the parent arrived late.
    If it is an update or delete, the parent existed in the source but the full load missed it.
    """
    normalized_key = lower(trim(key)).alias("spelling")
    orphans = children.dropna(subset=key).groupBy(key).count()
    orphans = orphans.join(parents.select(key).distinct(), key, "left_anti")
    first_ops = changes.groupBy(key).agg(
        min_by("op", struct(*CHANGE_ORDER)).alias("first_op")
    )
    parent_keys = parents.select(
        normalized_key, lit(True).alias("is_respelt")
    ).distinct()
    cause = (
        when(col("first_op") == INSERT, "parent_inserted_later")
        .when(col("first_op").isNotNull(), "parent_missing_from_load")
        .when(col("is_respelt"), "other_case_or_spacing")
        .otherwise("unexplained")
    )
    return (
        orphans.join(first_ops, key, "left")
        .select("*", normalized_key)
        .join(parent_keys, "spelling", "left")
        .groupBy(lit(key).alias("column_name"), cause.alias("cause"))
        .agg(count("*").alias("key_count"), F.sum("count").alias("row_count"))
    )


def profile_delays(rsvps: DataFrame) -> DataFrame:
    """Count staged RSVPs and distinct rollup keys by load delay in days.

    ``cumulative_share`` is the fraction of RSVPs that a lookback of that many days would cover.
    """
    delay = datediff(cast_to_date("loaded_at"), "responded_date").alias("delay_days")
    counts_by_delay = (
        rsvps.where(col("responded_date").isNotNull())
        .groupBy(delay, *KEYS)
        .count()
        .groupBy("delay_days")
        .agg(F.sum("count").alias("rsvp_count"), count("*").alias("rollup_keys"))
    )
    # Unpartitioned windows are safe here because there is only one row per delay value.
    running_total = F.sum("rsvp_count").over(Window.orderBy("delay_days"))
    total = F.sum("rsvp_count").over(Window.partitionBy())
    return counts_by_delay.withColumn("cumulative_share", running_total / total)


def check_rollup_reconciliation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Run the incremental rollup and return mismatches with the source caused by late rows."""
    rollup = rsvp_rollup_incremental(spark, data_dir, target, first_run)
    return reconcile(rollup, Staged(spark, data_dir).rsvps)


def check_copy_against_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the warehouse's events against the source's latest extract, column by column."""
    staged = Staged(spark, data_dir)
    extracts = staged.store.read("event_extracts")
    latest_ts = extracts.agg(F.max("extracted_at")).first()[0] or datetime.min
    source = extracts.where(col("extracted_at") == timestamp_ntz_literal(latest_ts))
    return compare_events(EVENTS.stage(source), staged.events)


def check_rsvp_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSVPs from other teams or with inconsistent timestamps, per hosting team."""
    staged = Staged(spark, data_dir)
    return count_inconsistent_rsvps(staged.rsvps, staged.events, staged.memberships)


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each batch of the RSVP, event and membership change logs."""
    store = Store(spark, data_dir)
    change_logs = {
        name: (store.read(name), key) for name, key in CHANGE_LOG_KEYS.items()
    }
    return audit_deliveries(change_logs)


def rsvp_orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify RSVPs with an unknown event or member by cause, such as missing or late data."""
    read = Store(spark, data_dir).read
    return union_all(
        classify_orphans(
            read(RSVPS.source), read(parent.source), read(log_name), parent.key
        )
        for parent, log_name in (
            (EVENTS, "event_changes"),
            (MEMBERSHIPS, "membership_changes"),
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile RSVP load delays to help size the rollup's lookback window."""
    raw = Store(spark, data_dir).read(RSVPS.source)
    return profile_delays(RSVPS.stage(raw, keep=["loaded_at"]))


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find events and teams with at least ``share`` of a table's rows without counting all keys."""
    store, results = Store(spark, data_dir), []
    for source_column in SKEW_PRONE_COLUMNS:
        table, column = source_column.split(".")
        heavy_hitters = find_heavy_hitters(store.read(table), column, share)
        results.append(
            heavy_hitters.select(lit(source_column).alias("source_column"), "*")
        )
    return union_all(results)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned RSVP membership IDs, with possible false negatives but no false positives."""
    staged = Staged(spark, data_dir)
    orphans = find_definite_orphans(staged.rsvps, staged.memberships, "membership_id")
    return orphans.withColumnRenamed("row_count", "rsvp_count")
