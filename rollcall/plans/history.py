"""Change history jobs: CDC merges, SCD Type 2, raw lake ingestion and point-in-time recovery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from rollcall.functions.names import quoted
from rollcall.functions.times import (
    cast_to_date,
    day,
    timestamp_ntz_literal,
    seconds_between,
)
from rollcall.operators.changes import (
    CAPTURE_COLUMNS,
    CHANGE_ORDER,
    DELETE,
    apply_scd2_snapshot,
    apply_changes,
    as_initial_inserts,
    is_delete,
    build_scd2_history,
)
from rollcall.operators.intervals import daily_running_totals
from rollcall.operators.keys import min_value_by_key, union_all
from rollcall.operators.skew import HotKeys
from rollcall.operators.timelines import as_of_join
from rollcall.plans.refresh import split_into_deliveries
from rollcall.plans.staging import EVENTS, MEMBERSHIPS, RSVPS, Staged, deduplicate_by_id
from rollcall.sources.captured import Replica
from rollcall.sources.lake import BATCH_COLUMN, RawLake
from rollcall.sources.store import Store
from rollcall.sources.table import Table

EVENT_TRACKED_COLUMNS = (
    "team_id",
    "event_start_time",
    "event_end_time",
    "latitude",
    "longitude",
)
MEMBERSHIP_TRACKED_COLUMNS = ("team_id", "role_title")

_LAKE_TABLE = "landed_rsvp_changes"
_REFERENCE_MONDAY = date(2024, 1, 1)

# Each snapshot rewrites open versions. Closed versions are immutable, so partition them separately.
_OPEN_PARTITION = "open"
_SNAPSHOT_PARTITION_EXPR = (
    f"if(is_current, '{_OPEN_PARTITION}', cast(cast(valid_to as date) as string))"
)


def initial_event_states(events: DataFrame) -> DataFrame:
    """Convert the staged full load to one insert per event, with no change timestamp."""
    return as_initial_inserts(
        deduplicate_by_id(EVENTS, events, through=EVENT_TRACKED_COLUMNS[-1])
    )


def changed_event_states(raw_changes: DataFrame) -> DataFrame:
    """Stage event CDC records with the same schema as ``initial_event_states``."""
    staged = EVENTS.stage(raw_changes, keep=CAPTURE_COLUMNS)
    return staged.select(EVENTS.key, *EVENT_TRACKED_COLUMNS, *CAPTURE_COLUMNS)


def event_versions(events: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Build the SCD2 event history. Versions from the full load have a null ``valid_from``."""
    states = initial_event_states(events).unionByName(changed_event_states(raw_changes))
    return build_scd2_history(
        states, EVENTS.key, EVENT_TRACKED_COLUMNS, HotKeys.of(raw_changes, EVENTS.key)
    )


def count_updates(history: DataFrame) -> DataFrame:
    """Count daily updates and their distinct teams and events, excluding initial versions."""
    return (
        history.where(col("version_no") > 1)
        .groupBy(cast_to_date("valid_from").alias("change_date"))
        .agg(
            count_distinct("team_id").alias("updating_teams"),
            count_distinct("event_id").alias("updated_events"),
            count("*").alias("update_count"),
        )
    )


def compare_with_snapshots(history: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Compare a CDC history with simulated midnight snapshots at each interval, in days.

    A version is due in the first snapshot after its ``valid_from``. It is missed if it has closed
    by then; otherwise its lag is the time until that snapshot. Intervals are anchored to a Monday.
    """
    start_date = cast_to_date("valid_from")
    interval = col("interval_days")
    days_to_snapshot = interval - pmod(
        datediff(start_date, day(_REFERENCE_MONDAY)), interval
    )
    is_missed = (col("valid_to") < col("due")).eqNullSafe(True)
    lag = seconds_between("valid_from", "due")
    return (
        history.where(col("valid_from").isNotNull())
        .withColumn("interval_days", explode(lit(list(intervals))))
        .withColumn("due", date_add(start_date, days_to_snapshot).cast("timestamp_ntz"))
        .groupBy(interval, cast_to_date("due").alias("snapshot_date"))
        .agg(
            count("*").alias("version_count"),
            count_if(is_missed).alias("missed_versions"),
            avg(when(~is_missed, lag)).alias("mean_lag_seconds"),
        )
    )


def take_snapshots(history: Table, extracts: DataFrame) -> None:
    """Apply raw event extracts newer than the last applied extract, in chronological order."""
    if not history.exists:
        empty_changes = as_initial_inserts(EVENTS.stage(extracts).limit(0))
        history.replace(
            build_scd2_history(
                empty_changes, EVENTS.key, EVENT_TRACKED_COLUMNS, HotKeys()
            )
        )
    watermark = history.notes.get("extracted_at")
    if watermark:
        extracts = extracts.where(
            col("extracted_at")
            > timestamp_ntz_literal(datetime.fromisoformat(watermark))
        )
    for (ts,) in sorted(extracts.select("extracted_at").distinct().collect()):
        extract = EVENTS.stage(
            extracts.where(col("extracted_at") == timestamp_ntz_literal(ts))
        )
        snapshot = deduplicate_by_id(EVENTS, extract, through=EVENT_TRACKED_COLUMNS[-1])
        updated = apply_scd2_snapshot(
            history.read([_OPEN_PARTITION]),
            snapshot,
            EVENTS.key,
            EVENT_TRACKED_COLUMNS,
            timestamp_ntz_literal(ts),
        )
        history.replace_partitions(
            updated, [_OPEN_PARTITION], {"extracted_at": ts.isoformat()}
        )


def attach_event_state(
    rsvp_changes: DataFrame, events: DataFrame, event_changes: DataFrame
) -> DataFrame:
    """Join each distinct RSVP insert or update to its event's state as of the change."""
    event_cols = EVENT_TRACKED_COLUMNS[:2]
    states = as_initial_inserts(
        deduplicate_by_id(EVENTS, events, through=event_cols[-1])
    ).unionByName(
        changed_event_states(event_changes).select(
            EVENTS.key, *event_cols, *CAPTURE_COLUMNS
        )
    )
    upserts = rsvp_changes.where(~is_delete()).select(
        "change_seq", "event_id", "changed_at"
    )
    hot_keys = HotKeys.of(
        upserts.select("event_id").union(event_changes.select("event_id")), "event_id"
    )
    joined = as_of_join(
        upserts.distinct(), states, "event_id", *CHANGE_ORDER, "state", hot_keys
    )

    state = col("state")
    is_live = state["op"] != DELETE
    return joined.select(
        *upserts.columns,
        when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("unknown")
        .alias("event_state"),
        *(when(is_live, state[name]).alias(name) for name in event_cols),
    )


def count_daily_members(memberships: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Count each team's members at the end of every day in the change log's date range."""
    first_day, last_day = raw_changes.agg(
        F.min(cast_to_date("changed_at")), F.max(cast_to_date("changed_at"))
    ).first()
    # Only a member's last change of the day matters, which limits each member to one row per day.
    new_team = when(~is_delete(), col("group_id"))
    daily_changes = (
        raw_changes.where(col("membership_id").isNotNull())
        .groupBy("membership_id", cast_to_date("changed_at").alias("day"))
        .agg(max_by(new_team, struct(*CHANGE_ORDER)).alias("team_id"))
    )
    initial_teams = min_value_by_key(memberships, "membership_id", "team_id")
    previous_team = F.lag("team_id").over(
        Window.partitionBy("membership_id").orderBy("day")
    )
    delta_structs = array(
        struct(col("left_team").alias("team_id"), lit(-1).alias("member_count")),
        struct(col("team_id"), lit(1).alias("member_count")),
    )
    deltas = (
        daily_changes.unionByName(initial_teams, allowMissingColumns=True)
        .withColumn("left_team", previous_team)
        .select(coalesce("day", day(first_day)).alias("day"), inline(delta_structs))
        .where(col("team_id").isNotNull() & col("day").isNotNull())
    )
    headcounts = daily_running_totals(deltas, ["team_id"], day(last_day))
    return headcounts.where(col("member_count") > 0).withColumnRenamed(
        "day", "headcount_date"
    )


def describe_lake(lake: RawLake) -> DataFrame:
    """Profile column types and counts per batch, both as landed and in the combined table.

    ``access`` is ``batch`` or ``combined``. Comparing the two shows when the source schema
    changed and how the change affects readers of the whole lake.
    """

    def unpivot(df: DataFrame, access: str) -> DataFrame:
        structs = (
            struct(
                lit(name), lit(dtype), col(quoted(name)).cast("string").alias("value")
            )
            for name, dtype in df.dtypes
        )
        return df.select(
            lit(access), col(BATCH_COLUMN).cast("int"), inline(array(*structs))
        )

    keys = ["access", BATCH_COLUMN, "column_name", "column_type"]
    row_count = col("count")
    unpivoted = [unpivot(df, "batch") for df in lake.as_landed()]
    unpivoted.append(unpivot(lake.read(), "combined"))
    value_counts = (
        union_all(unpivoted).toDF(*keys, "value").groupBy(*keys, "value").count()
    )
    return value_counts.groupBy(*keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(isnull("value"), row_count).otherwise(0)).alias("null_count"),
        count("value").alias("distinct_count"),
    )


def cdc_merge_memberships(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_after: Sequence[int] = (14,),
) -> DataFrame:
    """Merge membership CDC records into the warehouse table, one delivery at a time."""
    source = Store(spark, data_dir)
    memberships = Replica(Store(spark, target), "current_memberships", MEMBERSHIPS.key)
    memberships.load_once(
        source.read(MEMBERSHIPS.source).select(*MEMBERSHIPS.raw_names)
    )
    for delivery in split_into_deliveries(source.read("membership_changes"), cut_after):
        memberships.merge(delivery)
    return memberships.read()


def event_history_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the SCD2 event history, using change timestamps as effective times."""
    staged = Staged(spark, data_dir)
    history = event_versions(staged.events, staged.store.read("event_changes"))
    return Store(spark, target).save("event_history", history)


def membership_history_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the SCD2 history of each member's team and role, using only the change log."""
    raw_changes = Store(spark, data_dir).read("membership_changes")
    changes = MEMBERSHIPS.stage(raw_changes, keep=CAPTURE_COLUMNS)
    history = build_scd2_history(changes, MEMBERSHIPS.key, MEMBERSHIP_TRACKED_COLUMNS)
    return Store(spark, target).save("membership_history", history)


def event_snapshot_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain SCD2 event history from periodic extracts, dating changes when first observed."""
    history = Store(spark, target).table("event_snapshots", _SNAPSHOT_PARTITION_EXPR)
    take_snapshots(history, Store(spark, data_dir).read("event_extracts"))
    return history.read()


def teams_updating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct teams that updated an existing event on each day."""
    staged = Staged(spark, data_dir)
    return count_updates(
        event_versions(staged.events, staged.store.read("event_changes"))
    )


def snapshot_blind_spots(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = (1, 7)
) -> DataFrame:
    """Summarise the event versions that daily or weekly snapshots would miss or capture late."""
    staged = Staged(spark, data_dir)
    history = event_versions(staged.events, staged.store.read("event_changes"))
    return compare_with_snapshots(history, intervals)


def land_raw_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest RSVP change batches into the raw lake and summarise each stored batch.

    To verify idempotency, the batches are replayed as if the sender had retried an unacknowledged
    delivery. No batch may be ingested twice.
    """
    changes = Store(spark, data_dir).read("rsvp_changes")
    lake = Store(spark, target).lake(_LAKE_TABLE)
    lake.land(changes)
    if reingested := lake.land(changes):
        raise RuntimeError(
            f"The batches {reingested} were missing from the lake after landing"
        )
    return (
        lake.read()
        .groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            count_distinct("change_seq").alias("change_count"),
            F.min("change_seq").alias("min_change_seq"),
            F.max("change_seq").alias("max_change_seq"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def restore_rsvps_as_of(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = datetime(2025, 1, 15),
    lake: str | None = None,
) -> DataFrame:
    """Store a copy of the raw RSVP table restored to its state just before ``as_of``.

    Changes are read from ``lake`` if given, otherwise from ``data_dir``. Inputs are not modified.
    """
    source = Store(spark, data_dir)
    full_load = source.read(RSVPS.source).select(*RSVPS.raw_names)
    changes = (
        Store(spark, lake).read(_LAKE_TABLE) if lake else source.read("rsvp_changes")
    )
    prior_changes = changes.where(col("changed_at") < timestamp_ntz_literal(as_of))
    return Store(spark, target).save(
        "restored_rsvps", apply_changes(full_load, prior_changes, RSVPS.key)
    )


def rsvps_with_event_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each RSVP change with its event's hosting team and start time as of the change."""
    staged = Staged(spark, data_dir)
    read = staged.store.read
    return attach_event_state(
        read("rsvp_changes"), staged.events, read("event_changes")
    )


def team_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's end-of-day member counts."""
    staged = Staged(spark, data_dir)
    return count_daily_members(
        staged.memberships, staged.store.read("membership_changes")
    )
