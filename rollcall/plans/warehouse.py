"""Production pipeline: ingest the three change logs, merge them, and store per-team metrics.

The metrics join RSVPs to the current host team of each event. That join is materialized as one row
per event with its host and counts. A run updates only the events whose RSVPs or own rows changed,
subtracting their previous counts from their old teams and adding current counts to their new ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rollcall.operators.keys import merge_counts
from rollcall.plans.publishing import Publication
from rollcall.plans.reloading import ReloadedWarehouse
from rollcall.plans.staging import ACCEPTED, EVENTS, MEMBERSHIPS, RSVPS, STATUSES, TEAMS
from rollcall.plans.views import StagingViews
from rollcall.session import run_concurrently, intermediate_scope
from rollcall.sources.captured import Position, Replica
from rollcall.sources.layered import Revisions
from rollcall.sources.store import REPLICA_PREFIX, Store

CHANGE_LOGS = {
    "membership_changes": MEMBERSHIPS,
    "event_changes": EVENTS,
    "rsvp_changes": RSVPS,
}

LIVE_SCHEMA = "synced"

_COUNT_COLUMNS = ("invited", "accepted")


def compute_event_deltas(events: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Aggregate raw rows with a ``sign`` into per-event count deltas and, if ``moved``, a new host.

    An event's changes include all its current rows, so its host is their minimum ``team_id``.
    """
    status, sign = col("rsvp_status"), col("sign")
    accepted = when(status == ACCEPTED, sign)
    # min() on a string column forces a sort-based aggregation, so pre-aggregate the RSVPs.
    rsvp_deltas = (
        rsvps.where(status.isin(*STATUSES.values()))
        .groupBy("event_id")
        .agg(F.sum(sign).alias("invited"), F.sum(accepted).alias("accepted"))
    )
    host = when(sign > 0, col("team_id")).alias("team_id")
    combined = rsvp_deltas.unionByName(
        events.select("event_id", host, lit(True).alias("moved")), True
    )
    return (
        combined.where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min("team_id").alias("team_id"),
            (count("moved") > 0).alias("moved"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
        )
        .where("moved OR invited != 0 OR accepted != 0")
    )


def apply_event_deltas(deltas: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return each changed event's updated (``now``) and previous (``before``) host and counts."""
    if existing is None:
        null_state = lit(None).cast(
            "struct<team_id: string, invited: bigint, accepted: bigint>"
        )
        deltas = deltas.withColumn("before", null_state)
    else:
        deltas = deltas.join(
            existing.selectExpr("event_id", "now AS before"), "event_id", "left"
        )
    before = col("before")
    host = when(col("moved"), col("team_id").cast("string")).otherwise(
        before["team_id"]
    )
    counts = (
        (coalesce(before[name], lit(0)) + col(name)).alias(name)
        for name in _COUNT_COLUMNS
    )
    return deltas.select(
        "event_id", struct(host.alias("team_id"), *counts).alias("now"), before
    )


def compute_team_deltas(
    memberships: DataFrame, updated_events: DataFrame
) -> list[DataFrame]:
    """Compute team metric deltas from signed membership rows and ``apply_event_deltas`` output."""

    def build_signed_counts(state_col: str, sign: int) -> Column:
        counts = ((col(state_col)[name] * sign).alias(name) for name in _COUNT_COLUMNS)
        return struct(f"{state_col}.team_id", lit(sign).alias("event_count"), *counts)

    members = memberships.where(col("membership_id").isNotNull()).groupBy(
        "membership_id", "sign"
    )
    members = members.agg(F.min("group_id").cast("string").alias("team_id"))
    return [
        members.select("team_id", col("sign").alias("member_count")),
        updated_events.select(
            inline(
                array(build_signed_counts("now", 1), build_signed_counts("before", -1))
            )
        ),
    ]


class Warehouse:
    """Manages the raw data lake, three replica tables and per-run team metrics in one directory.

    Each table commits its own progress, and a run's metrics are committed last. An interrupted run
    therefore exposes no metrics, and the next run completes the remaining work. If a table has
    changes beyond its latest merge, as in the first run, the metrics are fully recomputed.
    """

    def __init__(self, source: Store, target: Store):
        self.source, self.target = source, target
        self.replicas = {
            log: Replica(target, REPLICA_PREFIX + model.source, model.key)
            for log, model in CHANGE_LOGS.items()
        }
        self.per_event = target.layered(Revisions, "event_figures", "event_id")
        self.figures = target.table("team_figures", "run_no")

    @property
    def runs(self) -> int:
        return self.figures.notes.get("runs", 0)

    def run(self, up_to_batch: int | None = None, even_if_idle: bool = False) -> bool:
        """Apply pending change batches and return whether a new run was recorded."""
        run_concurrently(
            self.source.spark, lambda log: self._merge(log, up_to_batch), CHANGE_LOGS
        )
        return self.close_run(even_if_idle)

    def close_run(self, even_if_idle: bool = False) -> bool:
        """Refresh metrics and views from the replicas and return whether a new run was recorded."""
        positions = {log: replica.position for log, replica in self.replicas.items()}
        is_new_run = even_if_idle or positions != _parse_positions(self.figures.notes)
        if is_new_run:
            self._store_figures(positions)
        StagingViews.follow(self.target)
        return is_new_run

    def publish(self, schema: str = LIVE_SCHEMA) -> None:
        """Register staging views over the replica tables. Each later run ends by refreshing them.

        The teams table has no change log, so each call copies it in full.
        """
        if not all(
            self.target.replica_of(model.source) for model in CHANGE_LOGS.values()
        ):
            raise ValueError(
                f"{self.target.folder} has had no run, or has raw tables of its own"
            )
        self.target.table(TEAMS.source).replace(self.source.read(TEAMS.source))
        for replica in self.replicas.values():
            replica.entries.store_filter()
        StagingViews.follow(self.target)
        Publication(self.target.spark, self.target.folder).publish_views_once(
            self.target, schema
        )

    def _store_figures(self, positions: Mapping[str, Position]) -> None:
        with intermediate_scope(self.source.spark):
            metrics = merge_counts(self._parts_of_figures(positions), ["team_id"])
            is_active_team = isnotnull("team_id") & (
                col("member_count") + col("event_count") > 0
            )
            run_metrics = metrics.where(is_active_team).select(
                lit(self.runs + 1).alias("run_no"), "*"
            )
            self.figures.append(
                run_metrics, {"runs": self.runs + 1, "positions": positions}
            )

    def _merge(self, log: str, up_to_batch: int | None) -> None:
        """Ingest one change log into the lake and merge its new batches into the replica."""
        model = CHANGE_LOGS[log]
        replica = self.replicas[log]
        changes = self.source.read(log)
        lake = self.target.lake(f"landed_{log}")
        if up_to_batch is not None:
            changes = changes.where(col("batch_no") <= up_to_batch)
        lake.land(changes)
        replica.load_once(self.source.read(model.source).select(*model.raw_names))
        if new_batches := set(lake.batches) - set(
            replica.entries.notes.get("batches", ())
        ):
            merge = replica.merge_tracked if self.runs else replica.merge
            merge(lake.read(new_batches), {"batches": lake.batches})

    def _parts_of_figures(self, positions: Mapping[str, Position]) -> list[DataFrame]:
        """Advance event metrics to ``positions``; return partial counts that sum to team metrics."""
        team_positions = _parse_positions(self.figures.notes)
        event_positions = _parse_positions(self.per_event.notes)
        changes = [
            replica.moves_since(team_positions.get(log))
            for log, replica in self.replicas.items()
        ]
        events_up_to_date = (
            event_positions == positions
            and _parse_positions(self.per_event.notes, "since") == team_positions
        )
        full_refresh = None in changes or not (
            events_up_to_date or event_positions == team_positions
        )
        if full_refresh:
            *full_read_replicas, rsvp_replica = self.replicas.values()
            changes = [
                replica.read().withColumn("sign", lit(1))
                for replica in full_read_replicas
            ]
            changes.append(rsvp_replica.signed_rows("event_id", "rsvp_status"))
        memberships, events, rsvps = changes

        if full_refresh or not events_up_to_date:
            event_deltas = compute_event_deltas(events, rsvps)
            existing = None if full_refresh else self.per_event.rows_for(event_deltas)
            notes = {
                "positions": positions,
                "since": {} if full_refresh else team_positions,
            }
            self.per_event.add(
                apply_event_deltas(event_deltas, existing), notes, full_refresh
            )
        team_deltas = compute_team_deltas(memberships, self.per_event.last_update())
        if full_refresh:
            return team_deltas
        self.figures.lay_out("run_no")
        return [self.figures.read([str(self.runs)]).drop("run_no"), *team_deltas]


def _parse_positions(notes: Mapping, name: str = "positions") -> dict[str, Position]:
    return {log: Position(*saved) for log, saved in notes.get(name, {}).items()}


def cdc_warehouse_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_after: Sequence[int] = (7, 14, 21),
) -> DataFrame:
    """Run after each ``cut_after`` batch and the final batch, and return every run's team metrics.

    Later calls resume from the last completed run, and add one run if new batches have arrived.
    """
    warehouse = Warehouse(Store(spark, data_dir), Store(spark, target))
    pending_cutoffs = [*sorted(cut_after), None][warehouse.runs :]
    for up_to_batch in pending_cutoffs or [None]:
        warehouse.run(up_to_batch, even_if_idle=bool(pending_cutoffs))
    return warehouse.figures.read()


def cdc_warehouse_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str = LIVE_SCHEMA,
    cut_after: Sequence[int] = (14,),
) -> DataFrame:
    """Run data quality checks on a CDC warehouse's staging views after each run.

    The views are published only after the first run and are queried by name. Returns row, null,
    duplicate ID and orphan counts for each run and view. Resumes after an interruption.
    """
    warehouse = Warehouse(Store(spark, data_dir), Store(spark, target))
    summaries = warehouse.target.table("check_summaries")
    completed_runs = summaries.notes.get("runs", 0)
    for run_no, up_to_batch in enumerate(
        [*sorted(cut_after), None][completed_runs:], completed_runs + 1
    ):
        warehouse.run(up_to_batch)
        if run_no == 1:
            warehouse.publish(schema)
        summary = (
            ReloadedWarehouse(warehouse.target, schema)
            .test()
            .summary(spark)
            .drop("test_no")
        )
        summaries.append(
            summary.select(lit(run_no).alias("run_no"), "*"), {"runs": run_no}
        )
    return summaries.read()
