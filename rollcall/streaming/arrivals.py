"""Streaming jobs over append-only sources: ingestion, the live rollup and the quality monitor."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, isnull, lit

from rollcall.functions.times import cast_to_date
from rollcall.operators.keys import union_all
from rollcall.operators.skew import HotKeys, flag_existing_keys, salted_join
from rollcall.plans.maintained import MaintainedRollup
from rollcall.plans.rollup import KEYS, count_per_member
from rollcall.plans.staging import RSVPS, Staged, has_status
from rollcall.session import create_small_dataframe
from rollcall.sources.captured import Position
from rollcall.sources.csv_files import CsvFile, get_stored_upload, open_csv
from rollcall.sources.store import Store
from rollcall.streaming.job import (
    Pace,
    StreamJob,
    add_batch_counts,
    read_table_stream,
    read_path_stream,
    batch_metadata,
    is_batch_uncommitted,
)

_FILES_PER_BATCH = 100


class RsvpIngest(StreamJob):
    """Appends the valid lines of RSVP files to a typed table and quarantines the rest.

    ``open_files`` converts a micro-batch to one or more CSV files whose lines have a ``line_id``.
    It also receives the number of files already ingested.
    """

    def __init__(
        self, warehouse: Store, open_files: Callable[[DataFrame, int], list[CsvFile]]
    ):
        self.files_of = open_files
        self.quarantine = warehouse.table("rejected_rsvp_lines")
        super().__init__(warehouse.table("ingested_rsvps"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        prior_file_count = self.output.notes.get("files", 0)
        files = self.files_of(batch, prior_file_count)
        raw = union_all(
            file.split().select(
                "line_id", *(file.value(c).alias(c) for c in RSVPS.raw_names)
            )
            for file in files
        )
        loaded = RSVPS.stage(raw, keep=["line_id"]).select(
            "line_id", *RSVPS.staged_names
        )
        rejected = union_all(file.rejected() for file in files)
        for table, df in ((self.quarantine, rejected), (self.output, loaded)):
            if is_batch_uncommitted(table, batch_id):
                table.append(
                    df,
                    {
                        **batch_metadata(batch_id),
                        "files": prior_file_count + len(files),
                    },
                )

    def outcomes(self) -> DataFrame:
        """Return every non-empty line so far with its ``outcome`` and, if loaded, its values."""
        loaded = self.output.read().select(
            "line_id", lit("loaded").alias("outcome"), *RSVPS.staged_names
        )
        rejected = self.quarantine.read().select(
            "line_id", lit("rejected").alias("outcome")
        )
        return loaded.unionByName(rejected, allowMissingColumns=True)


class LiveRollup(StreamJob):
    """Maintains an exact rollup incrementally as staged RSVPs arrive.

    If another job changes the rollup's rows, a running stream fails with ``RollupConflictError``.
    On restart, it begins a new generation and reprocesses all files.
    """

    FEED = "arrivals"
    rereads_batch = False

    def __init__(self, warehouse: Store, grain: str | None):
        self.kept = MaintainedRollup(warehouse, grain)
        position = self.kept.position
        if not (position and position.is_of(self.FEED) and self.kept.is_sound()):
            position = Position.first(self.FEED)
        self.generation = position.generation
        super().__init__(self.kept.rollup.table, self.generation)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        position = Position(self.generation, batch_id)
        if position != self.kept.position:
            update_rollup = self.kept.add if batch_id > 0 else self.kept.seed
            update_rollup(count_per_member(batch), position)


class QualityMonitor(StreamJob):
    """Counts, per load date, the incoming staged RSVPs that fail each row-level check."""

    def __init__(self, warehouse: Store, events: DataFrame, memberships: DataFrame):
        self.parents = {"event_id": events, "membership_id": memberships}
        self.repeated = {
            key: HotKeys.of(parent, key) for key, parent in self.parents.items()
        }
        super().__init__(warehouse.table("rsvp_quality_by_day"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        flagged = batch
        hot_keys_per_column = HotKeys.of_each(batch, *self.parents)
        for (key, parent), hot_keys in zip(self.parents.items(), hot_keys_per_column):
            # A small batch's keys are broadcast, so the large parent is scanned but not shuffled.
            batch_keys = batch.select(key).distinct()
            matched_keys = salted_join(
                parent.select(key), batch_keys, key, "left_semi", self.repeated[key]
            )
            flagged = flag_existing_keys(
                flagged, matched_keys, key, f"has_{key}", hot_keys
            )
        failure_conditions = {
            "null_keys": isnull(RSVPS.key)
            | isnull("event_id")
            | isnull("membership_id"),
            "bad_status": ~has_status().eqNullSafe(True),
            "undated": isnull("responded_time"),
            "unknown_events": isnotnull("event_id") & ~col("has_event_id"),
            "unknown_members": isnotnull("membership_id") & ~col("has_membership_id"),
        }
        counts = flagged.groupBy(cast_to_date("loaded_at").alias("load_date")).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if(greatest(*failure_conditions.values())).alias("failing_rows"),
        )
        add_batch_counts(self.output, counts, ["load_date"], batch_id)


def open_arrivals(paths: DataFrame, earlier_files: int) -> list[CsvFile]:
    """Open a micro-batch's RSVP files, each with its own header.

    A ``line_id`` is the file's index in arrival order times 2**32, plus the line number.
    """
    spark = paths.sparkSession
    files = [
        open_csv(spark, path, numbered=True) for (path,) in sorted(paths.collect())
    ]
    empty_df = create_small_dataframe(spark, [], "line_id bigint, line_text string")
    return [
        replace(
            file,
            lines=file.lines.withColumn("line_id", col("line_id") + (file_index << 32)),
        )
        for file_index, file in enumerate(files, earlier_files)
    ] or [CsvFile("", ",".join(RSVPS.raw_names), empty_df)]


def stream_csv_rsvp_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    pattern: str | None = None,
) -> DataFrame:
    """Ingest the lines of the uploaded RSVP file as they arrive, and return each line's outcome.

    Lines are read from the table ``csv_lines``. With a ``pattern`` such as ``rsvps-*.csv``, they
    are read from CSV files in ``data_dir`` instead, by default up to 100 files per micro-batch.
    """
    source = Store(spark, data_dir)
    warehouse = Store(spark, target)
    if pattern:
        pace = replace(pace, files_per_batch=pace.files_per_batch or _FILES_PER_BATCH)
        job = RsvpIngest(warehouse, open_arrivals)
        job.run(read_path_stream(spark, data_dir, pattern, pace), pace)
    else:
        file = get_stored_upload(
            source, RSVPS.source, read_table_stream(source, "csv_lines", pace)
        )
        job = RsvpIngest(warehouse, lambda lines, _: [replace(file, lines=lines)])
        job.run(file.lines, pace)
    return job.outcomes()


def stream_rsvp_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    grain: str | None = None,
) -> DataFrame:
    """Maintain the stored rollup as RSVPs arrive. The result always matches a full refresh.

    Without a ``grain``, it is partitioned by month until it is large enough for daily partitions.
    """
    source = Store(spark, data_dir)
    rsvps = RSVPS.stage(read_table_stream(source, RSVPS.source, pace))
    job = LiveRollup(Store(spark, target), grain)
    job.run(rsvps.select(*KEYS, "membership_id", "rsvp_status_code"), pace)
    return job.output.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Validate RSVPs as they arrive, and return the failure counts per load date."""
    staged = Staged(spark, data_dir)
    job = QualityMonitor(Store(spark, target), staged.events, staged.memberships)
    job.run(
        RSVPS.stage(
            read_table_stream(staged.store, RSVPS.source, pace), keep=["loaded_at"]
        ),
        pace,
    )
    return job.output.read()
