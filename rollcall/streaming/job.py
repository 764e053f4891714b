"""Shared streaming infrastructure: source schemas, checkpoints and exactly-once updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rollcall.operators.keys import merge_counts
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.files import literal_path
from rollcall.sources.layered import LayeredTable
from rollcall.sources.store import Store
from rollcall.sources.table import Table

_CDC_SCHEMA = "change_seq bigint, op string, changed_at timestamp_ntz, batch_no int"
_RSVP_SCHEMA = (
    "event_rsvp_id string, event_id string, membership_id string,"
    " rsvp_status bigint, responded_at string"
)
_EVENT_SCHEMA = (
    "event_id string, team_id string, event_start string, event_end string,"
    " latitude double, longitude double, created_at string"
)
SCHEMAS = {
    "event_rsvps": f"{_RSVP_SCHEMA}, loaded_at timestamp_ntz",
    "rsvp_changes": f"{_CDC_SCHEMA}, {_RSVP_SCHEMA}",
    "event_changes": f"{_CDC_SCHEMA}, {_EVENT_SCHEMA}",
    "csv_lines": "line_id bigint, file_name string, line_text string",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. With an ``interval`` such as ``1 minute``, the stream runs indefinitely."""

    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(source: Store, name: str, trigger_config: Pace) -> DataFrame:
    """Read a raw table's Parquet files as a stream."""
    # Using a glob lets the path be either a single file or a folder.
    folder, _, table = source.plain_path(name).rpartition("/")
    reader = _stream_reader(source.spark, trigger_config).schema(SCHEMAS[name])
    return reader.parquet(f"{literal_path(folder)}/{{{table}}}")


def read_path_stream(
    spark: SparkSession, folder: str, pattern: str, trigger_config: Pace
) -> DataFrame:
    """Stream the ``path`` of each matching file that arrives in a folder."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _stream_reader(spark, trigger_config).format("binaryFile").schema(schema)
    return reader.load(f"{literal_path(folder)}/{pattern}").select("path")


def _stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    # By default Spark ignores a file that is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader


class StreamJob(ABC):
    """Applies each micro-batch to stored tables, with the result in ``output``.

    On restart, Spark replays the unfinished micro-batch, so each step of ``apply`` must either
    be idempotent or commit the batch id atomically with its rows. Each ``generation`` has its
    own checkpoint, so a new one reprocesses the stream from the beginning.
    """

    # Whether ``apply`` reads the batch often enough to make it worth caching.
    rereads_batch = True

    def __init__(self, output: Table | LayeredTable, generation: str | None = None):
        self.output = output
        self.checkpoint = f"{output.path}/_checkpoint" + (
            f"-{generation}" if generation else ""
        )

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    def start(self, stream_df: DataFrame, trigger_config: Pace) -> StreamingQuery:
        """Start the streaming query, with its checkpoint in the output table's folder."""
        trigger = (
            {"processingTime": trigger_config.interval}
            if trigger_config.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self._apply_tidily)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, trigger_config: Pace) -> None:
        """Run the query until it terminates, creating empty tables if no files have arrived."""
        self.start(stream_df, trigger_config).awaitTermination()
        if not self.output.exists:
            self._apply_tidily(
                stream_df.sparkSession.createDataFrame([], stream_df.schema), -1
            )

    def _apply_tidily(self, batch: DataFrame, batch_id: int) -> None:
        if self.rereads_batch:
            batch.persist()
        try:
            with intermediate_scope(batch.sparkSession):
                self.apply(batch, batch_id)
        finally:
            batch.unpersist()


def is_batch_uncommitted(table: Table | LayeredTable, batch_id: int) -> bool:
    """Return whether the micro-batch is uncommitted, based on the table's ``batch_metadata``."""
    return table.notes.get("batch_id", batch_id - 1) < batch_id


def batch_metadata(batch_id: int) -> dict[str, int]:
    return {"batch_id": batch_id}


def add_batch_counts(
    table: Table, counts: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Add a micro-batch's counts to the table exactly once, dropping keys with all-zero counts."""
    if not is_batch_uncommitted(table, batch_id):
        return
    affected_partitions: list[str] = []
    if table.exists:
        counts = materialize(counts)
        affected_partitions = table.partitions_of(counts)
        counts = merge_counts([table.read(affected_partitions), counts], keys)
    has_nonzero_count = greatest(
        *(col(name) != 0 for name in counts.columns if name not in keys)
    )
    table.replace_partitions(
        counts.where(has_nonzero_count), affected_partitions, batch_metadata(batch_id)
    )
