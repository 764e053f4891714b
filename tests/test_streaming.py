"""Streaming jobs match the batch result regardless of micro-batch boundaries or interruptions."""

import random
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.catalog import JOBS
from rollcall.sources.store import Store
from rollcall.sources.table import Table
from rollcall.streaming.activity import TrafficWindows
from rollcall.streaming.job import SCHEMAS, Pace, StreamJob, read_table_stream
from tests import made_up
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    query_duckdb,
    run_checks_in_background,
    get_reference_sql,
)

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]
TABLES = made_up.generate_messy_tables(seed=2)


def write_stream_inputs(source_dir, job):
    """Write the source tables, randomly splitting each streamed table into three files.

    Return a callback that writes each streamed table's third file, which is withheld until then.
    """
    streamed_tables = set(SCHEMAS) - (
        {"event_rsvps"} if job == "stream_rsvp_cdc_sync" else set()
    )
    pending_files = []
    for name, rows in TABLES.items():
        path = source_dir / f"{name}.parquet"
        if name not in streamed_tables:
            made_up.write_rows(path, name, rows)
            continue
        shuffled = random.Random(name).sample(rows, len(rows))
        for n in range(2):
            made_up.write_rows(path / f"{n}.parquet", name, shuffled[n::3])
        pending_files.append((path / "2.parquet", name, shuffled[2::3]))
    return lambda: [made_up.write_rows(*pending_file) for pending_file in pending_files]


@contextmanager
def stopped_at_every_step(root):
    """Inject failures into the second micro-batch of the jobs under ``root``.

    Each job fails once before each table's commit and once after the batch is applied.
    """
    original_publish = Table.publish
    original_apply = StreamJob._apply_tidily
    targets_in_second_batch = set()
    failed_steps = set()

    def fail_once(step):
        if step not in failed_steps:
            failed_steps.add(step)
            raise Stopped("Stopped in a micro-batch")

    def get_target_dir(table):
        return table.path.rpartition("/")[0]

    def publish_or_fail(table, *args, **kwargs):
        if get_target_dir(table) in targets_in_second_batch:
            fail_once(table.path)
        original_publish(table, *args, **kwargs)

    def apply_and_fail(job, batch, batch_id):
        should_fail = batch_id == 1 and job.output.path.startswith(str(root))
        if should_fail:
            targets_in_second_batch.add(get_target_dir(job.output))
        original_apply(job, batch, batch_id)
        if should_fail:
            fail_once(get_target_dir(job.output))

    with (
        mock.patch.object(Table, "publish", publish_or_fail),
        mock.patch.object(StreamJob, "_apply_tidily", apply_and_fail),
    ):
        yield


@pytest.fixture(scope="module")
def troubled_runs(spark, tmp_path_factory, request):
    root = tmp_path_factory.mktemp("streams")

    def run_and_compare(job):
        source = root / job / "source"
        target = str(root / job / "target")
        write_pending_files = write_stream_inputs(source, job)
        failure_count = 0
        while failure_count < 5:
            try:
                JOBS[job](spark, str(source), target, Pace(files_per_batch=1))
                break
            except StreamingQueryException as error:
                assert "Stopped in a micro-batch" in str(error)
                failure_count += 1
        assert 2 <= failure_count < 5

        write_pending_files()
        assert_matches_sql(
            JOBS[job](spark, str(source), target), source, get_reference_sql(job)
        )
        if job == "stream_rsvp_cdc_sync":
            distinct_changes = query_duckdb(
                source, "SELECT DISTINCT * FROM rsvp_changes"
            )
            assert to_multiset(
                Store(spark, target).read("rsvp_change_log")
            ) == to_multiset(distinct_changes)

    with stopped_at_every_step(root):
        yield from run_checks_in_background(spark, run_and_compare, request)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_failures(
    troubled_runs, job
):
    troubled_runs[job].result()


def test_csv_files_are_ingested_exactly_once_with_per_file_headers(spark, tmp_path):
    source_dir = tmp_path / "up load"
    target = str(tmp_path / "target")
    source_dir.mkdir()

    def ingest():
        job = JOBS["stream_csv_rsvp_ingest"]
        return to_multiset(job(spark, str(source_dir), target, pattern="rsvps-*.csv"))

    assert not ingest()
    # The row with the unclosed quote is synthetic test data.
    header = "event_rsvp_id,event_id,membership_id,rsvp_status,responded_at"
    (source_dir / "rsvps-1.csv").write_text(f'{header}\nr1,e,m,01,\n"r2,e,m,1,\n')
    (source_dir / "teams.csv").write_text("team_id\nt\n")
    first_file_rows = [
        (2**32 + 1, "loaded", "r1", "e", "m", 1, None),
        (2**32 + 2, "rejected", *[None] * 5),
    ]
    assert ingest() == to_multiset(first_file_rows)
    (source_dir / "rsvps-2.csv").write_text(f"note,{header}\nhello,r3,e,,2\n")
    assert ingest() == to_multiset(
        [*first_file_rows, (2 * 2**32 + 1, "loaded", "r3", "e", None, 2, None)]
    )


def test_stream_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "rsvp_changes.parquet").mkdir()
    assert JOBS["stream_rsvp_sliding_activity"](spark, str(tmp_path)).count() == 0


def test_stream_with_trigger_interval_keeps_polling_for_files(spark, tmp_path):
    source_dir = tmp_path / "rsvp_changes.parquet"
    trigger = Pace(interval="1 second")
    source_dir.mkdir()
    job = TrafficWindows(Store(spark, str(tmp_path / "target")))
    query = job.start(
        read_table_stream(Store(spark, str(tmp_path)), "rsvp_changes", trigger), trigger
    )
    try:
        made_up.write_rows(
            source_dir / "_arriving", "rsvp_changes", TABLES["rsvp_changes"][:1]
        )
        (source_dir / "_arriving").rename(source_dir / "0.parquet")
        for _ in range(3):
            query.processAllAvailable()
        assert query.isActive
        assert job.output.read().count() == 4
    finally:
        query.stop()
