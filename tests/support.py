"""Test helpers for Spark sessions, DuckDB queries and row comparison."""

from __future__ import annotations

import itertools
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import rollcall
from rollcall.expected import render_sql, load_expected_sql
from rollcall.session import RECOMMENDED_SETTINGS
from rollcall.sources.table import Table

# On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_SHARED_STATEMENTS = {
    "rsvp_rollup_full_refresh": "rsvp_daily_rollup",
    "stream_rsvp_daily_rollup": "rsvp_daily_rollup",
    "stream_event_history_scd2": "event_history_scd2",
}


def start_session(checkpoint_dir: str) -> SparkSession:
    """Start a Spark session in a time zone with DST, which must not affect wall-clock times."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Oslo")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file or directory in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. It may reference the shared staging tables."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(render_sql(sql)).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding floats to nine decimals."""

    def normalize(value):
        if not isinstance(value, float):
            return value
        return "NaN" if math.isnan(value) else round(value, 9)

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = [
            row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()
        ]
        expected = to_multiset(connection.execute(sql).fetchall())
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema
    actual = to_multiset(result_df)
    unexpected = actual - expected
    missing = expected - actual
    assert not (unexpected or missing), (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} lacking rows, such as {list(missing)[:3]}"
    )


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL that a job's output must match, or None if there is none."""
    name = _SHARED_STATEMENTS.get(job_name, job_name)
    sql_path = next(Path(rollcall.__file__).parent.glob(f"*/sql/{name}.sql"), None)
    return sql_path and load_expected_sql(sql_path.parents[1].name, name)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, fail before the next, and expect the block to raise."""
    original_publish = Table.publish
    commit_counter = itertools.count()

    def publish_or_fail(self: Table, *args, **kwargs) -> None:
        if self.path.endswith(f"/{table}") and next(commit_counter) >= after:
            raise Stopped("Stopped before a commit")
        original_publish(self, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_fail):
        with pytest.raises(Exception, match="Stopped before a commit"):
            yield


def run_checks_in_background(
    spark: SparkSession, check: Callable[[str], None], request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for the ``job`` of each selected test that uses the calling fixture.

    Jobs on small tables mostly wait for Spark's scheduler, so several run concurrently.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(inheritable_thread_target(spark)(check), job)
            for job in (item.callspec.params["job"] for item in dependent_tests)
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store early.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, without truncating scan filters or columns."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
