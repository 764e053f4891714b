"""Spark session helpers and management of the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# No job depends on these settings; they only reduce the fixed overhead of each step.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording call sites takes several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same query plans, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONCURRENT_JOBS = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_intermediate_folders: ContextVar[list[str] | None] = ContextVar(
    "intermediate_folders", default=None
)
_all_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "all_scratch_folders", default=None
)


def build_session(name: str = "rollcall") -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path in the shared folder."""
    return _register_folder(
        _all_scratch_folders, f"{shared_folder(spark)}/rollcall-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    The copy survives executor loss and has no lineage. Spark also knows its actual size, so it
    broadcasts the copy in a join only if it is under the session's threshold. Upstream shuffle
    files are released immediately. A ``lasting`` copy outlives an ``intermediate_scope`` block.
    """
    return _write_and_read_back(
        df, _allocate_materialization_folder(df.sparkSession, lasting)
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], *, lasting: bool = False
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the scratch folders ``compute`` made."""
    folder = _allocate_materialization_folder(spark, lasting)
    with _folder_cleanup_scope(spark, _all_scratch_folders):
        return _write_and_read_back(compute(), folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in the block finishes, instead of waiting for GC."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def intermediate_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """On exit, delete the folders that ``materialize`` created within the block."""
    return _folder_cleanup_scope(spark, _intermediate_folders)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a thread pool, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Copy the context to propagate the caller's ``intermediate_scope`` to each thread.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _register_folder(scope: ContextVar[list[str] | None], folder: str) -> str:
    if (folders := scope.get()) is not None:
        folders.append(folder)
    return folder


def _allocate_materialization_folder(spark: SparkSession, lasting: bool) -> str:
    folder = scratch_folder(spark)
    return folder if lasting else _register_folder(_intermediate_folders, folder)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    with shuffle_cleanup_scope(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _folder_cleanup_scope(
    spark: SparkSession, scope: ContextVar[list[str] | None]
) -> Iterator[None]:
    folders: list[str] = []
    token = scope.set(folders)
    try:
        yield
    finally:
        scope.reset(token)
        for folder in folders:
            HadoopFileSystem(spark, folder).remove(folder)
