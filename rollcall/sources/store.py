"""A folder of named tables."""

from __future__ import annotations

from collections.abc import Collection
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.operators.changes import to_current_rows
from rollcall.session import scratch_folder
from rollcall.sources.files import HadoopFileSystem, literal_path
from rollcall.sources.lake import RawLake
from rollcall.sources.layered import BASE, DELTA, LastChanges, LayeredTable
from rollcall.sources.table import Table
from rollcall.sources.text_lines import is_hidden

Layered = TypeVar("Layered", bound=LayeredTable)

# Metadata tables that jobs maintain alongside the data.
REJECTED_LINES = "_rejected_lines"
CHECK_RESULTS = "_check_results"
PUBLISHED_VIEWS = "_published_views"
METADATA_TABLES = (REJECTED_LINES, CHECK_RESULTS, PUBLISHED_VIEWS)

REPLICA_PREFIX = "current_"

_PARQUET_SUFFIX = ".parquet"


class Store:
    """Catalog of the tables in a folder: plain ``<name>.parquet`` data or versioned ``Table``s.

    ``folder`` defaults to a new scratch folder on the cluster's shared storage. ``only`` restricts
    the listing to the given names, for folders shared with other applications.

    A table that exists only as a ``current_<name>`` replica also resolves as ``<name>``, so a
    CDC-maintained warehouse can be passed to a job as its raw table folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        only: Collection[str] | None = None,
    ):
        self.spark = spark
        self.folder = (folder or scratch_folder(spark)).rstrip("/")
        self._only = only
        self._files = HadoopFileSystem(spark, self.folder)
        self._schemas: dict[str, StructType] = {}

    def names(self) -> list[str]:
        """List table names, excluding ``METADATA_TABLES`` and hidden Parquet files."""
        table_names = {
            name.removesuffix(_PARQUET_SUFFIX)
            for name in self._files.names(self.folder)
            if (name.endswith(_PARQUET_SUFFIX) and not is_hidden(name))
            or self._is_stored(name)
        }.difference(METADATA_TABLES)
        return sorted(
            table_names if self._only is None else table_names & set(self._only)
        )

    def has(self, name: str) -> bool:
        return self._holds(name) or self.replica_of(name) is not None

    def replica_of(self, name: str) -> LastChanges | None:
        """Return the CDC replica of a table that exists only as a replica, otherwise ``None``."""
        if not self._is_stored(REPLICA_PREFIX + name) or self._holds(name):
            return None
        replica = LayeredTable.stored_in(self.table(REPLICA_PREFIX + name))
        return replica if isinstance(replica, LastChanges) else None

    def read(self, name: str) -> DataFrame:
        if self._is_stored(name):
            table = self.table(name)
            return (
                LayeredTable.stored_in(table) or RawLake.stored_in(table) or table
            ).read()
        if replica := self.replica_of(name):
            return to_current_rows(replica.read())
        # Parquet schema inference runs a Spark job, so cache the result.
        cached_schema = self._schemas.get(name)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        df = reader.parquet(literal_path(self.plain_path(name)))
        self._schemas[name] = df.schema
        return df

    def table(
        self, name: str, partition_by: str | None = None, key: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by, key)

    def lake(self, name: str) -> RawLake:
        return RawLake(self.table(name))

    def layered(self, table_class: type[Layered], name: str, *keys: str) -> Layered:
        return table_class(self.spark, f"{self.folder}/{name}", keys)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.read()

    def plain_path(self, name: str) -> str:
        """Return the path of the plain Parquet file or folder for ``name``."""
        return f"{self.folder}/{name}{_PARQUET_SUFFIX}"

    def folders(self, name: str) -> list[str]:
        """Return the Parquet files or folders that hold the table's current data."""
        if replica := self.replica_of(name):
            return replica.table.folders([BASE, DELTA])
        return (
            self.table(name).folders()
            if self._is_stored(name)
            else [self.plain_path(name)]
        )

    def size(self, name: str) -> int:
        """Return the on-disk size of the table's data in bytes."""
        return sum(map(self._files.size, self.folders(name)))

    def _holds(self, name: str) -> bool:
        return self._is_stored(name) or self._files.exists(self.plain_path(name))

    def _is_stored(self, name: str) -> bool:
        return (
            self._files.exists(f"{self.folder}/{name}/_commits")
            and self.table(name).exists
        )
