"""Parquet tables with atomic commits.

Overwriting plain Parquet deletes before it writes, so a job that fails midway loses rows. Here
every write goes to a new folder under ``data/``, and becomes visible when a commit file under
``_commits/`` lists the folders that now make up the table. Files are never deleted, and a table
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.sources.files import HadoopFileSystem, literal_path
from rollcall.sources.keyed import sort_by_key, index_options

NULL_PARTITION = "none"
MAX_FOLDERS_PER_PARTITION = 32

_PARTITION_COLUMN = "rollcall_partition"
_DAILY_PARTITIONS_FROM_BYTES = 20 * 2**30
_DATE_PREFIX_LENGTH = {"year": 4, "month": 7, "day": 10}


def date_partition_expr(column: str, grain: str) -> str:
    """Return a SQL expression that partitions a date or timestamp column by year, month or day."""
    return f"left(cast({column} as string), {_DATE_PREFIX_LENGTH[grain]})"


def choose_partition_grain(size_in_bytes: int) -> str:
    """Choose daily partitions to limit rewrites, or monthly ones to avoid small files."""
    return "day" if size_in_bytes >= _DAILY_PARTITIONS_FROM_BYTES else "month"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its folders by partition name, and job metadata in ``notes``."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """An uncommitted write, with the metrics observed during it in ``totals``."""

    base: Commit
    schema: dict
    partition_by: str | None
    folders: dict[str, str]
    totals: dict[str, Any]

    def as_commit(self, dropping: Collection[str], notes: Mapping[str, Any]) -> Commit:
        base, dropping = self.base, set(dropping)
        folders = {
            name: paths for name, paths in base.folders.items() if name not in dropping
        }
        for name, folder in self.folders.items():
            folders[name] = [*folders.get(name, []), folder]
        notes = {**base.notes, **notes}
        return Commit(base.version + 1, self.schema, self.partition_by, folders, notes)


class Table:
    """A stored table, optionally partitioned by the SQL expression ``partition_by``.

    An existing table keeps its partitioning until it is fully overwritten or repartitioned.
    Metadata (``notes``) is committed atomically with the rows, so a restarted job knows exactly
    where to resume. With a ``key``, rows are sorted and indexed for ``KeyProbe`` lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._key = key
        self._files = HadoopFileSystem(spark, self.path)
        self._known: Commit | None = None

    @property
    def exists(self) -> bool:
        return self._latest().version > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().version

    @property
    def notes(self) -> dict[str, Any]:
        return self._latest().notes

    @property
    def partitions(self) -> list[str]:
        return sorted(self._latest().folders)

    @property
    def layout(self) -> str | None:
        """The table's partition expression."""
        return self._layout(self._latest())

    def folder_count(self, partition: str) -> int:
        return len(self._latest().folders.get(partition, ()))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folders of the given partitions (all by default)."""
        commit = self._latest()
        return self._paths(commit, commit.folders if partitions is None else partitions)

    def size(self, partitions: Collection[str] | None = None) -> int:
        """Return the committed size in bytes of the given partitions (all by default)."""
        return sum(map(self._files.size, self.folders(partitions)))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to, whether or not they exist yet."""
        partition_expr = self.layout
        if not partition_expr:
            return [NULL_PARTITION]
        return sorted(
            name
            for (name,) in rows.select(_partition_name(partition_expr))
            .distinct()
            .collect()
        )

    def partitions_between(
        self, start_date: date | None, end_date: date | None = None
    ) -> list[str]:
        """Return existing ``date_partition_expr`` partitions that overlap the inclusive range."""
        low = (start_date or date.min).isoformat()
        high = (end_date or date.max).isoformat()
        return [
            name
            for name in self.partitions
            if name != NULL_PARTITION and low[: len(name)] <= name <= high[: len(name)]
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read committed rows, by default from all partitions and with the latest schema."""
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        if schema:
            commit = replace(commit, schema=schema.jsonValue())
        return self._read(commit, commit.folders if partitions is None else partitions)

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the whole table with ``rows`` and its metadata with ``notes``."""
        self.publish(self.write(rows, afresh=True), notes=notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Drop the given partitions and append ``rows``, leaving other files untouched."""
        self.publish(self.write(rows), partitions, notes)

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``rows``, then compact any fragmented partitions."""
        self.replace_partitions(rows, (), notes)
        self.gather_scattered()

    def annotate(self, notes: Mapping[str, Any]) -> None:
        """Commit metadata without changing any rows."""
        commit = self._latest()
        self.publish(
            Draft(commit, commit.schema, commit.partition_by, {}, {}), notes=notes
        )

    def gather_scattered(self) -> None:
        """Compact partitions that have more than ``MAX_FOLDERS_PER_PARTITION`` folders."""
        for name in self.partitions:
            if self.folder_count(name) > MAX_FOLDERS_PER_PARTITION:
                self._gather(name)

    def lay_out(self, partition_by: str) -> None:
        """Set the partition expression, rewriting the table if its partitioning differs."""
        self._partition_by = partition_by
        if self.layout != partition_by:
            self.replace(self.read(), self.notes)

    def write(
        self,
        rows: DataFrame,
        *,
        afresh: bool = False,
        into: str = NULL_PARTITION,
        totals: Mapping[str, Column] | None = None,
        helpers: Sequence[str] = (),
    ) -> Draft:
        """Stage ``rows`` without committing, as an append or, with ``afresh``, a full overwrite.

        A table without ``partition_by`` writes to the partition named by ``into``. ``totals`` are
        metrics aggregated in the write stage itself, where Spark counts a retried task once.
        ``helpers`` are columns needed only for those metrics; they are not stored.
        """
        base = self._latest()
        if afresh:
            base = Commit(base.version)
        partition_expr = self._layout(base)
        schema = rows.drop(*helpers).schema.jsonValue()
        if partition_expr:
            # Rebalancing produces few files per partition, while still splitting skewed ones.
            rows = rows.withColumn(_PARTITION_COLUMN, _partition_name(partition_expr))
            rows = rows.hint("rebalance", _PARTITION_COLUMN)
            rows = (
                rows.sortWithinPartitions(_PARTITION_COLUMN, self._key)
                if self._key
                else rows
            )
        elif self._key:
            rows = sort_by_key(rows, self._key)
        observation = Observation()
        if totals:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in totals.items())
            )

        folder = f"data/{uuid.uuid4().hex}"
        writer = rows.drop(*helpers).write.options(
            **index_options(self._key) if self._key else {}
        )
        if partition_expr:
            writer.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
            folders = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
                for name in self._files.names(f"{self.path}/{folder}")
                if name.startswith(_PARTITION_COLUMN)
            }
        else:
            writer.parquet(f"{self.path}/{folder}")
            folders = {into: folder}
        return Draft(
            base, schema, partition_expr, folders, observation.get if totals else {}
        )

    def preview(self, staged: Draft, dropping: Collection[str] = ()) -> DataFrame:
        """Return the rows that the table will contain once the staged write is committed."""
        commit = staged.as_commit(dropping, {})
        return self._read(commit, commit.folders)

    def publish(
        self,
        staged: Draft,
        dropping: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a staged write, dropping the previous contents of the given partitions."""
        commit = staged.as_commit(dropping, notes or {})
        try:
            self._files.create(
                self._commit_path(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job changed {self.path} during this write"
            ) from error
        self._known = commit

    def unused_folders(self) -> list[str]:
        """Return data folders absent from the latest commit, for a retention policy to expire."""
        referenced = {
            path.split("/")[1]
            for paths in self._latest().folders.values()
            for path in paths
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in referenced
        ]

    def _gather(self, partition: str) -> None:
        """Compact the smaller half of a partition's folders, to avoid rewriting large ones."""
        commit = self._latest()
        sizes = {
            f: self._files.size(f"{self.path}/{f}") for f in commit.folders[partition]
        }
        by_size = sorted(sizes, key=sizes.get)
        midpoint = len(by_size) // 2 + 1
        to_compact = replace(commit, folders={partition: by_size[:midpoint]})
        staged = self.write(self._read(to_compact, [partition]).hint("rebalance"))
        remaining = replace(
            commit, folders={**commit.folders, partition: by_size[midpoint:]}
        )
        self.publish(replace(staged, base=remaining))

    def _paths(self, commit: Commit, partitions: Collection[str]) -> list[str]:
        names = sorted(commit.folders.keys() & set(partitions))
        return [
            f"{self.path}/{folder}" for name in names for folder in commit.folders[name]
        ]

    def _read(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*map(literal_path, self._paths(commit, partitions)))

    def _layout(self, commit: Commit) -> str | None:
        return commit.partition_by if commit.schema else self._partition_by

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _latest(self) -> Commit:
        if self._known is None or self._files.exists(
            self._commit_path(self._known.version + 1)
        ):
            log_dir = f"{self.path}/_commits"
            names = [
                name for name in self._files.names(log_dir) if name.endswith(".json")
            ]
            commit_data = (
                json.loads(self._files.first_line(f"{log_dir}/{names[-1]}"))
                if names
                else {}
            )
            self._known = Commit(**commit_data)
        return self._known


def _partition_name(partition_expr: str) -> Column:
    return expr(f"coalesce(cast({partition_expr} as string), '{NULL_PARTITION}')")
