"""Staging views in the Spark catalog that track the latest commits of their source tables.

Spark views can only reference folder paths, and each load writes a table to new folders. Each view
therefore records its source in a table property. At the end of a load, every such view in the
catalog is repointed to the new folders, which is immediately visible to all sessions sharing the
metastore. CDC runs do the same; their views merge a replica's base and delta layers on read.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rollcall.functions.names import quoted, quote_sql_string
from rollcall.operators.changes import CHANGE_ORDER, DELETE
from rollcall.operators.checks import UNREADABLE_TABLE, is_check_error
from rollcall.plans.staging import MODELS, RSVPS, Model
from rollcall.sources.files import HadoopFileSystem, literal_path
from rollcall.sources.layered import BASE, DELTA, LastChanges
from rollcall.sources.store import Store

log = logging.getLogger(__name__)

_SOURCE = "rollcall.source"
_LOADED_BEFORE = "rollcall.loadedBefore"


class StagingViews:
    """Non-materialized views over the tables in ``source``, registered in ``schema``.

    If the ISO timestamp ``loaded_before`` is set, the RSVP view only includes rows loaded earlier.
    """

    def __init__(self, source: Store, schema: str, loaded_before: str = ""):
        self.source = source
        self.schema = schema
        self.loaded_before = loaded_before
        self.spark = source.spark
        self.folder = qualified(self.spark, source.folder)

    @classmethod
    def follow(cls, source: Store) -> None:
        """Repoint the views over ``source``, in every schema, to their tables' latest commits."""
        for (namespace,) in source.spark.sql("SHOW SCHEMAS").collect():
            schema = (
                namespace[1:-1].replace("``", "`")
                if namespace.startswith("`")
                else namespace
            )
            views = cls(source, schema)
            for model in filter(views.has, MODELS):
                if replica := source.replica_of(model.source):
                    replica.store_filter()
                cls(source, schema, views._properties(model)[_LOADED_BEFORE]).create(
                    [model]
                )

    def name_of(self, model: Model) -> str:
        return f"{quoted(self.schema)}.{quoted(model.name)}"

    def has(self, model: Model) -> bool:
        """Return whether the model's view exists in the catalog and belongs to this source."""
        return self._properties(model).get(_SOURCE) == self.folder

    def create(
        self, models: Sequence[Model] = MODELS, home: str | None = None
    ) -> dict[str, str]:
        """Create the views and return their qualified names. A new schema goes under ``home``."""
        location = quote_sql_string(
            qualified(self.spark, f"{home or self.folder}/_schema")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} LOCATION {location}"
        )
        properties = {_SOURCE: self.folder, _LOADED_BEFORE: self.loaded_before}
        properties_sql = ", ".join(
            f"'{key}' = {quote_sql_string(value)}" for key, value in properties.items()
        )
        for model in models:
            ddl_prefix = f"CREATE OR REPLACE VIEW {self.name_of(model)} TBLPROPERTIES ({properties_sql}) AS"
            try:
                self.spark.sql(f"{ddl_prefix} {self._query(model)}")
            except Exception as error:
                if not (isinstance(error, ValueError) or is_check_error(error)):
                    raise
                log.warning("%s cannot be staged, so its view will raise", model.source)
                self.spark.sql(f"{ddl_prefix} {_failing_query(model)}")
        return {model.name: self.name_of(model) for model in models}

    def _query(self, model: Model) -> str:
        if replica := self.source.replica_of(model.source):
            schema = replica.table.read([]).schema
            source_sql = _current_rows_sql(replica)
        else:
            schema = self.source.read(model.source).schema
            source_sql = files_sql(self.spark, self.source.folders(model.source))
        query = f"SELECT {', '.join(model.select_list(schema))} FROM ({source_sql})"
        if model is RSVPS and self.loaded_before:
            query += f" WHERE loaded_at < TIMESTAMP_NTZ {quote_sql_string(self.loaded_before)}"
        return query

    def _properties(self, model: Model) -> dict[str, str]:
        # Another job may be replacing this view concurrently.
        with suppress(AnalysisException):
            if self.spark.catalog.tableExists(self.name_of(model)):
                return dict(
                    self.spark.sql(
                        f"SHOW TBLPROPERTIES {self.name_of(model)}"
                    ).collect()
                )
        return {}


def qualified(spark: SparkSession, path: str) -> str:
    return HadoopFileSystem(spark, path).qualified(path)


def files_sql(spark: SparkSession, folders: Sequence[str]) -> str:
    """Build a session-independent query that selects all rows from the given Parquet folders."""
    paths = (quoted(literal_path(qualified(spark, folder))) for folder in folders)
    return " UNION ALL ".join(f"SELECT * FROM parquet.{path}" for path in paths)


def _current_rows_sql(replica: LastChanges) -> str:
    """Build a query for a replica's current rows, joining the base only to the delta's keys.

    If a filter of those keys is stored, the rows it rules out bypass the join and avoid a shuffle.
    """
    table, key = replica.table, quoted(*replica.keys)
    base_sql, delta_sql = (
        files_sql(table.spark, table.folders([layer])) for layer in (BASE, DELTA)
    )
    if not delta_sql:
        return f"SELECT * FROM ({base_sql}) WHERE op <> '{DELETE}'"
    candidates_sql, bypass_sql = base_sql, ""
    if stored_filter := replica.stored_filter():
        key_filter = stored_filter[0]
        filter_sql = files_sql(table.spark, stored_filter[1])
        candidates_sql = key_filter.probe_sql(base_sql, filter_sql, True)
        bypass_sql = f"{key_filter.probe_sql(base_sql, filter_sql, False)} UNION ALL"
    return f"""
        WITH base AS ({base_sql}), delta AS ({delta_sql}), changed AS (SELECT DISTINCT {key} FROM delta),
        rivals AS (
            SELECT * FROM delta
            UNION ALL
            SELECT * FROM base LEFT SEMI JOIN changed ON base.{key} = changed.{key}
            WHERE change_seq IS NOT NULL
        ), standing AS (
            {bypass_sql}
            SELECT * FROM ({candidates_sql}) near LEFT ANTI JOIN changed ON near.{key} = changed.{key}
            UNION ALL
            SELECT latest.* FROM (
                SELECT max_by(struct(*), struct({", ".join(CHANGE_ORDER)})) AS latest
                FROM rivals GROUP BY {key}
            )
        )
        SELECT * FROM standing WHERE op <> '{DELETE}'
    """


def _failing_query(model: Model) -> str:
    """Build a query that raises on read, keeping the view registered for the next load to fix."""
    columns = [
        *model.columns,
        *((time_col, date_col, "date") for time_col, date_col in model.dates.items()),
    ]
    error = f"raise_error('{UNREADABLE_TABLE} {model.source} cannot be read; load it again')"
    select_list = ", ".join(
        f"CAST({error} AS {dtype}) AS {name}" for _, name, dtype in columns
    )
    return f"SELECT {select_list} FROM range(1) WHERE {error} IS NULL"
