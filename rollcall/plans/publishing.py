"""Publish the staging views and the rollup for other sessions and tools.

A publication is a single commit in the target folder. It references a plain Parquet export of the
rollup and the folder of raw tables behind the views. With a shared metastore, the views persist
across sessions. Without one, ``Publication(spark, target).attach()`` registers them in a later
session. Either way, the views reflect their tables' latest load without being republished.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from rollcall.functions.names import quoted
from rollcall.functions.times import timestamp_ntz_literal
from rollcall.operators.keys import union_all
from rollcall.plans.rollup import MEASURES, RollupTable
from rollcall.plans.staging import RSVPS
from rollcall.plans.views import StagingViews, files_sql, qualified
from rollcall.sources.files import literal_path
from rollcall.sources.store import PUBLISHED_VIEWS, Store

PUBLISHED_ROLLUP = "rbt_event_rsvps"
DEFAULT_SCHEMA = "analytics"


class Publication:
    """The relations published in ``target``. Republishing replaces them atomically."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.warehouse = Store(spark, target)
        self._export = self.warehouse.table(PUBLISHED_ROLLUP)
        self._views_alone = self.warehouse.table(PUBLISHED_VIEWS)

    @property
    def export_folder(self) -> str:
        """The folder holding only the rollup's Parquet export. Each publication gets a new one."""
        (folder,) = self._export.folders()
        return folder

    def publish(
        self,
        source: Store,
        rollup: DataFrame,
        schema: str = DEFAULT_SCHEMA,
        loaded_before: datetime | None = None,
    ) -> dict[str, str]:
        """Export ``rollup``, then register it and the staging views of ``source`` in ``schema``.

        If ``loaded_before`` is set, the RSVP view includes only rows loaded before that time.
        """
        self._export.replace(rollup, self._note(source, schema, loaded_before))
        return self.attach()

    def publish_views_once(self, source: Store, schema: str = DEFAULT_SCHEMA) -> None:
        """Publish only the staging views of ``source`` in ``schema``, unless already published."""
        if self._views_alone.notes != (metadata := self._note(source, schema)):
            self._views_alone.annotate(metadata)
            self.attach()

    def attach(self) -> dict[str, str]:
        """Register the published relations in the session catalog and return their full names."""
        metadata_entries = [
            table.notes for table in (self._views_alone, self._export) if table.exists
        ]
        if not metadata_entries:
            raise FileNotFoundError(
                f"Nothing has been published in {self.warehouse.folder}"
            )
        names = {}
        for metadata in metadata_entries:
            source = Store(self.spark, metadata["source"])
            views = StagingViews(source, metadata["schema"], metadata["loaded_before"])
            names |= views.create(home=self.warehouse.folder)
        if self._export.exists:
            name = f"{quoted(self._export.notes['schema'])}.{quoted(PUBLISHED_ROLLUP)}"
            query = files_sql(self.spark, [self.export_folder])
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
            names[PUBLISHED_ROLLUP] = name
        return names

    def _note(
        self, source: Store, schema: str, loaded_before: datetime | None = None
    ) -> dict:
        folder = qualified(self.spark, source.folder)
        return {
            "source": folder,
            "schema": schema,
            "loaded_before": str(loaded_before or ""),
        }


def describe_relation(rows: DataFrame, access: str, name: str) -> DataFrame:
    """Return row and null counts for each column, plus the sum of each rollup measure."""
    summaries = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            (coalesce(F.sum(column), lit(0)) if column in MEASURES else lit(None))
            .cast("bigint")
            .alias("value_sum"),
        )
        for column in rows.columns
    ]
    labels = lit(access).alias("access"), lit(name).alias("relation_name")
    return rows.agg(array(*summaries).alias("summaries")).select(
        *labels, inline("summaries")
    )


def publish_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    first_cut: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Publish as of ``first_cut``, republish with all RSVPs, and profile the final relations."""
    source = Store(spark, data_dir)
    publication = Publication(spark, target)
    raw = source.read(RSVPS.source)
    rollup = RollupTable.for_source(source, publication.warehouse)
    for cutoff in (first_cut, None):
        rollup.rebuild(
            raw.where(col("loaded_at") < timestamp_ntz_literal(cutoff))
            if cutoff
            else raw
        )
        names = publication.publish(source, rollup.read(), schema, cutoff)
    view_profiles = (
        describe_relation(spark.table(full_name), "sql", name)
        for name, full_name in names.items()
    )
    export = spark.read.parquet(literal_path(publication.export_folder))
    return union_all(
        [*view_profiles, describe_relation(export, "export", PUBLISHED_ROLLUP)]
    )
