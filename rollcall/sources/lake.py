"""Raw data lake that stores each batch exactly as received, with its original schema."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.functions.names import quoted
from rollcall.operators.keys import union_all
from rollcall.sources.table import NULL_PARTITION, Table

BATCH_COLUMN = "batch_no"

_METADATA_KEY = "batches_by_schema"


class RawLake:
    """An append-only table partitioned by ``batch_no``, with a schema per batch.

    No schema is declared up front. Each batch's schema is committed with its data, so the source
    can add, retype and drop columns without affecting how earlier batches are read.
    """

    def __init__(self, table: Table):
        self.table = Table(table.spark, table.path, BATCH_COLUMN)

    @classmethod
    def stored_in(cls, table: Table) -> RawLake | None:
        """Open ``table`` as a raw lake, or return ``None`` if it was not written as one."""
        return cls(table) if _METADATA_KEY in table.notes else None

    @property
    def batches(self) -> list[int]:
        return sorted(int(name) for name in self.table.partitions)

    def land(self, batches_df: DataFrame) -> list[int]:
        """Atomically append the batches not yet ingested and return their batch numbers."""
        is_ingested = col(BATCH_COLUMN).isin(self.batches).eqNullSafe(True)
        staged_write = self.table.write(batches_df.where(~is_ingested))
        if NULL_PARTITION in staged_write.folders:
            raise ValueError(f"Rows without a {BATCH_COLUMN} cannot be landed")
        new_batches = sorted(int(name) for name in staged_write.folders)
        if new_batches or not self.table.exists:
            by_schema = self._batches_by_schema()
            schema = batches_df.schema.json()
            by_schema[schema] = [*by_schema.get(schema, []), *new_batches]
            self.table.publish(staged_write, notes={_METADATA_KEY: by_schema})
        return new_batches

    def delivery(self, batch: int) -> DataFrame:
        """Read a single batch with its original columns, types and values."""
        for df in self.as_landed([batch]):
            return df
        raise KeyError(f"The batch {batch} has not landed in {self.table.path}")

    def as_landed(self, batches: Collection[int] | None = None) -> list[DataFrame]:
        """Read all or selected batches unchanged, as one DataFrame per schema, oldest first."""
        requested_batches = set(self.batches if batches is None else batches)
        dfs = []
        for schema, schema_batches in self._batches_by_schema().items():
            if partitions := [
                str(batch) for batch in schema_batches if batch in requested_batches
            ]:
                dfs.append(
                    self.table.read(partitions, StructType.fromJson(json.loads(schema)))
                )
        return dfs

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read all or selected batches as one DataFrame with a merged schema.

        Missing columns are filled with nulls. Columns with conflicting types are cast to string.
        """
        dfs = self.as_landed(batches) or [self.table.read([])]
        merged_fields = _merge_schema_fields(df.schema for df in dfs)

        def align_schema(df: DataFrame) -> DataFrame:
            source_columns = {name.lower(): col(quoted(name)) for name in df.columns}
            values = (
                (source_columns.get(key, lit(None)), field)
                for key, field in merged_fields.items()
            )
            return df.select(
                *(
                    value.cast(field.dataType).alias(field.name)
                    for value, field in values
                )
            )

        return union_all(map(align_schema, dfs))

    def _batches_by_schema(self) -> dict[str, list[int]]:
        if _METADATA_KEY in self.table.notes or not self.table.exists:
            return dict(self.table.notes.get(_METADATA_KEY, {}))
        return {self.table.read([]).schema.json(): self.batches}


def _merge_schema_fields(schemas: Iterable[StructType]) -> dict[str, StructField]:
    """Merge fields in order of first appearance. Names are case-insensitive, as in Spark."""
    fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = fields.setdefault(field.name.lower(), field)
        if existing.dataType.simpleString() != field.dataType.simpleString():
            fields[field.name.lower()] = StructField(existing.name, StringType())
    return fields
