"""Exact column statistics for many tables in one job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from rollcall.operators.keys import union_all
from rollcall.session import create_small_dataframe


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, with values cast to strings.

    Every statistic is derived from one count per distinct value, so each table is scanned once and
    statistics that the caller does not select cost nothing. An empty table yields zero counts.
    """
    columns = [
        (table, name, position)
        for table, df in tables.items()
        for position, name in enumerate(df.columns, start=1)
    ]
    catalog = create_small_dataframe(
        spark,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, column_position int",
    )

    # Add a zero-weight placeholder per column so that columns of empty tables are still listed.
    value_dfs = [
        catalog.select("column_no", lit(None).cast("string").alias("value"), lit(0))
    ]
    column_offset = 0
    for df in tables.values():
        renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        values = array(*(_as_text(col(f.name), f.dataType) for f in renamed.schema))
        exploded = renamed.select(posexplode(values))
        value_dfs.append(exploded.select(col("pos") + column_offset, "col", lit(1)))
        column_offset += len(df.columns)

    value, count = col("value"), col("count")
    frequencies = (
        union_all(value_dfs)
        .toDF("column_no", "value", "weight")
        .groupBy("column_no", "value")
        .agg(F.sum("weight").alias("count"))
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    statistics = frequencies.groupBy("column_no").agg(
        F.sum(count).alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value == "").alias("empty_count"),
        _count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        coalesce(F.sum(length(value) * count), lit(0)).alias("total_chars"),
        F.max(length(value)).alias("max_chars"),
        most_frequent["value"].alias("top_value"),
        coalesce(F.max(when(value.isNotNull(), count)), lit(0)).alias("top_count"),
    )
    return catalog.join(statistics, "column_no").drop("column_no")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _as_text(value: Column, data_type: DataType) -> Column:
    # Adding zero normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
    return (value + 0 if isinstance(data_type, DoubleType | FloatType) else value).cast(
        "string"
    )
