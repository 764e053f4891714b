"""Deduplicate and compare rows by key. Each key is partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in the same order."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def deduplicate_by_key(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per non-null key: the first in ascending order of ``columns``, nulls last.

    The source enforces no primary keys, so this resolves duplicate ids the same way in every job.
    ``columns`` defaults to all non-key columns. Passing only the leading ones gives the same values
    for those and avoids reading the rest.
    """
    columns = columns or [name for name in df.columns if name != key]
    sort_key = struct(
        *(
            field
            for name in columns
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(sort_key).alias("least"))
        .select(key, *(col("least")[name].alias(name) for name in columns))
    )


def min_value_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the minimum of ``column`` per non-null key, omitting keys with only null values."""
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(column).alias(column))
        .where(col(column).isNotNull())
    )


def assign_surrogate_keys(values: DataFrame) -> DataFrame:
    """Assign an order-preserving ``number`` to each distinct non-null value of a single column.

    These surrogate keys are not consecutive. They replace long ids in shuffle-heavy jobs.
    """
    sorted_values = values.dropna().distinct().orderBy(*values.columns)
    return materialize(
        sorted_values.withColumn("number", monotonically_increasing_id())
    )


def replace_with_surrogate_keys(
    df: DataFrame, key_mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace a column's values using a mapping from ``assign_surrogate_keys``, keeping nulls."""
    key = key_mapping.columns[0]
    joined = salted_join(df, key_mapping, key, hot=hot_keys)
    return joined.withColumn(key, col("number")).select(*df.columns)


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys, using null-safe equality.

    Returns the keys and the structs ``old`` and ``new`` of the non-key columns. A struct is null
    where the key is missing from its side.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        return df.select(
            *(col(k).alias(f"{side}_{k}") for k in keys), values.alias(side)
        )

    join_condition: list[Column] = [
        col(f"old_{k}").eqNullSafe(col(f"new_{k}")) for k in keys
    ]
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), join_condition, "full")
        .select(
            *(coalesce(f"old_{k}", f"new_{k}").alias(k) for k in keys), "old", "new"
        )
    )


def merge_counts(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum counts across DataFrames by key. Null keys match, and missing counts default to 0."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, True), dfs)
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
