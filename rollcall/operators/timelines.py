"""Skew-resistant window functions over each key's ordered rows.

Regular keys use a standard window. Rows with hot keys are range-partitioned into slices; the window
runs within each slice, and a one-row summary per slice carries the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rollcall.operators.skew import HotKeys, Key, key_columns
from rollcall.session import materialize

_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by non-null ``keys`` and sorted by ``order``, nulls first.

    Ties in ``order`` are resolved nondeterministically, so tied rows must be interchangeable.
    """

    keys: list[str]
    order: list[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Key, order: Sequence[str], hot: HotKeys | None = None
    ) -> Timelines:
        keys, order = key_columns(key), list(order)
        hot = HotKeys.of(df, key) if hot is None else hot
        if not hot:
            return cls(keys, order, df)
        # Break ties by input partition id so that even large runs of duplicates can be split. Range
        # boundaries are sampled, so materialize the slices to keep them stable.
        sliced = materialize(
            df.where(hot.include(key))
            .withColumn(_SLICE, spark_partition_id())
            .repartitionByRange(*keys, *order, _SLICE)
            .withColumn(_SLICE, spark_partition_id())
        )
        return cls(keys, order, df.where(~hot.include(key)), sliced)

    def previous(self, output_col: str, value: Column) -> Timelines:
        """Add the last non-null ``value`` among the key's preceding rows."""
        sort_key = when(value.isNotNull(), struct(*self.order))
        return self._add(
            output_col, value, _last_preceding, max_by(value, sort_key), coalesce
        )

    def following(self, output_col: str, value: Column) -> Timelines:
        """Add the ``value`` of the key's next row. It may be null only in a key's first row."""
        return self._add(
            output_col, value, _lead, min_by(value, struct(*self.order)), coalesce
        )

    def total_before(self, output_col: str, value: Column) -> Timelines:
        """Add the running sum of ``value`` over the key's preceding rows, or 0 if there are none."""
        return self._add(
            output_col, value, _sum_preceding, F.sum(value), Column.__add__
        )

    def where(self, condition: Column) -> Timelines:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_columns(self, columns: dict[str, Column]) -> Timelines:
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced)

    def stored(self) -> Timelines:
        """Materialize the rows so that downstream steps do not recompute them."""
        sliced = None if self.sliced is None else materialize(self.sliced)
        return replace(self, whole=materialize(self.whole), sliced=sliced)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def _add(
        self,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_summary: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Timelines:
        key_window = Window.partitionBy(*self.keys)
        unsliced = self.whole.withColumn(
            output_col, window_fn(value, key_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        # Slices are contiguous ranges, so the summary count is at most hot keys plus slices.
        slice_key = [*self.keys, _SLICE]
        carryover = materialize(
            self.sliced.groupBy(*slice_key)
            .agg(slice_summary.alias(_CARRIED))
            .withColumn(_CARRIED, window_fn(col(_CARRIED), key_window.orderBy(_SLICE)))
        )
        sliced = (
            self.sliced.withColumn(
                output_col,
                window_fn(value, Window.partitionBy(*slice_key).orderBy(*self.order)),
            )
            .join(broadcast(carryover), slice_key)
            .withColumn(output_col, combine_fn(col(output_col), col(_CARRIED)))
            .drop(_CARRIED)
        )
        return replace(self, whole=unsliced, sliced=sliced)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    The match is returned in the struct ``output_col``, which is null if there is no match or the
    key is null. Right rows with equal times are ordered by ``tiebreak_col``, and null times sort
    first. Both sides are unioned and sorted once, which avoids generating candidate pairs.
    """
    tagged_right = right.where(col(key).isNotNull()).select(
        key,
        time_col,
        lit(False).alias("_is_left"),
        col(tiebreak_col).alias("_tiebreak"),
        struct(*right.columns).alias("_offered"),
    )
    tagged_left = left.where(col(key).isNotNull()).withColumn("_is_left", lit(True))
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    matched = (
        Timelines.of(combined, key, [time_col, "_is_left", "_tiebreak"], hot)
        .previous(output_col, col("_offered"))
        .rows()
        .where("_is_left")
        .select(*left.columns, output_col)
    )
    return matched.unionByName(left.where(col(key).isNull()), allowMissingColumns=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_preceding(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_rows(window))


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_rows(window)), lit(0))


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)
