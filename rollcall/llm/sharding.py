"""Size-balanced sharding that keeps identical texts in the same shard.

Documents are grouped and ordered by text hash, and each shard is a contiguous hash range.
A binary search with a greedy feasibility check minimizes the byte size of the largest shard.

To avoid collecting every group, the search runs on a histogram of the hashes and solves a relaxed
problem in which a bin with multiple groups can be split anywhere. Bins that contain a split point
are refined by another aggregation until all split points fall on bin edges. That solution is
feasible, and because it is optimal for the relaxed problem, it is optimal for the original too.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rollcall.functions.names import make_unique_column_name
from rollcall.llm.columns import text_or_empty
from rollcall.llm.sampling import with_preceding_weight
from rollcall.session import materialize

_KEY_BITS = 63
_HISTOGRAM_BITS = 16


class HistogramBin(NamedTuple):
    """Key range and total size of the groups whose keys differ only in the low ``free_bits``."""

    first: int
    last: int
    size: int
    free_bits: int


class KeyHistogram:
    """Cumulative size histogram for choosing split points. Single-key bins cannot be split."""

    def __init__(self, bins: Sequence[HistogramBin]):
        self.bars = bins
        self.edges = [0, *accumulate(bin_.size for bin_ in bins)]
        self.total = self.edges[-1]

    def floor(self, position: int) -> int:
        """Return the last valid split point at or before ``position``."""
        if position >= self.total:
            return self.total
        idx = bisect_right(self.edges, position) - 1
        return (
            self.edges[idx] if self.bars[idx].first == self.bars[idx].last else position
        )

    def ceiling(self, position: int) -> int:
        """Return the first valid split point at or after ``position``."""
        if position <= 0:
            return 0
        idx = bisect_left(self.edges, position) - 1
        return (
            self.edges[idx + 1]
            if self.bars[idx].first == self.bars[idx].last
            else position
        )

    def least_capacity(self, num_shards: int) -> int:
        """Return the minimum shard capacity at which greedy packing fits all the data."""

        def is_feasible(capacity: int) -> bool:
            position = 0
            for _ in range(num_shards):
                position = self.floor(position + capacity)
            return position == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return the end position of every shard except the last.

        Each split divides the remaining data as evenly as the minimum capacity allows. Splitting
        greedily would leave all the slack in the last shard.
        """
        capacity = self.least_capacity(num_shards)
        lower_bounds = [self.total]
        for _ in range(num_shards - 1):
            lower_bounds.append(self.ceiling(lower_bounds[-1] - capacity))
        splits = [0]
        for remaining in range(num_shards, 1, -1):
            start = splits[-1]
            target = start - (start - self.total) // remaining
            before = self.floor(target)
            after = self.ceiling(target)
            nearest = (
                before
                if before > start and target - before <= after - target
                else after
            )
            splits.append(
                min(
                    max(nearest, lower_bounds[remaining - 1]),
                    self.floor(start + capacity),
                )
            )
        return splits[1:]

    def bar_around(self, position: int) -> HistogramBin | None:
        """Return the bin that contains ``position``, or None if it falls on a bin edge."""
        idx = bisect_left(self.edges, position)
        return None if self.edges[idx] == position else self.bars[idx - 1]


def find_minimax_boundaries(sizes_df: DataFrame, num_shards: int) -> list[int]:
    """Return the maximum ``group_key`` of every shard but the last, or -1 for leading empty shards.

    ``sizes_df`` must have a non-negative ``group_key`` and a positive ``size``. Each pass collects
    at most 65,536 bins to the driver, or 16 per shard if that is more.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    step_bits = max(4, _HISTOGRAM_BITS - num_shards.bit_length())
    bins: list[HistogramBin] = []
    to_refine = {HistogramBin(0, 2**_KEY_BITS - 1, 0, _KEY_BITS)}
    while to_refine:
        bins = sorted(
            [bin_ for bin_ in bins if bin_ not in to_refine]
            + _split(sizes_df, to_refine, step_bits)
        )
        histogram = KeyHistogram(bins)
        splits = histogram.cuts(num_shards)
        to_refine = {bin_ for bin_ in map(histogram.bar_around, splits) if bin_}
    return [
        bins[bisect_left(histogram.edges, split) - 1].last if split else -1
        for split in splits
    ]


def _split(
    sizes_df: DataFrame, bins: set[HistogramBin], step_bits: int
) -> list[HistogramBin]:
    """Subdivide ``bins`` by the next ``step_bits`` bits of the key."""
    key = col("group_key")
    prefixes_by_bits = defaultdict(list)
    for bin_ in bins:
        prefixes_by_bits[bin_.free_bits].append(bin_.first >> bin_.free_bits)
    free_bits_cases = [
        when(shiftright(key, bits).isin(prefixes), max(0, bits - step_bits))
        for bits, prefixes in prefixes_by_bits.items()
    ]
    matched_df = sizes_df.withColumn("free_bits", coalesce(*free_bits_cases)).where(
        "free_bits IS NOT NULL"
    )
    grouped = matched_df.groupBy("free_bits", expr("shiftright(group_key, free_bits)"))
    bins_df = grouped.agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.sum("size").alias("size")
    )
    return [
        HistogramBin(*row) for row in bins_df.select(*HistogramBin._fields).collect()
    ]


def _build_sharding_columns() -> dict[str, Column]:
    return {
        "size": octet_length(text_or_empty()).cast("long") + 1,
        "group_key": shiftrightunsigned(xxhash64(text_or_empty()), 1),
    }


def _shard(boundaries: Sequence[int], key_col: str = "group_key") -> Column:
    """Build a binary search expression for the shard id: the number of boundaries below the key."""

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_lower_half = col(key_col) <= boundaries[mid]
        return when(in_lower_half, build_search_expr(low, mid)).otherwise(
            build_search_expr(mid + 1, high)
        )

    return build_search_expr(0, len(boundaries))


def assign_shards(
    documents: DataFrame, num_shards: int, *, seed: int = 0, keep: Sequence[Column] = ()
) -> DataFrame:
    """Assign each document a shard and a slot within that shard.

    Returns ``doc_id``, ``size``, ``group_key``, ``shard``, ``slot`` and the ``keep`` columns.
    ``size`` is the text's UTF-8 byte length plus one for a separator. Identical texts share a
    shard, and null is treated as empty. Slots are consecutive from 0 in a seeded random order, so
    duplicate texts are spread out. Duplicate rows each get a slot. Shards may be empty if there
    are fewer groups than shards or one group is oversized. The text column is not shuffled.
    """
    sharding_cols = [
        column.alias(name) for name, column in _build_sharding_columns().items()
    ]
    sizes_df = materialize(
        documents.select("doc_id", *sharding_cols, *keep), lasting=True
    )
    sharded_df = sizes_df.withColumn(
        "shard", _shard(find_minimax_boundaries(sizes_df, num_shards))
    )
    numbered_df = with_preceding_weight(
        sharded_df, "shard", lit(1).cast("long"), seed, ["group_key"]
    )
    return numbered_df.select(*sharded_df.columns, col("before").alias("slot"))


def write_shards(documents: DataFrame, num_shards: int, path: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard``."""
    sharding_cols = _build_sharding_columns()
    sizes_df = materialize(
        documents.select(*(c.alias(name) for name, c in sharding_cols.items()))
    )
    key_col = make_unique_column_name(documents, "group_key")
    keyed_df = documents.withColumn(key_col, sharding_cols["group_key"])
    sharded_df = keyed_df.withColumn(
        "shard", _shard(find_minimax_boundaries(sizes_df, num_shards), key_col)
    ).drop(key_col)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
