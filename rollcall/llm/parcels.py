"""Shuffle many small items as packed rows: one row of arrays per producer and destination bucket.

Packing avoids per-row overhead, so each item costs only a few bytes. Spark still handles
partitioning, shuffling and retries, and passes each bucket to a single function call.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.arrays import to_list_array, find_run_offsets
from rollcall.operators.skew import shuffle_partitions

_MOST_TASKS = 2**15


def choose_bucket_count(df: DataFrame, total_size: float, bucket_size: int) -> int:
    """Return a bucket count large enough to hold ``total_size`` and keep the cluster busy.

    The count is prime, so that IDs with a round-number stride are still distributed evenly.
    """
    min_buckets = max(2, shuffle_partitions(df), math.ceil(total_size / bucket_size))
    return next(
        n
        for n in itertools.count(min_buckets)
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Pack ``columns`` into one row of arrays per ``bucket``, preserving order within a bucket."""
    downcast_ids = bucket.astype(np.min_scalar_type(int(bucket.max(initial=0))))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = find_run_offsets(downcast_ids[order])
    arrays = {
        name: to_list_array(column.take(order), offsets)
        for name, column in columns.items()
    }
    return pa.table({"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **arrays})


def unpack_column(packed: pa.Table, name: str) -> pa.Array:
    """Flatten a packed column into a single array of items."""
    return packed[name].combine_chunks().flatten()


def unpack_to_numpy(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [unpack_column(packed, name).to_numpy() for name in names]


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``func`` once per ``bucket`` with all of that bucket's rows."""
    return df.groupBy("bucket").applyInArrow(lambda table: func(table), schema)


def repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Put each ``bucket`` in its own partition, or spread buckets evenly if there are too many.

    Hash partitioning would give some tasks several buckets and others none. A task with one bucket
    also reads all its input before writing, so its worker socket never fills in both directions.
    """
    return df.repartitionById(min(buckets, _MOST_TASKS), "bucket")


def apply_batches_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, streaming its input and output as record batches."""

    # Spark selects the iterator API based on these type hints.
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return df.groupBy(*keys).applyInArrow(process_batches, schema)


def cogroup_by_bucket(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``bucket`` and apply ``func`` to each pair of groups."""
    cogrouped = left.groupBy("bucket").cogroup(right.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
