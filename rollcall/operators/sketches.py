"""Sketches and Bloom filters for approximate queries, sized independently of the rows queried."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from rollcall.functions.names import quoted
from rollcall.session import intermediate_scope, materialize

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

_TRACKED_KEYS_PER_REPORTED = 40

_SKETCH_GROUPS = 256

# Four keys per 64-bit word, each setting six bits, give a false positive rate of about 1 in 250.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 6
_BLOOM_WORDS_PER_ROW = 32
# At about 320 bytes per row, this keeps a broadcast filter under 128 MB.
_BLOOM_ROWS_TO_BROADCAST = 400_000

# A single key hash, ``_bits``, gives both the word index within the filter row and the bit mask.
_BLOOM_WORD = (
    f"int(pmod(shiftright(_bits, {6 * _BLOOM_BITS_PER_KEY}), {_BLOOM_WORDS_PER_ROW}))"
)
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
    for i in range(_BLOOM_BITS_PER_KEY)
)
_BLOOM_MIGHT_CONTAIN = (
    f"((~coalesce(get(_words, {_BLOOM_WORD}), 0L) & ({_BLOOM_MASK})) = 0)"
)


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings, which the sketch would skip, are counted.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_REGISTER_BITS)


def distinct_estimate(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and estimate their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find non-null values with at least ``min_share`` of a column, using a frequent-items sketch.

    The estimation error is well under a quarter of ``min_share``. Every value at or above the
    threshold is returned, and none below half of it. Partial sketches are merged in two stages so
    that no single task receives them all.
    """
    top_k = int(2 / min_share)
    max_tracked = lit(top_k * _TRACKED_KEYS_PER_REPORTED)
    sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_items = call_function("approx_top_k_estimate", merged, lit(top_k))
    return (
        df.where(col(column).isNotNull())
        .select(column, (spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top"), "total_rows")
        .where(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(
            col("item").alias("key_value"),
            "total_rows",
            col("count").alias("estimated_rows"),
        )
    )


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter using two bytes per key, stored as a table with one block per row.

    There are no false negatives, even for null keys, and the false positive rate is about 1 in 250.
    Probing joins each key to its block, so the input is scanned once regardless of filter size.
    """

    keys: Sequence[str]
    rows: int
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyFilter:
        num_blocks = df.count() // (_BLOOM_KEYS_PER_WORD * _BLOOM_WORDS_PER_ROW) + 1
        hashed = df.selectExpr(*_bloom_hashes(keys, num_blocks))
        masks = hashed.selectExpr(
            "_row", f"{_BLOOM_WORD} AS word", f"{_BLOOM_MASK} AS mask"
        )
        words = [
            bit_or(when(col("word") == i, col("mask")))
            for i in range(_BLOOM_WORDS_PER_ROW)
        ]
        filter_df = masks.groupBy("_row").agg(array(*words).alias("_words"))
        return cls(keys, num_blocks, materialize(filter_df))

    @property
    def can_broadcast(self) -> bool:
        """Whether the filter fits in a broadcast. If not, probing shuffles: pass one row per key."""
        return self.rows <= _BLOOM_ROWS_TO_BROADCAST

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(df, True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, False)

    def probe_sql(self, input_query: str, filter_query: str, keep_matches: bool) -> str:
        """Build the SQL equivalent of ``passing`` or ``failing`` from input and filter queries."""
        hashes = ", ".join(_bloom_hashes(self.keys, self.rows))
        hint = "/*+ BROADCAST(known) */" if self.can_broadcast else ""
        return f"""
            SELECT {hint} * EXCEPT (_row, _bits, _words)
            FROM (SELECT *, {hashes} FROM ({input_query})) LEFT JOIN ({filter_query}) known USING (_row)
            WHERE {_BLOOM_MIGHT_CONTAIN} = {keep_matches}
        """

    def _probe(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        # Hash before the join, since Spark re-evaluates an expression for each use in a predicate.
        hashed = df.selectExpr("*", *_bloom_hashes(self.keys, self.rows))
        filter_df = broadcast(self.table) if self.can_broadcast else self.table
        probed = hashed.join(filter_df, "_row", "left").where(
            f"{_BLOOM_MIGHT_CONTAIN} = {keep_matches}"
        )
        return probed.drop("_row", "_bits", "_words")


def _bloom_hashes(keys: Sequence[str], num_blocks: int) -> list[str]:
    """Return SQL expressions for a key's block index (``_row``) and in-block hash (``_bits``)."""
    keys_sql = ", ".join(map(quoted, keys))
    return [
        f"pmod(xxhash64({keys_sql}), {num_blocks}) AS _row",
        f"xxhash64('bits', {keys_sql}) AS _bits",
    ]


def count_missing_keys(children: DataFrame, parent_filter: KeyFilter) -> DataFrame:
    """Return the ``row_count`` of each child key rejected by ``parent_filter``, in a single scan.

    A broadcast filter is probed during the scan, so only missing keys are shuffled. A larger filter
    is co-partitioned with the per-key child counts. Both strategies give the same result.
    """

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*parent_filter.keys).agg(count("*").alias("row_count"))

    if parent_filter.can_broadcast:
        return count_by_key(parent_filter.failing(children))
    return parent_filter.failing(count_by_key(children))


def find_definite_orphans(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return the ``row_count`` of each non-null child key definitely missing from ``parents``.

    Uses a Bloom filter: existing keys are never reported, but about 1 in 250 orphan keys is missed.
    """
    has_key = col(key).isNotNull()
    with intermediate_scope(parents.sparkSession):
        parent_filter = KeyFilter.of(parents.where(has_key), [key])
        return materialize(
            count_missing_keys(children.where(has_key).select(key), parent_filter),
            lasting=True,
        )
