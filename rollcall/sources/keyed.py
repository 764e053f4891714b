"""Key lookups on large tables without a full scan.

Tables are written sorted by key, with small Parquet pages and a Bloom filter on the key. A small
batch pushes its keys down to the scan, where row group and page statistics skip irrelevant data
and the Bloom filters rule out new keys. A larger batch pushes down only its lowest and highest
keys, plus a range predicate for the rest. If ids increase over time, it therefore reads only the
recent end of the table and the pages of a few older rows. Of the scanned rows, only those passing
a Bloom filter of the batch's keys are shuffled. All strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    expr,
    spark_partition_id,
)

from rollcall.functions.names import quoted
from rollcall.operators.sketches import KeyFilter
from rollcall.operators.skew import input_bytes, salted_join
from rollcall.session import materialize, setting

# A table below this size is read by a single task, so data skipping has no benefit.
SMALL_TABLE_BYTES = 16 * 2**20
MAX_PUSHED_KEYS = 10_000
MAX_SCATTERED_KEYS = 1_000
# Keys pushed down from each end of a large batch. Few enough to be cheap even on a full scan.
OUTERMOST_KEYS = 1_000

# Above this threshold, Parquet reduces an IN list to a min/max check, which skips very little.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_FILTER = 100
_ROWS_PER_PAGE = 1_000
_ROW_GROUP_BYTES = 32 * 2**20
_NULL = "NULL"


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort rows by key for writing. The input partition id breaks ties to split up hot keys."""
    if input_bytes(df) < SMALL_TABLE_BYTES:
        return df.sortWithinPartitions(key)
    repartitioned_df = df.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(key, "_origin")
    return repartitioned_df.drop("_origin").sortWithinPartitions(key)


def index_options(key: str) -> dict[str, str]:
    """Return Parquet write options that enable efficient lookups on data sorted by ``key``."""
    return {
        "parquet.block.size": str(_ROW_GROUP_BYTES),
        "parquet.page.row.count.limit": str(_ROWS_PER_PAGE),
        f"parquet.enable.dictionary#{key}": "false",
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


class KeyProbe:
    """Look up a batch's keys in tables sorted by key. Nulls are included only if ``with_null``.

    If the keys are ``scattered`` across the table, they are pushed down only when there are few.
    Many scattered keys touch most pages, so an IN list or range predicate costs more than it saves.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        key: str,
        with_null: bool = False,
        scattered: bool = False,
    ):
        self.key = key
        self._scattered = scattered
        self._keys = (
            batch_df.select(key).where(col(key).isNotNull() | with_null).distinct()
        )
        self._count: int | None = None

    def rows_in(self, table_df: DataFrame, ordered: bool = True) -> DataFrame:
        """Return rows matching a non-null key. Pass ``ordered=False`` if not sorted by key."""
        candidates_df = self.narrow(table_df, ordered)
        return salted_join(candidates_df, self._keys, self.key, "left_semi").select(
            *table_df.columns
        )

    def narrow(self, table_df: DataFrame, ordered: bool = True) -> DataFrame:
        """Prefilter to a superset of the matching rows without shuffling the full table."""
        if input_bytes(table_df) < SMALL_TABLE_BYTES:
            return table_df
        if self._count is None:
            # Materialize the keys once, as the IN list, range, Bloom filter and join all use them.
            self._keys = materialize(self._keys)
            self._count = self._keys.count()
        if ordered and self._listed is not None:
            candidates_df = table_df.where(self._listed).hint("rebalance")
        else:
            scan_df = (
                table_df.where(self._spanned)
                if ordered and not self._scattered
                else table_df
            )
            if not self._filter.can_broadcast:
                return scan_df
            candidates_df = self._filter.passing(scan_df)
        with setting(
            table_df.sparkSession, _IN_FILTER_THRESHOLD_CONF, str(_KEYS_PER_IN_FILTER)
        ):
            return materialize(candidates_df)

    @cached_property
    def _listed(self) -> Column | None:
        """Pushdown predicate listing every key, or ``None`` if there are too many."""
        if self._count > (MAX_SCATTERED_KEYS if self._scattered else MAX_PUSHED_KEYS):
            return None
        return self._any_of(_list_tests(self._as_sql(self._keys, MAX_PUSHED_KEYS)))

    @cached_property
    def _spanned(self) -> Column:
        """Pushdown predicate for any number of keys: a range, plus IN lists for keys outside it."""
        lowest_keys, highest_keys = (
            self._as_sql(self._keys.orderBy(sort_order(self.key)), OUTERMOST_KEYS + 1)
            for sort_order in (asc_nulls_first, desc_nulls_last)
        )
        key = col(quoted(self.key))
        in_range = key.between(expr(lowest_keys[-1]), expr(highest_keys[-1]))
        return in_range | self._any_of(_list_tests(lowest_keys + highest_keys))

    def _as_sql(self, keys_df: DataFrame, max_keys: int) -> list[str]:
        # A SQL string takes one JVM call instead of one per key, and hex needs no escaping.
        ((_, key_type),) = keys_df.dtypes
        hex_rows = (
            keys_df.limit(max_keys)
            .select(F.hex(col(self.key).cast("string")))
            .collect()
        )
        return [
            _NULL if hex_key is None else f"CAST(string(X'{hex_key}') AS {key_type})"
            for (hex_key,) in hex_rows
        ]

    def _any_of(self, predicates: Sequence[str]) -> Column:
        return expr(
            " OR ".join(f"{quoted(self.key)} {predicate}" for predicate in predicates)
            or "false"
        )

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(self._keys, [self.key])


def _list_tests(values: Sequence[str]) -> list[str]:
    non_null = [value for value in values if value != _NULL]
    chunks = (
        non_null[i : i + _KEYS_PER_IN_FILTER]
        for i in range(0, len(non_null), _KEYS_PER_IN_FILTER)
    )
    return [f"IN ({', '.join(chunk)})" for chunk in chunks] + ["IS NULL"] * (
        _NULL in values
    )


def build_key_filter(
    table_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> KeyFilter | None:
    """Build a Bloom filter of the updated keys.

    Return ``None`` if the table is too small to benefit or the filter is too large to broadcast.
    """
    if input_bytes(table_df) < SMALL_TABLE_BYTES:
        return None
    key_filter = KeyFilter.of(updates_df, keys)
    return key_filter if key_filter.can_broadcast else None


def split_by_key_filter(
    table_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Split a table into definitely unchanged and possibly updated rows, without a shuffle.

    Return ``(None, table_df)`` if the table is too small to benefit or there are too many updates.
    """
    if key_filter := build_key_filter(table_df, updates_df, keys):
        # Materialize the few candidate rows, as they are sampled and joined more than once.
        return key_filter.failing(table_df), materialize(key_filter.passing(table_df))
    return None, table_df
