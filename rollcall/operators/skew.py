"""Salted joins that preserve parallelism when join keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
A side that was just deduplicated on the join key does not, and that is the usual case here.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rollcall.session import setting

HOT_KEY_ROWS = "spark.rollcall.hotKeyRows"
# Compressed input expands to about ten times this size when sorted or grouped.
TASK_BYTES = 16 * 2**20

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_ROW = 48
_MAX_HOT_KEYS = 1_000
_SALT = "_salt"

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLED_PER_INPUT_BYTE = 4
_MAX_SHUFFLE_PARTITIONS = 2**15

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of keys with too many rows for one task.

    Hot keys affect partitioning but never results, so only the 1,000 most frequent are tracked.
    Any other key accounts for at most about 0.1% of the rows.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: Key) -> HotKeys:
        """Detect the hot values of a key, including null, from a sample of ``rows``."""
        return cls.of_each(rows, key)[0]

    @classmethod
    def of_each(cls, rows: DataFrame, *keys: Key) -> list[HotKeys]:
        """Detect the hot values of each key from a single sample."""
        threshold = get_hot_key_threshold(rows.sparkSession)
        # Skip sampling if the whole input is below the hot key threshold, as it fits in one task.
        if not keys or input_bytes(rows) < threshold * _BYTES_PER_ROW:
            return [cls() for _ in keys]
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hashes = array(*(xxhash64(*key_columns(key)) for key in keys))
        top_keys = (
            rows.sample(fraction, seed=0)
            .select(posexplode(hashes).alias("key_no", "hash"))
            .groupBy("key_no", "hash")
            .count()
            .where(col("count") >= threshold * fraction)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        return [
            cls(tuple(r.hash for r in top_keys if r.key_no == i))
            for i in range(len(keys))
        ]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: Key) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*key_columns(key)).isin(*self.hashes)

    def salt(self, facts: DataFrame, key: Key) -> DataFrame:
        """Salt the fact rows of hot keys, using as many salt values as shuffle partitions."""
        if not self:
            return facts
        # Unlike a random number, the partition id is stable across task retries. Unlike a row
        # hash, it also distributes exact duplicates.
        salt = spark_partition_id() % shuffle_partitions(facts)
        return facts.withColumn(_SALT, when(self.include(key), salt).otherwise(0))

    def repeat(self, dimension: DataFrame, key: Key) -> DataFrame:
        """Replicate dimension rows once per salt value, for hot keys only."""
        if not self:
            return dimension
        max_salt = when(self.include(key), shuffle_partitions(dimension) - 1).otherwise(
            0
        )
        return dimension.withColumn(_SALT, explode(sequence(lit(0), max_salt)))

    def join_columns(self, key: Key) -> list[str]:
        """Return the join keys for salted facts and the replicated dimension."""
        return key_columns(key) + ([_SALT] if self else [])


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Key,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per key: inner, left, left_semi or left_anti.

    Hot keys are salted; all other rows are joined normally. Pass ``hot`` when ``facts`` is
    expensive to compute and its hot keys can be detected from an upstream table.
    """
    hot = HotKeys.of(facts, key) if hot is None else hot
    joined = hot.salt(facts, key).join(
        hot.repeat(dimension, key), hot.join_columns(key), how
    )
    return joined.drop(_SALT) if hot else joined


def flag_existing_keys(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``parents``, which may have duplicates."""
    parent_keys = parents.select(key).distinct().withColumn(flag_col, lit(True))
    return salted_join(facts, parent_keys, key, hot=hot).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger ``inputs`` produce more tasks, not larger ones.

    Spark's defaults suit tasks that stream rows rather than buffer them. Shuffles start with many
    partitions, which are coalesced up to ``TASK_BYTES``. Stricter session settings are preserved.
    """
    spark = inputs[0].sparkSession
    total_bytes = sum(map(input_bytes, inputs))
    with ExitStack() as stack:
        if total_bytes > TASK_BYTES:
            overrides = {
                name: min(_get_conf_bytes(spark, name), TASK_BYTES)
                for name in _PARTITION_SIZE_CONFS
            }
            current_partitions = int(
                spark.conf.get(_INITIAL_PARTITIONS_CONF)
                or shuffle_partitions(inputs[0])
            )
            required_partitions = min(
                _SHUFFLED_PER_INPUT_BYTE * total_bytes // TASK_BYTES,
                _MAX_SHUFFLE_PARTITIONS,
            )
            for name, value in {
                **overrides,
                _INITIAL_PARTITIONS_CONF: max(current_partitions, required_partitions),
            }.items():
                stack.enter_context(setting(spark, name, str(value)))
        yield


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle if co-partitioned on a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured row threshold, or a default capped at Spark's skew join threshold."""
    skew_threshold_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    skew_threshold_rows = skew_threshold_bytes // _BYTES_PER_ROW
    return max(
        2,
        int(
            spark.conf.get(
                HOT_KEY_ROWS, str(min(_DEFAULT_HOT_KEY_ROWS, skew_threshold_rows))
            )
        ),
    )


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return java_utils.byteStringAsBytes(spark.conf.get(name))


def input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the sources of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
