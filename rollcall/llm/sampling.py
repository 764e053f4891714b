"""Seeded document ordering for bounded training samples and running totals over large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from rollcall.llm.columns import text_or_empty
from rollcall.operators.skew import shuffle_partitions

_LANES_PER_PARTITION = 8
_MIN_EXAMPLES = 8


def random_sort_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on ``doc_id`` and the seed."""
    return xxhash64("doc_id", lit(seed))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a seeded sample of labelled documents as ``doc_id``, full ``text`` and ``label``.

    The sample has at most ``max_examples`` rows and ``max_bytes`` of text, and excludes texts
    larger than an eighth of ``max_bytes``. ``labels`` has ``doc_id`` and ``label``; labels other
    than 0 and 1 are ignored, and a document with several labels gets the minimum. Only the sampled
    texts are shuffled.
    """
    valid_labels = labels.where(col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("label").cast("int").alias("label"))
    sizes = documents.groupBy("doc_id").agg(
        F.max(octet_length(text_or_empty())).alias("size")
    )
    sort_keys = [random_sort_key(seed), col("doc_id")]
    sampled_labels = (
        sizes.where(col("size") <= max_bytes // _MIN_EXAMPLES)
        .join(valid_labels, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("so_far", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(col("so_far") <= max_bytes)
        .select("doc_id", "label")
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def with_preceding_weight(
    df: DataFrame,
    group_key: str,
    weight: Column,
    seed: int,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``: each group's exclusive running sum of weights in ``random_sort_key`` order.

    Each group is split into buckets (lanes) by the leading bits of the sort key. Each bucket is
    summed separately and offset by the totals of earlier buckets, so no task processes a whole
    group. The result is independent of the bucket count. The ``group_key`` column must not contain
    nulls, and ``df`` is read twice.
    """
    bucket_bits = (_LANES_PER_PARTITION * shuffle_partitions(df)).bit_length()
    bucketed = df.withColumns(
        {
            "_lane": shiftright(random_sort_key(seed), 64 - bucket_bits),
            "_weight": weight,
        }
    )

    def sum_preceding(partition_keys: list[str], *sort_keys: Column | str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_weight")

    bucket_totals = bucketed.groupBy(group_key, "_lane").agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = bucket_totals.select(
        group_key, "_lane", sum_preceding([group_key], "_lane").alias("_offset")
    )
    offset_in_bucket = sum_preceding(
        [group_key, "_lane"], random_sort_key(seed), "doc_id", *tie_breakers
    )
    joined = bucketed.join(offsets, [group_key, "_lane"]).withColumn(
        "before", col("_offset") + offset_in_bucket
    )
    return joined.drop("_lane", "_weight", "_offset")
