import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rollcall.llm.parcels import repartition_by_bucket, apply_batches_per_group
from tests.support import get_physical_plan

BUCKETS = 11


@pytest.mark.parametrize(
    "most_tasks, shares", [(BUCKETS, [1] * BUCKETS), (4, [2, 3, 3, 3])]
)
def test_buckets_are_partitioned_evenly_in_one_shuffle(
    spark, monkeypatch, most_tasks, shares
):
    monkeypatch.setattr("rollcall.llm.parcels._MOST_TASKS", most_tasks)
    df = spark.range(10 * BUCKETS).select(
        (col("id") % BUCKETS).cast("int").alias("bucket")
    )
    repartitioned = repartition_by_bucket(df, BUCKETS)
    result = apply_batches_per_group(
        repartitioned, ["bucket"], lambda batches: batches, "bucket int"
    )
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(result))) == 1

    row_counts = Counter(
        map(tuple, result.select(spark_partition_id(), "bucket").collect())
    )
    assert list(row_counts.values()) == [10] * BUCKETS
    assert (
        sorted(Counter(partition_id for partition_id, _ in row_counts).values())
        == shares
    )
