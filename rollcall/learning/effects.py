"""Decompose acceptance rates into event effects and member effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, xxhash64

from rollcall.operators.skew import (
    get_hot_key_threshold,
    allow_copartitioned_joins,
    salted_join,
    shuffle_partitions,
)
from rollcall.plans.answers import EVENT_MEMBER_KEY, filter_valid_invitations
from rollcall.plans.staging import ACCEPTED, Staged
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store

_PASSES_PER_CHECKPOINT = 2
_PAIRS_PER_TASK = 50_000
_BLOCKS_PER_TASK = 64


def partition_pairs_into_blocks(rsvps: DataFrame) -> tuple[DataFrame, int]:
    """Return invited event-member pairs with ``outcome`` and ``block``, and a partition count.

    Events with the same minimum member hash (MinHash) share a block. This tends to co-locate events
    with similar members, so each member's pairs span few blocks. A group of events too large for
    one task is spread over all blocks. Block assignment does not affect the results.
    """
    spark = rsvps.sparkSession
    invitations = filter_valid_invitations(rsvps)
    min_hash = F.min(xxhash64("membership_id")).alias("home")
    events = materialize(
        invitations.groupBy("event_id").agg(min_hash, count("*").alias("rows"))
    )
    num_rows = events.agg(F.sum("rows")).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(
        shuffle_partitions(rsvps), max(parallelism, num_rows // _PAIRS_PER_TASK)
    )

    group_sizes = events.groupBy("home").agg(F.sum("rows").alias("rows"))
    unskewed = salted_join(
        events,
        group_sizes.where(col("rows") <= get_hot_key_threshold(spark)),
        "home",
        "left_semi",
    )
    assigned = salted_join(invitations, unskewed.drop("rows"), "event_id")
    block = pmod(
        coalesce("home", xxhash64(*EVENT_MEMBER_KEY)),
        lit(num_partitions * _BLOCKS_PER_TASK),
    )
    is_accepted = (col("rsvp_status_code") == ACCEPTED).cast("int")
    return (
        assigned.groupBy(*EVENT_MEMBER_KEY, block.alias("block")).agg(
            F.max(is_accepted).alias("outcome")
        ),
        num_partitions,
    )


def adjust_attendance(
    rsvps: DataFrame, passes: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each event's acceptance rate, both raw and adjusted for member effects.

    Acceptance is modelled as the global rate plus a member effect plus an event effect. Each pass
    fits the member effects to the residuals of the event effects, and then the reverse.
    ``shrinkage`` is the pseudo-count that regularizes each effect towards 0.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    # Partition the pairs once, so each pass shuffles only one sum and one effect per key and block.
    pairs, num_partitions = partition_pairs_into_blocks(rsvps)
    pairs = (
        pairs.repartition(num_partitions, "block")
        .sortWithinPartitions("event_id", "block")
        .persist()
    )

    def fit_effects(df: DataFrame, key: str) -> DataFrame:
        """Return each key's statistics once per block. The block count bounds the window size."""
        partial_sums = df.groupBy(key, "block").agg(
            count("*").alias("pairs"),
            F.sum("outcome").alias("accepts"),
            F.sum(col("outcome") - global_rate - col("effect")).alias("left_over"),
        )
        pair_count, accepted_count, residual_sum = (
            F.sum(name).over(Window.partitionBy(key))
            for name in ("pairs", "accepts", "left_over")
        )
        return partial_sums.select(
            key,
            "block",
            pair_count.alias("member_count"),
            (accepted_count / pair_count).alias("raw_rate"),
            (residual_sum / (pair_count + shrinkage)).alias("effect"),
        )

    def with_effects(effects: DataFrame, key: str) -> DataFrame:
        copartitioned = effects.select(key, "block", "effect").repartition(
            num_partitions, "block"
        )
        return pairs.join(copartitioned.hint("merge"), [key, "block"])

    try:
        (global_rate,) = pairs.agg(coalesce(avg("outcome"), lit(0.0))).first()
        pairs_with_event_effects = pairs.withColumn("effect", lit(0.0))
        with allow_copartitioned_joins(rsvps.sparkSession):
            for iteration in range(1, passes + 1):
                member_effects = fit_effects(pairs_with_event_effects, "membership_id")
                event_effects = fit_effects(
                    with_effects(member_effects, "membership_id"), "event_id"
                )
                if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes:
                    event_effects = materialize(event_effects)
                pairs_with_event_effects = with_effects(event_effects, "event_id")
    finally:
        pairs.unpersist()
    event_effects = event_effects.drop("block").distinct()
    return event_effects.withColumn("adjusted_rate", col("effect") + global_rate).drop(
        "effect"
    )


def adjusted_event_attendance(
    spark: SparkSession, data_dir: str, target: str | None = None, passes: int = 10
) -> DataFrame:
    """Compute and save event attendance rates adjusted for member effects."""
    with intermediate_scope(spark):
        adjusted = adjust_attendance(Staged(spark, data_dir).rsvps, passes)
        return Store(spark, target).save("adjusted_attendance", adjusted)
