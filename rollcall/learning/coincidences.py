"""Find memberships that repeatedly co-occur at the same place and time.

At a busy gateway, each visit co-occurs with thousands of unrelated memberships. To limit join
fan-out, crowded visits are joined in pairs, so a single co-occurrence there produces no rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.session import materialize

SLOT_SECONDS = 300
SLOTS_PER_DAY = 86_400 // SLOT_SECONDS
MAX_HOUSEHOLD_SIZE = 8

# These thresholds only select the join strategy; both strategies find the same pairs.
_MIN_CROWD_SIZE = 32
_MAX_PLACE_SLOTS_TO_PAIR = 128

_SLOTS_PER_WINDOW = 24
# At about 80 bytes per row, this keeps the broadcast under 128 MB.
_MAX_BROADCAST_CROWDS = 1_500_000


def with_time_slot(activity: DataFrame) -> DataFrame:
    """Add ``slot`` and ``day`` columns derived from each action's ``time``."""
    slot = floor(
        (col("time") - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint")
        / SLOT_SECONDS
    )
    return activity.withColumns({"slot": slot, "day": floor(slot / SLOTS_PER_DAY)})


def get_distinct_visits(activity: DataFrame) -> DataFrame:
    """Return each membership's distinct ``place`` and ``slot`` combinations, with the ``day``."""
    return with_time_slot(activity.dropna()).drop("time").distinct()


def explode_adjacent_slots() -> Column:
    """Explode ``slot`` into rows for the previous, current and next slots."""
    return explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")


def compute_crowd_stats(visits: DataFrame) -> DataFrame:
    """Compute all-time ``visitors``, ``present`` and ``crowd_share`` per crowded place and slot.

    Slots with at most ``MAX_HOUSEHOLD_SIZE`` memberships present are omitted. Visits are grouped
    into two-hour buckets per place, so they are shuffled once rather than once per adjacent slot.
    """
    slot = col("slot")
    bucket_key = ["place", "spell"]
    buckets = sequence(
        *(floor((slot + offset) / _SLOTS_PER_WINDOW) for offset in (-1, 1))
    )
    bucketed = visits.select(
        "membership_id", "place", "slot", explode(buckets).alias("spell")
    )
    busy_visits = bucketed.withColumn(
        "sittings", count("*").over(Window.partitionBy(*bucket_key))
    )
    busy_visits = busy_visits.where(col("sittings") > MAX_HOUSEHOLD_SIZE)
    exploded = busy_visits.select(
        "membership_id", *bucket_key, explode_adjacent_slots()
    )
    exploded = exploded.where(floor(slot / _SLOTS_PER_WINDOW) == col("spell"))
    slot_counts = exploded.groupBy(*bucket_key, "slot").agg(
        count_distinct("membership_id").alias("present")
    )
    crowded_slots = slot_counts.where(col("present") > MAX_HOUSEHOLD_SIZE).drop("spell")
    visitor_counts = visits.groupBy("place").agg(
        count_distinct("membership_id").alias("visitors")
    )
    crowd_share = (col("present") - MAX_HOUSEHOLD_SIZE) / col("visitors")
    # Each place has at most one row per time slot, so this join has no hot keys.
    return crowded_slots.join(visitor_counts, "place").withColumn(
        "crowd_share", crowd_share
    )


def materialize_crowd_stats(visits: DataFrame) -> DataFrame:
    """Materialize ``compute_crowd_stats``, broadcasting small results to avoid join shuffles."""
    crowd_stats = materialize(compute_crowd_stats(visits))
    return (
        broadcast(crowd_stats)
        if crowd_stats.count() <= _MAX_BROADCAST_CROWDS
        else crowd_stats
    )


def with_crowd_stats(df: DataFrame, crowd_stats: DataFrame) -> DataFrame:
    """Left join crowd statistics on place and slot, defaulting to 0 for unmatched rows."""
    joined = df.join(crowd_stats, ["place", "slot"], "left")
    return joined.fillna(0, ["present", "visitors", "crowd_share"])


def find_cooccurrences(
    probes: DataFrame, visits: DataFrame, crowd_stats: DataFrame
) -> DataFrame:
    """Return each ``day`` on which two memberships co-occur at a place and slot in ``probes``.

    ``probes`` has columns ``high``, ``wanted``, ``day``, ``place`` and ``slot``. Each ``high`` is
    matched with smaller membership ids, returned as ``low``. If ``may_lack_one`` is true for all
    rows of a pair, the pair may have co-occurred on one additional day in a crowded slot.
    """
    is_crowded = col("present") >= _MIN_CROWD_SIZE
    place_slot = struct("place", "slot")

    def with_join_flags(df: DataFrame, id_col: str) -> DataFrame:
        crowded_count = count_if(is_crowded).over(Window.partitionBy(id_col))
        use_pair_join = is_crowded & (crowded_count <= _MAX_PLACE_SLOTS_TO_PAIR)
        flags = use_pair_join.alias("in_twos"), (crowded_count > 0).alias(
            f"{id_col}_in_crowds"
        )
        columns = *df.columns, is_crowded.alias("is_crowded"), *flags
        return materialize(with_crowd_stats(df, crowd_stats).select(*columns))

    def build_visit_pairs(df: DataFrame, id_col: str) -> DataFrame:
        first_visits = df.where("in_twos").withColumn("first", place_slot)
        second_visits = first_visits.select(
            id_col, place_slot.alias("second"), col("day").alias("second_day")
        )
        return first_visits.join(second_visits, id_col).where(
            col("first") <= col("second")
        )

    high_visits = with_join_flags(probes, "high")
    low_visits = with_join_flags(
        visits.withColumnRenamed("membership_id", "low"), "low"
    )
    # Memberships with too many crowded visits to pair, e.g. bots, always use the single-visit join.
    needs_fallback = col("is_crowded") & ~col("in_twos")
    join_modes = when(needs_fallback, lit([False, True])).otherwise(lit([False]))
    single_low_visits = low_visits.drop("day").withColumn(
        "in_twos", explode(join_modes)
    )
    may_undercount = (col("high_in_crowds") & col("low_in_crowds")).alias(
        "may_lack_one"
    )
    single_matches = high_visits.join(single_low_visits, ["place", "slot", "in_twos"])
    pair_matches = build_visit_pairs(high_visits, "high").where(
        col("day") != col("second_day")
    )
    pair_matches = pair_matches.join(
        build_visit_pairs(low_visits, "low").select("low", "first", "second"),
        ["first", "second"],
    )
    pair_columns = ("high", "low", "wanted")
    both_days = explode(array("day", "second_day"))
    cooccurrences = single_matches.select(*pair_columns, "day", may_undercount)
    return cooccurrences.union(
        pair_matches.select(*pair_columns, both_days, lit(False))
    ).where("low < high")


def find_frequent_pair_candidates(
    probes: DataFrame, visits: DataFrame, crowd_stats: DataFrame
) -> DataFrame:
    """Return a superset of the (``high``, ``low``) pairs co-occurring on ``wanted`` or more days."""
    days_upper_bound = count_distinct("day") + bool_and("may_lack_one").cast("int")
    grouped_pairs = find_cooccurrences(probes, visits, crowd_stats).groupBy(
        "high", "low", "wanted"
    )
    return (
        grouped_pairs.agg(days_upper_bound.alias("days"))
        .where("days >= wanted")
        .select("high", "low")
    )
