"""Evaluate identity resolution with proxy labels from later actions, as there is no ground truth.

A membership is *evaluable* if it is active on at least three dates. Two evaluable memberships that
do not share a team are *companions* if, on at least half of each one's active dates, both act in
the same place within two minutes. A good clustering resolves companions, and only companions, to
the same person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, count_distinct, expr, lit

from rollcall.learning.coincidences import (
    explode_adjacent_slots,
    find_frequent_pair_candidates,
    get_distinct_visits,
    materialize_crowd_stats,
    with_time_slot,
)
from rollcall.operators.skew import salted_join
from rollcall.session import materialize

MIN_EVALUATION_DAYS = 3
COOCCURRENCE_WINDOW_SECONDS = 120


def is_cross_team_pair() -> Column:
    """Return whether ``high_team`` and ``low_team`` differ, treating a null team as different."""
    return coalesce(col("high_team") != col("low_team"), lit(True))


def get_evaluable_members(activity: DataFrame) -> DataFrame:
    """Return each evaluable ``membership_id`` with its number of active ``days``."""
    by_member = with_time_slot(activity.dropna(subset="membership_id")).groupBy(
        "membership_id"
    )
    return by_member.agg(count_distinct("day").alias("days")).where(
        f"days >= {MIN_EVALUATION_DAYS}"
    )


def companion_pairs(activity: DataFrame, teams: DataFrame) -> DataFrame:
    """Return companion pairs as ``high`` and ``low``. ``teams`` maps memberships to ``team_id``."""
    evaluable = materialize(
        get_evaluable_members(activity).join(teams, "membership_id", "left")
    )
    actions = salted_join(
        activity.dropna().distinct(), evaluable, "membership_id", "left_semi"
    )
    actions, membership_id = materialize(actions), col("membership_id")
    visits = materialize(get_distinct_visits(actions))
    required_days = ceil(col("days") / 2)
    probes = salted_join(visits, evaluable, "membership_id", "inner").select(
        membership_id.alias("high"),
        required_days.alias("wanted"),
        "day",
        "place",
        explode_adjacent_slots(),
    )
    pairs = find_frequent_pair_candidates(
        probes, visits, materialize_crowd_stats(visits)
    )

    def get_side_actions(side: str, slot: Column) -> DataFrame:
        time_cols = col("time").alias(f"{side}_time"), col("day").alias(f"{side}_day")
        return with_time_slot(actions).select(
            membership_id.alias(side), "place", slot, *time_cols
        )

    cooccurrences = pairs.join(
        get_side_actions("high", explode_adjacent_slots()), "high"
    )
    cooccurrences = cooccurrences.join(
        get_side_actions("low", col("slot")), ["low", "place", "slot"]
    )
    pair_stats = (
        cooccurrences.where(
            f"abs(high_time - low_time) <= INTERVAL {COOCCURRENCE_WINDOW_SECONDS} SECONDS"
        )
        .groupBy("high", "low")
        .agg(
            *(
                count_distinct(f"{side}_day").alias(f"{side}_shared")
                for side in ("high", "low")
            )
        )
    )
    for side in ("high", "low"):
        pair_stats = pair_stats.join(
            evaluable.toDF(side, f"{side}_days", f"{side}_team"), side
        )
        pair_stats = pair_stats.where(2 * col(f"{side}_shared") >= col(f"{side}_days"))
    return pair_stats.where(is_cross_team_pair()).select("high", "low")


def evaluate_identity_resolution(
    persons: DataFrame, companions: DataFrame, evaluable: DataFrame
) -> dict:
    """Compute pairwise metrics for a membership-to-person mapping against the companion pairs.

    ``precision`` is the fraction of evaluable same-person pairs that are companions, and ``recall``
    is the fraction of companion pairs resolved to the same person. Either is ``None`` if its
    denominator is zero.
    """
    resolved_pairs = companions
    for side in ("high", "low"):
        resolved_pairs = resolved_pairs.join(persons.toDF(side, f"{side}_person"), side)
    num_pairs, true_positives = resolved_pairs.agg(
        count("*"), expr("count_if(high_person = low_person)")
    ).first()
    cluster_sizes = (
        persons.join(evaluable, "membership_id", "left_semi")
        .groupBy(persons.columns[1])
        .count()
    )
    predicted_positives = cluster_sizes.agg(
        expr("sum(count * (count - 1) div 2)")
    ).first()[0]
    return {
        "companion_pairs": num_pairs,
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / num_pairs if num_pairs else None,
    }
