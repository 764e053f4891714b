"""Resolve which memberships belong to the same person, since the source has no person id.

A person in several teams tends to check most of them in one session. Two memberships of different
teams are therefore linked when, on most of their active days, they act in the same place within
minutes. A place is a network address or, if addresses are unavailable, the team's geographic area.

A single co-occurrence proves nothing, as a busy gateway serves thousands of unrelated users. Pairs
are only compared if they co-occur on two or three of one member's least crowded days, which holds
for every linkable pair. Links are probabilistic: use them to count people, not to merge accounts.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from rollcall.functions.times import timestamp_ntz_literal
from rollcall.learning.coincidences import (
    SLOTS_PER_DAY,
    explode_adjacent_slots,
    find_frequent_pair_candidates,
    get_distinct_visits,
    materialize_crowd_stats,
    with_crowd_stats,
)
from rollcall.learning.companions import (
    companion_pairs,
    get_evaluable_members,
    is_cross_team_pair,
    evaluate_identity_resolution,
)
from rollcall.learning.places import (
    has_position,
    aggregate_grid_cells,
    get_modal_locations,
)
from rollcall.operators.graphs import connected_components
from rollcall.operators.keys import (
    replace_with_surrogate_keys,
    min_value_by_key,
    assign_surrogate_keys,
)
from rollcall.operators.skew import (
    HotKeys,
    bounded_tasks,
    allow_copartitioned_joins,
    salted_join,
)
from rollcall.plans.members import filter_dated_answers
from rollcall.plans.staging import Staged
from rollcall.session import run_concurrently, intermediate_scope, materialize
from rollcall.sources.store import Store

log = logging.getLogger(__name__)

ACTIONS_TABLE = "member_actions"
MIN_SHARE_OF_DAYS = 0.6
MIN_COOCCURRENCES = 3
MAX_EXPECTED_FALSE_MATCHES = 0.05

# A link must cover MIN_SHARE_OF_DAYS of the pair's mean active days, and neither member can have
# fewer days than that. This implies the per-member minimum share below. The epsilon ensures that
# rounding errors add candidates rather than drop them.
_EPSILON = 1e-9
_MIN_CANDIDATE_SHARE = MIN_SHARE_OF_DAYS / (2 - MIN_SHARE_OF_DAYS) - _EPSILON
# Co-occurring in two places counts as one extra co-occurrence.
_MIN_CANDIDATE_DAYS = MIN_COOCCURRENCES - 1


def get_app_activity(actions: DataFrame) -> DataFrame:
    """Return app actions as ``membership_id``, ``place`` and ``time``."""
    return actions.selectExpr(
        "membership_id", "network_id AS place", "acted_at AS time"
    )


def get_rsvp_activity(
    rsvps: DataFrame, members: DataFrame, events: DataFrame
) -> DataFrame:
    """Return RSVP responses as activity, using the team's one-degree grid cell as ``place``.

    Teams without a location share a single default place.
    """
    team_locations = get_modal_locations(
        aggregate_grid_cells(events.where(has_position()), "team_id"), "team_id"
    )
    area = concat_ws(",", floor("spot.latitude"), floor("spot.longitude"))
    member_places = salted_join(
        members, team_locations.select("team_id", area.alias("place")), "team_id"
    )
    responses = filter_dated_answers(rsvps).select(
        "membership_id", col("responded_time").alias("time")
    )
    activity = salted_join(
        responses, member_places.fillna({"place": ""}), "membership_id", "inner"
    )
    return activity.select("membership_id", "place", "time")


def find_candidate_pairs(visits: DataFrame, crowd_stats: DataFrame) -> DataFrame:
    """Return a superset of the linkable membership pairs, as ``high`` and ``low``.

    A link allows ``high`` at most n active days without ``low``. Any n + 3 of its days therefore
    include three shared ones, so it is enough to probe the least crowded days. Each member has at
    most one row per calendar day, which bounds the window size.
    """
    # The steps below are all keyed by member, so they reuse this one shuffle of the raw visits.
    high_visits = visits.withColumnRenamed("membership_id", "high").repartition("high")
    adjacent_slots = with_crowd_stats(
        high_visits.select("high", "place", "day", explode_adjacent_slots()),
        crowd_stats,
    )
    daily = adjacent_slots.groupBy("high", "day").agg(
        F.sum("present").alias("present"),
        F.min("crowd_share").alias("crowd_share"),
        F.min("visitors").alias("visitors"),
        bool_or(floor(col("slot") / SLOTS_PER_DAY) != col("day")).alias("at_midnight"),
        collect_set(struct("place", "slot")).alias("spots"),
    )
    window = Window.partitionBy("high")
    active_days = count("*").over(window)
    places = col("spots.place")
    has_multiple_places = F.min(array_min(places)).over(window) != F.max(
        array_max(places)
    ).over(window)
    min_days = when(has_multiple_places, _MIN_CANDIDATE_DAYS).otherwise(
        MIN_COOCCURRENCES
    )
    required_days = greatest(ceil(_MIN_CANDIDATE_SHARE * active_days), min_days)
    max_unmatched_days = active_days - required_days
    required_matches = least(required_days, lit(MIN_COOCCURRENCES))
    rank = row_number().over(window.orderBy("present", "day"))
    # Prune members whose slots are so crowded that even a perfect match could be chance. The bound
    # assumes each shared day is an active day for both, which may not hold for visits at midnight.
    expected_false_matches = F.min("visitors").over(window) * product(
        "crowd_share"
    ).over(window)
    can_link = (
        expected_false_matches < MAX_EXPECTED_FALSE_MATCHES + _EPSILON
    ) | bool_or("at_midnight").over(window)
    is_probe_day = (
        can_link
        & (max_unmatched_days >= 0)
        & (rank <= max_unmatched_days + required_matches)
    )
    flagged = daily.withColumns(
        {"wanted": required_matches, "is_searched": is_probe_day}
    )
    probes = flagged.where("is_searched").select(
        "high", "wanted", "day", inline("spots")
    )
    return find_frequent_pair_candidates(probes, visits, crowd_stats)


def find_identity_links(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Return cross-team pairs that co-occur on most of their active days, with that ``share``.

    A pair must also co-occur on at least three days, or on two days in two places, and the expected
    number of visitors matching as well by chance must be below ``MAX_EXPECTED_FALSE_MATCHES``.
    """
    hot_keys = HotKeys.of(visits, "membership_id")
    active_days = visits.groupBy("membership_id").agg(count_distinct("day"))
    profiles = active_days.join(members, "membership_id", "left")
    crowd_stats = materialize_crowd_stats(visits)
    pairs = find_candidate_pairs(visits, crowd_stats)
    for side in ("high", "low"):
        pairs = salted_join(
            pairs,
            profiles.toDF(side, f"{side}_days", f"{side}_team"),
            side,
            "inner",
            hot_keys,
        )
    high_days = col("high_days")
    low_days = col("low_days")
    required_days = MIN_SHARE_OF_DAYS * (high_days + low_days) / 2
    can_link = is_cross_team_pair() & (least(high_days, low_days) >= required_days)

    # Join each pair to the raw visits of ``high``, then co-partition by ``low`` for scoring.
    pair_cols = ["high", "low", "high_days", "low_days"]
    pairs = pairs.where(can_link)
    high_visits = pairs.join(visits.withColumnRenamed("membership_id", "high"), "high")
    high_visits = high_visits.select(*pair_cols, "place", "slot", "day").repartition(
        "low"
    )
    low_visits = visits.withColumnRenamed("membership_id", "low").repartition("low")
    low_visits = low_visits.select(
        "low", "place", col("slot").alias("low_slot"), explode_adjacent_slots()
    )
    cooccurrences = high_visits.join(low_visits, ["low", "place", "slot"])
    cooccurrences = with_crowd_stats(
        cooccurrences.withColumn("slot", col("low_slot")), crowd_stats
    )
    daily = cooccurrences.groupBy(*pair_cols, "day").agg(
        F.min("crowd_share").alias("crowd_share"),
        F.min("visitors").alias("visitors"),
        F.min("place").alias("place"),
    )
    pair_stats = daily.groupBy(*pair_cols).agg(
        count("*").alias("days"),
        (F.min("place") != F.max("place")).alias("moved"),
        (F.min("visitors") * product("crowd_share")).alias("by_chance"),
    )
    # Each unmatched day multiplies the ways an unrelated member could match equally well.
    combinations = F.pow(
        least(high_days, low_days), least(high_days, low_days) - col("days")
    )
    is_significant = (
        col("by_chance") * least(combinations, lit(1e300)) < MAX_EXPECTED_FALSE_MATCHES
    )
    cooccurrence_count = col("days") + col("moved").cast("int")
    is_frequent = (col("days") >= required_days) & (
        cooccurrence_count >= MIN_COOCCURRENCES
    )
    share = (2 * col("days") / (high_days + low_days)).alias("share")
    return pair_stats.where(is_frequent & is_significant).select("high", "low", share)


def persons_of(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Map each linked ``membership_id`` to a ``person_id``, the smallest id in its cluster.

    Transitive links can connect two memberships of the same team, such as siblings. In that case,
    only the membership with the strongest link is kept in the cluster.
    """
    links = materialize(
        find_identity_links(materialize(get_distinct_visits(activity)), members)
    )
    endpoints = links.select(
        explode(array("high", "low")).alias("membership_id"), "share"
    )
    components = connected_components(links.drop("share")).toDF(
        "membership_id", "group"
    )
    components = components.join(members, "membership_id", "left").join(
        endpoints, "membership_id"
    )
    null_team_key = when(isnull("team_id"), col("membership_id"))
    best_match = min_by("membership_id", struct(-col("share"), "membership_id"))
    deduplicated = components.groupBy("group", "team_id", null_team_key).agg(
        best_match.alias("membership_id")
    )
    persons = deduplicated.groupBy("group").agg(
        F.min("membership_id").alias("person_id")
    )
    return salted_join(deduplicated, persons, "group", "inner").select(
        "membership_id", "person_id"
    )


def _encode_activity_ids(activity: DataFrame, ids: DataFrame) -> DataFrame:
    """Encode members and places as surrogate keys. Order is preserved, so results are unchanged."""
    hot_members, hot_places = HotKeys.of_each(activity, "membership_id", "place")
    encoded = replace_with_surrogate_keys(
        activity, assign_surrogate_keys(activity.select("place")), hot_places
    )
    return materialize(replace_with_surrogate_keys(encoded, ids, hot_members))


def resolve_member_identity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    held_out_from: datetime = datetime(2024, 12, 22),
) -> DataFrame:
    """Save a ``person_id`` for each membership: the smallest membership id in its cluster.

    ``trial_person_id`` is resolved without the actions on or after ``held_out_from``. Its precision
    and recall on that holdout set are logged and saved in the table's ``quality`` note. Activity
    comes from the ``member_actions`` table if it exists, and otherwise from the RSVPs.
    """
    staged = Staged(spark, data_dir)
    table = Store(spark, target).table("member_identities")
    source = (
        staged.store.read(ACTIONS_TABLE)
        if staged.store.has(ACTIONS_TABLE)
        else staged.rsvps
    )
    with intermediate_scope(spark), bounded_tasks(source), allow_copartitioned_joins(
        spark
    ):
        members = materialize(
            min_value_by_key(staged.memberships, "membership_id", "team_id")
        )
        if staged.store.has(ACTIONS_TABLE):
            activity = get_app_activity(source)
        else:
            activity = materialize(get_rsvp_activity(source, members, staged.events))
        membership_ids = staged.memberships.select("membership_id")
        ids = assign_surrogate_keys(
            membership_ids.union(activity.select("membership_id"))
        )
        activity, members = _encode_activity_ids(activity, ids), materialize(
            replace_with_surrogate_keys(members, ids)
        )
        is_held_out = col("time") >= timestamp_ntz_literal(held_out_from)
        steps = [
            partial(persons_of, activity, members),
            partial(persons_of, activity.where(~is_held_out), members),
            partial(companion_pairs, activity.where(is_held_out), members),
        ]
        *person_mappings, companions = run_concurrently(
            spark, lambda step: materialize(step()), steps
        )

        resolved = ids
        for name, persons in zip(
            ("person_id", "trial_person_id"), person_mappings, strict=True
        ):
            decoded = salted_join(
                persons.toDF("number", "least"), ids.toDF(name, "least"), "least"
            )
            resolved = resolved.join(decoded.drop("least"), "number", "left")
            resolved = resolved.withColumn(name, coalesce(name, "membership_id"))
        resolved = materialize(resolved)
        draft = table.write(resolved.drop("number"), afresh=True)
        trial_persons = resolved.select(
            col("number").alias("membership_id"), "trial_person_id"
        )
        metrics = evaluate_identity_resolution(
            trial_persons,
            companions,
            get_evaluable_members(activity.where(is_held_out)),
        )
    table.publish(draft, notes={"quality": metrics})
    log.info("The trial persons on the held-out actions: %s", metrics)
    return table.read()
