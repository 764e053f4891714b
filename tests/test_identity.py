"""Test identity resolution accuracy on held-out actions and its cost on high-traffic gateways."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from pyspark.sql.functions import col, lit

from rollcall.learning.coincidences import (
    compute_crowd_stats,
    find_cooccurrences,
    explode_adjacent_slots,
    find_frequent_pair_candidates,
)
from rollcall.learning.identity import resolve_member_identity
from rollcall.operators.keys import replace_with_surrogate_keys, assign_surrogate_keys
from rollcall.session import materialize, create_small_dataframe
from rollcall.sources.store import Store
from tests import made_up
from tests.support import to_multiset, query_duckdb, measured

TEAMS_SQL = "SELECT membership_id, min(group_id) FROM memberships GROUP BY 1"
HELD_OUT_SQL = """WITH held AS (
    SELECT *, acted_at::DATE AS day FROM member_actions
    WHERE acted_at >= '2024-12-22' AND membership_id IS NOT NULL
), judged AS (
    SELECT membership_id, count(DISTINCT day) AS days, min(group_id) AS team
    FROM held LEFT JOIN memberships USING (membership_id) GROUP BY 1 HAVING days >= 3
), acts AS (SELECT * FROM held JOIN judged USING (membership_id))"""
COMPANIONS_SQL = f"""{HELD_OUT_SQL}
SELECT a.membership_id, b.membership_id FROM acts a JOIN acts b USING (network_id)
WHERE a.membership_id < b.membership_id AND coalesce(a.team <> b.team, TRUE)
    AND abs(epoch_us(a.acted_at) - epoch_us(b.acted_at)) <= 120000000
GROUP BY 1, 2, a.days, b.days
HAVING 2 * count(DISTINCT a.day) >= a.days AND 2 * count(DISTINCT b.day) >= b.days"""


def test_final_and_trial_clusters_match_held_out_pairs(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    rows = resolve_member_identity(spark, str(data_dir), str(tmp_path)).collect()
    held_out_pairs = set(query_duckdb(data_dir, COMPANIONS_SQL))
    eval_ids = dict(
        query_duckdb(data_dir, f"{HELD_OUT_SQL} SELECT membership_id, days FROM judged")
    ).keys()
    teams = dict(query_duckdb(data_dir, TEAMS_SQL))
    for column in ("person_id", "trial_person_id"):
        clusters = defaultdict(set)
        for row in rows:
            clusters[row[column]].add(row.membership_id)
        assert all(person_id == min(members) for person_id, members in clusters.items())
        person_team_counts = Counter(
            (row[column], teams.get(row.membership_id)) for row in rows
        )
        assert all(
            count == 1
            for (_, team), count in person_team_counts.items()
            if team is not None
        )
        predicted = {
            p
            for members in clusters.values()
            for p in combinations(sorted(members & eval_ids), 2)
        }
        precision, recall = (
            len(predicted & held_out_pairs) / len(pairs)
            for pairs in (predicted, held_out_pairs)
        )
        assert precision >= 0.9 and recall >= 0.8
    reported = Store(spark, str(tmp_path)).table("member_identities").notes["quality"]
    assert reported == dict(
        companion_pairs=len(held_out_pairs), precision=precision, recall=recall
    )


def test_trial_excludes_held_out_actions_and_person_has_one_membership_per_team(
    spark, tmp_path
):
    train_times, held_out_times = (
        [datetime(2024, 12, start + n) for n in range(5)] for start in (1, 22)
    )
    actions = [(m, "home", ts) for m in ("b", "c", "unlisted") for ts in train_times]
    actions += [("a", "home", ts) for ts in train_times[:4]]
    actions += [(m, "flat", ts) for m in ("x", "y") for ts in held_out_times]
    members = [
        (m, team, None, None) for m, team in zip("abcxyz", "112345", strict=True)
    ]
    data_dir = made_up.write_tables(tmp_path, {"memberships": members})
    schema = "membership_id string, network_id string, acted_at timestamp_ntz"
    create_small_dataframe(spark, actions, schema).write.parquet(
        f"{data_dir}/member_actions.parquet"
    )
    expected = ["aaa", "bbb", "cbb", ("unlisted", "b", "b"), "xxx", "yxy", "zzz"]
    assert to_multiset(resolve_member_identity(spark, data_dir)) == to_multiset(
        expected
    )


def test_prunes_one_off_cooccurrences_in_crowded_slots_without_losing_frequent_pairs(
    spark,
):
    rng = random.Random(0)
    members_by_slot = defaultdict(set)
    for member in range(2_000):
        for day in rng.sample(range(10), 4):
            place = "gateway" if rng.random() < 0.97 else "club"
            members_by_slot[place, 288 * day + 10 + rng.randrange(30)].add(member)
    for slot in [slot for place, slot in members_by_slot if place == "gateway"]:
        members_by_slot["gateway", slot].add(1_000)
    rows = [
        (m, place, slot, slot // 288)
        for (place, slot), members in members_by_slot.items()
        for m in members
    ]
    activity = create_small_dataframe(
        spark, rows, "membership_id int, place string, slot long, day long"
    )
    cooccurrences = {
        (high_id, low_id, day)
        for high_id, place, slot, day in rows
        for adjacent_slot in (slot - 1, slot, slot + 1)
        for low_id in members_by_slot.get((place, adjacent_slot), ())
        if low_id < high_id
    }
    day_counts = Counter(cooccurrence[:2] for cooccurrence in cooccurrences)

    high_col = col("membership_id").alias("high")
    min_days_col = lit(3).alias("wanted")
    probes = activity.select(
        high_col, min_days_col, "day", "place", explode_adjacent_slots()
    )
    crowd_stats = materialize(compute_crowd_stats(activity))
    assert find_cooccurrences(probes, activity, crowd_stats).count() < 0.2 * len(
        cooccurrences
    )
    candidates = set(
        to_multiset(find_frequent_pair_candidates(probes, activity, crowd_stats))
    )
    repeated, frequent = (
        {pair for pair in day_counts if day_counts[pair] >= min_days}
        for min_days in (2, 3)
    )
    assert (
        frequent
        and frequent <= candidates
        and len(candidates - frequent) < 0.02 * len(repeated)
    )


def test_crowd_stats_span_time_buckets_with_single_shuffle(spark):
    home_rows = [(m, f"home {m}", 7 * n + m) for m in range(50) for n in range(100)]
    gateway_rows = [(m, "gateway", 23 + m % 2) for m in range(10)] + [
        (10, "gateway", 90)
    ]
    df = create_small_dataframe(
        spark, home_rows + gateway_rows, "membership_id int, place string, slot long"
    )
    activity = materialize(df.repartition(2))
    with measured(spark) as metrics:
        crowd_stats = to_multiset(compute_crowd_stats(activity))
    assert crowd_stats == to_multiset(
        ("gateway", slot, 10, 11, 2 / 11) for slot in (23, 24)
    )
    assert metrics["shuffled"] < 1.2 * len(home_rows)


def test_surrogate_keys_preserve_id_sort_order(skewed_spark):
    ids = ["", "B", "a", *(f"m{n:03}" for n in range(100)), "é", "\uffff", "😀"]
    input_ids = [None, *ids[::-1] * 2]
    df = create_small_dataframe(
        skewed_spark, zip(input_ids, input_ids), "id string, own string"
    )
    key_by_id = {
        raw_id: key
        for key, raw_id in replace_with_surrogate_keys(
            df, assign_surrogate_keys(df.select("id"))
        ).collect()
    }
    assert key_by_id.pop(None) is None and [key_by_id[i] for i in ids] == sorted(
        {*key_by_id.values()}
    )
