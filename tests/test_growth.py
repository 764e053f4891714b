"""Test that task count, not task size, scales with input and that jobs avoid extra shuffles."""

from datetime import date

from rollcall.learning.behaviour import build_acceptance_examples
from rollcall.learning.effects import adjust_attendance
from rollcall.operators.reconciliation import Measure, find_mismatched_keys
from rollcall.plans.comparisons import Comparison, ComparisonSide, store_differences
from rollcall.plans.rollup import KEYS, RollupTable
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests.support import to_multiset, measured, get_physical_plan


def test_row_comparison_avoids_decimal_arithmetic(spark):
    left = spark.range(1_000).selectExpr("nullif(id, 0) AS id", "id % 7 AS value")
    right = left.where("id != 5").replace(3, 4, "value").union(left.where("id = 8"))
    mismatches = find_mismatched_keys(left, right, "id")
    updated = [(n, 1, 1) for n in range(3, 1_000, 7)]
    assert to_multiset(mismatches) == to_multiset(
        [(None, 1, 0), (5, 1, 0), (8, 1, 2), *updated]
    )
    assert "decimal" not in get_physical_plan(mismatches)


def test_comparison_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollcall.operators.skew.TASK_BYTES", 2**15)
    session, file_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = session.conf.getAll
    comparison = Comparison(
        "ids",
        ComparisonSide("left"),
        ComparisonSide("right"),
        ["id"],
        [Measure("rows")],
    )
    for row_count in (4_000, 32_000):
        store = Store(session, str(tmp_path / str(row_count)))
        store.save("left", session.range(row_count))
        store.save("right", session.range(row_count, 2 * row_count))
        report = store_differences(store.table("found"), store, [comparison])
        assert report.results == {"ids": 2 * row_count}
        file_counts.append(len(store.read("found").inputFiles()))
    assert file_counts[1] > 3 * file_counts[0]
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(partitions_key) == original_conf.get(partitions_key)


def test_adjustment_iteration_shuffles_members_and_events_but_not_pairs(spark):
    session, shuffle_counts = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # 20 teams, each with 40 members responding to 40 events.
    rsvps = session.range(32_000).selectExpr(
        "string(id div 40) AS event_id",
        "string(id div 1600 * 40 + id % 40) AS membership_id",
        "int(id % 2) AS rsvp_status_code",
    )
    for iterations in (1, 2):
        with measured(session) as metrics:
            adjusted = adjust_attendance(rsvps, iterations)
        assert to_multiset(adjusted.drop("event_id")) == to_multiset(
            [(40, 0.5, 0.5)] * 800
        )
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] - shuffle_counts[0] <= 2 * (800 + 800)


def test_pairs_are_aggregated_once_for_both_periods(spark):
    responses = [
        (1, date(2024, 1, 1)),
        (2, date(2024, 10, 31)),
        (1, date(2024, 11, 1)),
        (1, None),
    ]
    rows = [
        ("e", str(member), *response) for member in range(500) for response in responses
    ]
    schema = "event_id string, membership_id string, rsvp_status_code int, responded_date date"
    rsvps = Store(spark).save(
        "rsvps", create_small_dataframe(spark, rows, schema).coalesce(1)
    )
    events = create_small_dataframe(
        spark, [("e", "t")], "event_id string, team_id string"
    )
    with measured(spark) as metrics:
        examples = build_acceptance_examples(rsvps, events, date(2024, 11, 1), 61)
    actual = examples.select(
        "is_training", "answers", "accepts", "accepted", "team_id_answers"
    )
    assert to_multiset(actual) == to_multiset(
        [(False, 2, 1, True, 1_000), (True, 1, 1, False, 500)] * 500
    )
    assert metrics["shuffled"] < 2.2 * 500


def test_replace_groups_shuffles_unchanged_rows_only_on_write(
    skewed_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.keyed.SMALL_TABLE_BYTES", 0)
    epoch = date(1970, 1, 1)
    edge_case_keys = [(event, day) for event in (None, "") for day in (None, epoch)]
    keys = [*edge_case_keys, *((str(n), epoch) for n in range(10_000))]
    schema = "event_id string, responded_date date, version int"
    rollup = RollupTable(Store(skewed_spark, str(tmp_path)))
    rollup.table.replace(
        create_small_dataframe(skewed_spark, [(*key, 1) for key in keys], schema)
    )
    updated_keys = [(None, None), ("", epoch), ("7", epoch)]
    updates = create_small_dataframe(
        skewed_spark, [(*key, 2) for key in updated_keys], schema
    )
    with measured(skewed_spark) as metrics:
        rollup.replace_groups(updates.select(*KEYS), updates, {})
    assert to_multiset(rollup.read()) == to_multiset(
        (*key, 2 if key in updated_keys else 1) for key in keys
    )
    assert metrics["shuffled"] < 1.1 * len(keys)
