"""Tests that reconciliation compares two tables by key and shuffles only mismatched ranges."""

import json
from datetime import date

import pytest

from rollcall.cli import main
from rollcall.operators.reconciliation import Measure, reconcile
from rollcall.plans.comparisons import DIFFERENCES_TABLE, load_comparisons
from rollcall.plans.refresh import rsvp_rollup_full_refresh
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests import club, made_up
from tests.support import to_multiset, measured

ROW_SCHEMA = "a string, b string, amount bigint, member string"
MEASURES = [
    Measure("rows"),
    Measure("total", "amount"),
    Measure("members", "member", distinct=True),
]


def test_detects_offsetting_differences_and_null_mismatches(spark, monkeypatch):
    # With only four ranges, many keys have to share a checksum.
    monkeypatch.setattr("rollcall.operators.reconciliation.MAX_RANGES", 4)
    common = [(None, None, 2**62, None), ("", "", None, "m")]
    left = [
        ("x", None, 5, "m"),
        ("k", "1", 3, "m"),
        ("k", "2", 4, "m"),
        *[("d", "", 0, "m")] * 2,
    ]
    right = [(None, "x", 5, None), ("k", "1", 4, "n"), ("k", "2", 3, "m")]
    right += [("d", "", 0, "m"), ("d", "", None, "n")]
    dfs = (
        create_small_dataframe(spark, rows, ROW_SCHEMA)
        for rows in (common + left, right + common)
    )
    assert to_multiset(reconcile(*dfs, ["a", "b"], MEASURES)) == to_multiset(
        [
            *(("x", None, name, n, 0, -n) for name, n in (("rows", 1), ("total", 5))),
            ("x", None, "members", 1, 0, -1),
            *((None, "x", name, 0, n, n) for name, n in (("rows", 1), ("total", 5))),
            ("k", "1", "total", 3, 4, 1),
            ("k", "2", "total", 4, 3, -1),
            ("d", "", "members", 1, 2, 1),
        ]
    )


def test_subdivides_and_shuffles_only_mismatched_ranges(spark, monkeypatch):
    monkeypatch.setattr("rollcall.operators.reconciliation.MAX_RANGES", 32)
    monkeypatch.setattr("rollcall.operators.reconciliation.FEW_ROWS", 200)
    left_df = spark.range(100_000, numPartitions=2).selectExpr("id", "id % 7 AS amount")
    right_df = left_df.where("id != 777").selectExpr(
        "id", "if(id = 5, 9, amount) AS amount"
    )
    with measured(spark) as metrics:
        differences = to_multiset(reconcile(left_df, right_df, ["id"], MEASURES[:2]))
    assert differences == to_multiset(
        [("5", "total", 5, 9, 4), ("777", "rows", 1, 0, -1)]
    )
    assert 0 < metrics["shuffled"] < 1_000
    with measured(spark) as metrics:
        assert reconcile(left_df, left_df, ["id"], MEASURES[:2]).isEmpty()
    assert metrics["shuffled"] <= 4 * 32


def test_reconciles_without_keys_and_rejects_fractional_measures(spark):
    left_df, right_df = spark.range(3), spark.range(0)
    assert to_multiset(reconcile(left_df, right_df, [], MEASURES[:1])) == to_multiset(
        [("rows", 3, 0, -3)]
    )
    with pytest.raises(ValueError, match="not whole"):
        reconcile(left_df, right_df, ["id"], [Measure("half", "id / 2")])


def test_cli_reconciles_rollup_against_source_from_config(spark, tmp_path, capsys):
    raw_dir = made_up.write_tables(tmp_path / "raw", club.TABLES)
    target_dir = str(tmp_path / "out")
    rsvp_rollup_full_refresh(spark, raw_dir, target_dir)
    accepted_measure = {
        "value": "rsvp_status_code = 1",
        "right_value": "num_accepted_event_rsvps",
    }
    comparison = {
        "name": "rollup",
        "left": {"table": "stg_event_rsvps"},
        "right": {"table": "rsvp_daily_rollup", "folder": target_dir},
        "keys": ["responded_date"],
        "measures": [{"name": "accepted", **accepted_measure}],
    }
    config_path = tmp_path / "comparisons.json"
    config_path.write_text(json.dumps([comparison]))
    assert main(["reconcile", raw_dir, str(config_path)]) == 0
    assert "|pass" in capsys.readouterr().out

    incomplete_tables = {"event_rsvps": club.TABLES["event_rsvps"][1:]}
    incomplete_dir = made_up.write_tables(tmp_path / "fewer", incomplete_tables)
    assert (
        main(["reconcile", incomplete_dir, str(config_path), "--save", target_dir]) == 1
    )
    difference = "rollup", str(date(2024, 3, 1)), None, "accepted", 1, 2, 1
    assert to_multiset(Store(spark, target_dir).read(DIFFERENCES_TABLE)) == to_multiset(
        [difference]
    )

    config_path.write_text(json.dumps([{**comparison, "key": "misspelt"}]))
    with pytest.raises(ValueError, match="malformed"):
        load_comparisons(spark, str(config_path))
