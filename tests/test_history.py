"""Test that history and merge jobs resume after an interruption and are idempotent."""

import pytest

from rollcall.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql, stopped_before_commit


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("cdc_merge_memberships", "current_memberships"),
        ("event_snapshot_scd2", "event_snapshots"),
        ("cdc_warehouse_runs", "team_figures"),
        ("rsvp_rollup_mixed_upkeep", "rollup_totals_by_run"),
    ],
)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, messy_data, tmp_path, job, table
):
    with stopped_before_commit(table, after=2):
        JOBS[job](spark, messy_data, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            JOBS[job](spark, messy_data, str(tmp_path)),
            messy_data,
            get_reference_sql(job),
        )


def test_point_in_time_restore_from_data_lake(spark, messy_data, tmp_path):
    JOBS["land_raw_batches"](spark, messy_data, str(tmp_path))
    restored = JOBS["restore_rsvps_as_of"](spark, messy_data, lake=str(tmp_path))
    assert_matches_sql(restored, messy_data, get_reference_sql("restore_rsvps_as_of"))
