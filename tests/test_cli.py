"""Test the CLI in-process using the shared test SparkSession."""

from datetime import date
from pathlib import Path

import pytest

from rollcall.catalog import JOBS
from rollcall.cli import main
from tests import club, made_up
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("spark")


def test_passing_checks_exit_with_zero(tmp_path):
    assert (
        main(["check", made_up.write_tables(tmp_path, {"teams": club.TABLES["teams"]})])
        == 0
    )


def test_job_accepts_parameters_as_flags(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, club.TABLES)
    output = str(tmp_path / "result")
    day = str(date(2024, 3, 2))
    flags = ["--first", day, "--last", day, "--output", output]
    assert main(["job", "attendance_rate_by_team_period", data_dir, *flags]) == 0
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [("t1", 1, 0, 1, 0.0), ("t2", 1, 0, 1, 0.0)]
    )


def test_all_jobs_appear_in_list_output_and_readme(capsys):
    assert main(["list"]) == 0
    listed_jobs = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert listed_jobs == list(JOBS)
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
