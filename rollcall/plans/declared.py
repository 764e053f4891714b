"""Data quality checks defined in a config file, with failing rows stored for debugging.

The file is a JSON list. Each entry has a ``name``, a ``model`` and a ``type``:

- ``not_null`` and ``unique`` take a ``column``; ``unique`` also accepts a comma-separated list.
- ``accepted_values`` takes a ``column`` and its ``values``.
- ``relationship`` takes a ``column``, a ``parent`` model and optionally a ``parent_column``.
- ``expression`` takes an SQL ``condition``.

Rows with a null operand pass all checks except ``not_null``. See ``example_checks.json`` for an
example of each type.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from rollcall.operators.checks import (
    AcceptedValues,
    Check,
    Expression,
    Models,
    NotNull,
    Relationship,
    Report,
    Unique,
    is_check_error,
    reason,
)
from rollcall.plans.staging import Staged
from rollcall.session import run_concurrently, create_small_dataframe
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.store import Store
from rollcall.sources.table import Draft, Table

log = logging.getLogger(__name__)

FAILURES_TABLE = "check_failures"


def load_checks(spark: SparkSession, path: str | None = None) -> dict[str, Check]:
    """Load checks keyed by name from ``path``, defaulting to the bundled examples.

    Raises ``ValueError`` if an entry is malformed or a name is duplicated.
    """
    example = files("rollcall.plans") / "example_checks.json"
    text = (
        HadoopFileSystem(spark, path).text(path)
        if path
        else example.read_text(encoding="utf-8")
    )
    checks = {}
    for entry in json.loads(text):
        try:
            name, check = entry["name"], _parse_check(entry)
        except KeyError as error:
            raise ValueError(f"The check {entry} lacks {error}") from error
        if checks.setdefault(name, check) is not check:
            raise ValueError(f"Two checks are named {name}")
    return checks


def _parse_check(entry: Mapping) -> Check:
    model = entry["model"]
    match entry["type"]:
        case "not_null":
            return NotNull(model, entry["column"])
        case "unique":
            return Unique(model, entry["column"].replace(" ", ""))
        case "accepted_values":
            return AcceptedValues(model, entry["column"], tuple(entry["values"]))
        case "relationship":
            return Relationship(
                model, entry["column"], entry["parent"], entry.get("parent_column")
            )
        case "expression":
            return Expression(model, "", entry["name"], entry["condition"])
    raise ValueError(f"The check {entry} has an unknown type")


def store_failures(table: Table, models: Models, checks: Mapping[str, Check]) -> Report:
    """Overwrite ``table`` with the failing rows of all checks and report the count per check.

    Each output row has ``check_name``, ``model_name``, the failing row's first column as
    ``row_id``, and the full row in a struct named after its model. The report is saved as metadata
    in the same commit. A check that cannot run is reported as an error without stopping the others.
    """
    spark = table.spark

    def to_failure_schema(df: DataFrame, name: str, model: str) -> DataFrame:
        model_structs = {
            view_name: (
                struct("*") if view_name == model else lit(None).cast(view.schema)
            )
            for view_name, view in models.items()
        }
        return df.select(
            lit(name).alias("check_name"),
            lit(model).alias("model_name"),
            df[0].cast("string").alias("row_id"),
            *(column.alias(view_name) for view_name, column in model_structs.items()),
        )

    def write_failures(indexed_name: tuple[int, str]) -> Draft | None:
        index, name = indexed_name
        check = checks[name]
        if not check.can_run(models):
            return None
        try:
            failures = check.failing_rows(models).select(*models[check.model].columns)
            df = to_failure_schema(failures, name, check.model)
            totals = {"rows": F.count("*")}
            return table.write(df, afresh=True, into=str(index), totals=totals)
        except Exception as error:
            if not is_check_error(error):
                raise
            log.warning("%s could not run: %s", name, reason(error))
            return None

    writes = dict(
        zip(
            checks,
            run_concurrently(spark, write_failures, enumerate(checks)),
            strict=True,
        )
    )
    completed = [write for write in writes.values() if write]
    base_write = (
        completed[0]
        if completed
        else table.write(to_failure_schema(spark.range(0), "", ""), afresh=True)
    )
    folders = {
        name: folder for write in completed for name, folder in write.folders.items()
    }
    results = [
        (name, checks[name].model, w and w.totals["rows"]) for name, w in writes.items()
    ]
    table.publish(replace(base_write, folders=folders), notes={"results": results})
    report = Report([(checks[name], count) for name, _, count in results], list(checks))
    if not report.passed:
        log.warning(
            "The check run failed: %s",
            [name for name, _, count in results if count != 0],
        )
    return report


def read_check_results(table: Table) -> DataFrame:
    """Return the last run's failing rows, plus one row for each check that passed or errored."""
    status_rows = [
        (name, model, "error" if count is None else "pass", None)
        for name, model, count in table.notes["results"]
        if not count
    ]
    schema = "check_name string, model_name string, status string, row_id string"
    status = lit("fail").alias("status")
    failures = table.read().select("check_name", "model_name", status, "row_id")
    return failures.union(create_small_dataframe(table.spark, status_rows, schema))


def run_declared_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checks_file: str | None = None,
) -> DataFrame:
    """Run the configured checks on the staging views, store failing rows and return the results."""
    table = Store(spark, target).table(FAILURES_TABLE)
    store_failures(
        table, Staged(spark, data_dir).usable_views(), load_checks(spark, checks_file)
    )
    return read_check_results(table)
