"""Reload the source tables and validate their staging views, which are published only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollcall.operators.checks import (
    Expression,
    NotNull,
    Relationship,
    Report,
    Unique,
    count_failures,
)
from rollcall.plans.ingest import replicate
from rollcall.plans.publishing import Publication
from rollcall.plans.quality import STAGING_CHECKS
from rollcall.plans.staging import MODELS, open_readable_views
from rollcall.plans.views import StagingViews
from rollcall.session import create_small_dataframe
from rollcall.sources.database import Database
from rollcall.sources.store import CHECK_RESULTS, Store

STAGING_SCHEMA = "staging"

# Every row fails these checks, which yields row counts from the scans the real checks already run.
_ROW_COUNT_CHECKS = tuple(
    Expression(model.name, "", "row_count", "false") for model in MODELS
)
_METRIC_CHECK_TYPES = {
    "null_values": NotNull,
    "repeated_ids": Unique,
    "orphans": Relationship,
}


@dataclass(frozen=True)
class ValidationResult:
    """The run number, check report and per-view row counts of one warehouse validation."""

    test_no: int
    report: Report
    row_counts: dict[str, int | None]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each view's row count and failures by check type, null where a check errored."""

        def sum_failures(model: str, check_type: type) -> int | None:
            failure_counts = [
                n
                for check, n in self.report.results
                if check.model == model and isinstance(check, check_type)
            ]
            return (
                None
                if None in (self.row_counts[model], *failure_counts)
                else sum(failure_counts)
            )

        rows = [
            (
                self.test_no,
                model,
                count,
                *(
                    sum_failures(model, check_type)
                    for check_type in _METRIC_CHECK_TYPES.values()
                ),
            )
            for model, count in self.row_counts.items()
        ]
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in ("row_count", *_METRIC_CHECK_TYPES)
        )
        return create_small_dataframe(
            spark, rows, f"test_no int, model_name string, {metrics_ddl}"
        )


class ReloadedWarehouse:
    """Replicas of the source tables in one folder, with their staging views in ``schema``."""

    def __init__(self, warehouse: Store, schema: str = STAGING_SCHEMA):
        self.warehouse, self.schema = warehouse, schema
        self.results = warehouse.table(CHECK_RESULTS)

    def reload(
        self, source: Store | Database, load_id: str | None = None
    ) -> ValidationResult:
        """Overwrite every table, which also repairs corrupt replicas, then ``test`` the views."""
        replicate(source, self.warehouse, load_id=load_id)
        publication = Publication(self.warehouse.spark, self.warehouse.folder)
        publication.publish_views_once(self.warehouse, self.schema)
        return self.test()

    def test(self) -> ValidationResult:
        """Run the staging checks on the catalog views and append the report to ``results``.

        An unreadable table causes errors only in the checks that depend on it.
        """
        spark = self.warehouse.spark
        views = StagingViews(self.warehouse, self.schema)
        views.create([model for model in MODELS if not views.has(model)])
        models = open_readable_views(lambda model: spark.table(views.name_of(model)))
        counts = iter(count_failures(models, [*_ROW_COUNT_CHECKS, *STAGING_CHECKS]))
        row_counts = {model.name: next(counts) for model in MODELS}
        report = Report(list(zip(STAGING_CHECKS, counts, strict=True)))
        report.warn()

        test_no = self.results.notes.get("tests", 0) + 1
        report_df = report.to_frame(spark).select(lit(test_no).alias("test_no"), "*")
        self.results.append(report_df.coalesce(1), {"tests": test_no})
        return ValidationResult(test_no, report, row_counts)
