"""Declarative, read-only data quality checks.

A check can list its violations, and passes when there are none. ``run_checks`` only counts them,
and shares one scan among all row-level checks of a table.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import ClassVar

from pyspark import errors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from rollcall.operators.keys import union_all
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import run_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

# Errors caused by an invalid check or bad data. Cluster failures are not reported as check errors.
_CHECK_ERRORS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
)
UNREADABLE_TABLE = "[UNREADABLE_TABLE]"
# Matches the marker above and Spark's error conditions for a corrupt or missing file, which have no
# dedicated exception class.
_UNREADABLE_ERROR_PATTERN = re.compile(
    r"\[(?:UNREADABLE_TABLE|FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER).*"
)


def is_unreadable(error: Exception) -> bool:
    return _UNREADABLE_ERROR_PATTERN.search(str(error)) is not None


def is_check_error(error: Exception) -> bool:
    """Return whether the check or its table caused the error, so other checks can continue."""
    return isinstance(error, _CHECK_ERRORS) or is_unreadable(error)


def reason(error: Exception) -> str:
    """Extract the line of an error message that describes the cause."""
    match = _UNREADABLE_ERROR_PATTERN.search(str(error))
    return match[0] if match else str(error).partition("\n")[0]


@dataclass(frozen=True)
class Check(ABC):
    """An expectation about ``column`` of a named model. Multiple columns are comma-separated."""

    model: str
    column: str

    name: ClassVar[str]

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per violation."""

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the model's rows that cause the violations."""
        return self.violations(models)

    def count(self, models: Models) -> DataFrame:
        """Return the number of violations as a single-row DataFrame."""
        return self.violations(models).agg(F.count("*"))

    def needs(self) -> list[tuple[str, str]]:
        """Return the required (model, column) pairs."""
        return [(self.model, name) for name in self.column.split(",")]

    def can_run(self, models: Models) -> bool:
        """Return whether all dependencies exist. An empty column name requires only the model."""
        missing = [
            (model, name)
            for model, name in self.needs()
            if model not in models or name not in ("", *models[model].columns)
        ]
        if missing:
            log.warning("%s cannot run without %s", self, missing)
        return not missing


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null for passing rows."""

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].where(self.fails())


class NotNull(RowCheck):
    """Fails for each row where the column is null."""

    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Expression(RowCheck):
    """Fails for each row where the SQL ``condition`` is false. Null passes."""

    label: str
    condition: str

    @property
    def name(self) -> str:
        return self.label

    def fails(self) -> Column:
        return ~expr(self.condition)


class Unique(Check):
    """Fails for each duplicated value. Nulls are ignored, except in a composite key."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        df = models[self.model]
        columns = self.column.split(",")
        if len(columns) == 1:
            df = df.where(col(self.column).isNotNull())
        return (
            df.groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
            .where("row_count > 1")
        )

    def failing_rows(self, models: Models) -> DataFrame:
        """Return all rows with a duplicate key, excluding keys that contain a null."""
        columns = self.column.split(",")
        df = models[self.model].dropna(subset=columns)
        return salted_join(df, self.violations({self.model: df}), columns, "left_semi")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails for each distinct value not in ``values``. Null passes."""

    values: tuple

    name = "accepted_values"

    def violations(self, models: Models, *measures: Column) -> DataFrame:
        invalid_groups = self.failing_rows(models).groupBy(self.column)
        return invalid_groups.agg(F.count("*").alias("row_count"), *measures)

    def failing_rows(self, models: Models) -> DataFrame:
        # A null in the list would make IN return null for every unlisted value, letting it pass.
        value = col(self.column)
        accepted = [v for v in self.values if v is not None]
        return models[self.model].where(value.isNotNull() & ~value.isin(accepted))


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check: fails for each row whose non-null value is not in ``parent``.

    The referenced column is ``parent_column``, which defaults to the column of the same name.
    """

    parent: str
    parent_column: str | None = None

    name = "relationships"

    def violations(self, models: Models, hot_keys: HotKeys | None = None) -> DataFrame:
        return salted_join(
            self._children(models),
            self._keys(models),
            self.column,
            "left_anti",
            hot_keys,
        )

    def count(self, models: Models) -> DataFrame:
        child_counts = (
            self._children(models).groupBy(col(self.column).alias("key")).count()
        )
        parent_keys = self._keys(models).toDF("known")
        # Spark would push an anti join below the aggregation. If the parent were then too large to
        # broadcast, every child row would be shuffled, sending all rows of a hot key to one task.
        joined = child_counts.join(parent_keys, col("key") == col("known"), "left")
        orphaned = joined.where(isnull("known"))
        return orphaned.agg(coalesce(F.sum("count"), lit(0)))

    def needs(self) -> list[tuple[str, str]]:
        return [
            (self.model, self.column),
            (self.parent, self.parent_column or self.column),
        ]

    def _children(self, models: Models) -> DataFrame:
        return models[self.model].where(col(self.column).isNotNull())

    def _keys(self, models: Models) -> DataFrame:
        key = col(self.parent_column or self.column).alias(self.column)
        return models[self.parent].select(key).distinct()


@dataclass(frozen=True)
class Report:
    """Failure counts per check, in declaration order; ``None`` for a check that could not run."""

    results: list[tuple[Check, int | None]]
    # Optional user-defined names that override the default check names.
    names: Sequence[str] = ()

    @property
    def passed(self) -> bool:
        return all(failures == 0 for _, failures in self.results)

    def warn(self) -> None:
        """Log a warning unless all checks passed."""
        counts = [failures for _, failures in self.results]
        if not self.passed:
            summary = counts.count(0), len(counts), counts.count(None)
            log.warning(
                "The check run failed: %d of %d checks passed, %d erred", *summary
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        names = self.names or [check.name for check, _ in self.results]
        rows = [
            (
                c.model,
                c.column,
                name,
                n,
                "error" if n is None else "fail" if n else "pass",
            )
            for name, (c, n) in zip(names, self.results, strict=True)
        ]
        schema = "model_name string, column_name string, check_name string"
        return create_small_dataframe(
            spark, rows, f"{schema}, failures bigint, status string"
        )


def run_checks(models: Models, checks: Sequence[Check]) -> Report:
    """Build a report from ``count_failures`` and log a warning unless all checks pass."""
    report = Report(list(zip(checks, count_failures(models, checks), strict=True)))
    report.warn()
    return report


def count_failures(models: Models, checks: Sequence[Check]) -> list[int | None]:
    """Count the failures of each check, in a single job unless an error occurs.

    A check that errors or depends on an unreadable table yields ``None``. The others still run.
    """
    runnable = {
        index: check for index, check in enumerate(checks) if check.can_run(models)
    }
    failures = _try_count_failures(models, runnable)
    if isinstance(failures, Exception):
        failures = _count_failures_by_group(models, runnable)
    return [failures.get(index) for index in range(len(checks))]


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, prepending the condition's name, in one scan."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    labelled = df.select(explode(labels).alias(label_col), *df.columns)
    return labelled.where(col(label_col).isNotNull())


def _try_count_failures(
    models: Models, checks: Mapping[int, Check]
) -> dict[int, int] | Exception:
    try:
        return _count_together(models, checks)
    except Exception as error:
        if not is_check_error(error):
            raise
        return error


def _count_failures_by_group(
    models: Models, checks: Mapping[int, Check]
) -> dict[int, int]:
    """Run checks grouped by required tables, retrying individually if a check in a group errors."""
    groups, unreadable_groups = defaultdict(dict), []
    for index, check in checks.items():
        groups[frozenset(model for model, _ in check.needs())][index] = check

    def count_group(
        tables: frozenset[str], group_checks: Mapping[int, Check]
    ) -> dict[int, int]:
        result = _try_count_failures(models, group_checks)
        if not isinstance(result, Exception):
            return result
        if is_unreadable(result):
            unreadable_groups.append(tables)
        elif len(group_checks) > 1:
            return dict(
                ChainMap(
                    *(
                        count_group(tables, {i: check})
                        for i, check in group_checks.items()
                    )
                )
            )
        log.warning(
            "%d checks of %s could not run: %s",
            len(group_checks),
            sorted(tables),
            reason(result),
        )
        return {}

    spark = next(iter(models.values())).sparkSession
    group_counts = run_concurrently(
        spark, lambda group: count_group(*group), groups.items()
    )
    # Spark may evaluate a join without reading one side, but the check still depends on that table.
    is_readable = [
        not any(map(tables.issuperset, unreadable_groups)) for tables in groups
    ]
    return dict(ChainMap(*compress(group_counts, is_readable)))


def _count_together(models: Models, checks: Mapping[int, Check]) -> dict[int, int]:
    """Return failure counts keyed by check index, computed in a single job."""
    counts, row_check_aggs = [], defaultdict(list)
    for index, check in checks.items():
        if isinstance(check, RowCheck):
            row_check_aggs[check.model].append(
                struct(lit(index), count_if(check.fails()))
            )
        else:
            counts.append(check.count(models).select(lit(index), "*"))
    for model, pairs in row_check_aggs.items():
        counts.append(
            models[model].agg(array(*pairs).alias("pairs")).select(inline("pairs"))
        )
    return dict(union_all(counts).collect()) if counts else {}
