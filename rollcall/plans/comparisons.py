"""Table-to-table comparisons defined in a config file.

The file is a JSON list. Each entry has a ``name``, a ``left`` and a ``right`` ``ComparisonSide``,
a list of SQL ``keys`` and a list of ``measures`` (see ``Measure``). Set ``right_keys`` if the right
table uses different key names. See ``example_comparisons.json`` for the format.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rollcall.operators.changes import apply_changes
from rollcall.operators.keys import union_all
from rollcall.operators.reconciliation import Measure, reconcile
from rollcall.operators.skew import bounded_tasks
from rollcall.plans.staging import MODELS
from rollcall.session import run_concurrently, create_small_dataframe
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.store import Store
from rollcall.sources.table import Table

log = logging.getLogger(__name__)

DIFFERENCES_TABLE = "comparison_differences"

_MIN_KEY_COLUMNS = 2


@dataclass(frozen=True)
class ComparisonSide:
    """A ``table`` or staging view to compare, read from the raw store or another ``folder``.

    If ``changes`` is set, that change log is applied first, keyed on the table's first column.
    """

    table: str
    folder: str | None = None
    changes: str | None = None

    def read(self, raw_store: Store) -> DataFrame:
        store = Store(raw_store.spark, self.folder) if self.folder else raw_store
        model = next((model for model in MODELS if model.name == self.table), None)
        df = store.read(model.source if model else self.table)
        if self.changes:
            changes = store.read(self.changes)
            common_cols = [name for name in df.columns if name in changes.columns]
            df = apply_changes(df.select(*common_cols), changes, df.columns[0])
        return model.stage(df) if model else df


@dataclass(frozen=True)
class Comparison:
    """Two tables whose ``measures`` should match when grouped by ``keys``."""

    name: str
    left: ComparisonSide
    right: ComparisonSide
    keys: Sequence[str]
    measures: Sequence[Measure]
    right_keys: Sequence[str] | None = None

    def differences(self, raw_store: Store) -> DataFrame:
        left = self.left.read(raw_store)
        right = self.right.read(raw_store)
        return reconcile(left, right, self.keys, self.measures, self.right_keys)


@dataclass(frozen=True)
class ComparisonReport:
    """Difference counts per comparison, in declaration order."""

    results: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.results.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, n, "fail" if n else "pass") for name, n in self.results.items()]
        return create_small_dataframe(
            spark, rows, "comparison string, differences bigint, status string"
        )


def load_comparisons(spark: SparkSession, path: str | None = None) -> list[Comparison]:
    """Load comparisons from ``path``, defaulting to the bundled examples.

    Raises ``ValueError`` if an entry is malformed.
    """
    example = files("rollcall.plans") / "example_comparisons.json"
    text = (
        HadoopFileSystem(spark, path).text(path)
        if path
        else example.read_text(encoding="utf-8")
    )
    comparisons = []
    for entry in json.loads(text):
        try:
            spec = Comparison(**entry)
            sides = {
                "left": ComparisonSide(**spec.left),
                "right": ComparisonSide(**spec.right),
            }
            measures = [Measure(**measure) for measure in spec.measures]
        except TypeError as error:
            raise ValueError(f"The comparison {entry} is malformed: {error}") from error
        comparisons.append(replace(spec, **sides, measures=measures))
    return comparisons


def store_differences(
    table: Table, raw_store: Store, comparisons: Sequence[Comparison]
) -> ComparisonReport:
    """Overwrite ``table`` with all differences and save per-comparison counts as commit metadata.

    The compared tables are not modified. Key columns that a comparison does not use are null.
    """
    names = [c.name for c in comparisons]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Expected one or more comparisons with different names, not {names}"
        )
    max_keys = max(_MIN_KEY_COLUMNS, *(len(c.keys) for c in comparisons))

    def build_differences(comparison: Comparison) -> DataFrame:
        df = comparison.differences(raw_store)
        n_keys = len(comparison.keys)
        nulls = (
            lit(None).cast("string").alias(f"key_{i + 1}")
            for i in range(n_keys, max_keys)
        )
        label = lit(comparison.name).alias("comparison")
        return df.select(label, *df.columns[:n_keys], *nulls, *df.columns[n_keys:])

    totals = {
        str(i): count_if(col("comparison") == name) for i, name in enumerate(names)
    }
    input_dfs = (
        side.read(raw_store) for c in comparisons for side in (c.left, c.right)
    )
    # When many keys differ, a task holds roughly one aggregation group per input row.
    with bounded_tasks(*input_dfs):
        differences = union_all(
            run_concurrently(table.spark, build_differences, comparisons)
        )
        staged_write = table.write(differences, afresh=True, totals=totals)
    report = ComparisonReport(
        {name: staged_write.totals[str(i)] for i, name in enumerate(names)}
    )
    table.publish(staged_write, notes={"results": report.results})
    for name, count in report.results.items():
        level, outcome = (
            (logging.WARNING, "failed") if count else (logging.INFO, "passed")
        )
        log.log(level, "The comparison %s %s with %d differences", name, outcome, count)
    return report


def reconcile_declared_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    comparisons_file: str | None = None,
) -> DataFrame:
    """Run the comparisons in ``comparisons_file``, then store and return all differences.

    By default, compare each table's counts before and after applying its change log.
    """
    table = Store(spark, target).table(DIFFERENCES_TABLE)
    store_differences(
        table, Store(spark, data_dir), load_comparisons(spark, comparisons_file)
    )
    return table.read()
