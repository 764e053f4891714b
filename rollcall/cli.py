"""The command line: ``python -m rollcall <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from pyspark.sql import SparkSession

from rollcall.catalog import JOBS
from rollcall.operators.checks import Report, run_checks
from rollcall.plans import comparisons, declared, ingest, quality, refresh
from rollcall.plans.changed_dates import refresh_changed_dates
from rollcall.plans.late_rows import DirtyDateRefresher
from rollcall.plans.publishing import DEFAULT_SCHEMA, Publication
from rollcall.plans.reloading import STAGING_SCHEMA, ReloadedWarehouse
from rollcall.plans.resync import resync
from rollcall.plans.rollup import ROLLUP, RollupTable
from rollcall.plans.staging import RSVPS, Staged
from rollcall.plans.upkeep import CHANGES_TABLE, RollupUpkeep
from rollcall.plans.warehouse import Warehouse
from rollcall.session import build_session
from rollcall.sources.csv_files import MAX_RECORD_BYTES
from rollcall.sources.database import URL_VARIABLE, Database
from rollcall.sources.store import Store
from rollcall.streaming.job import Pace, read_table_stream

DATABASE = "database"

_OPTION_TYPES: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check failed or could not run."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "upkeep" and args.as_of and not args.full_refresh:
        parser.error("--as-of goes with --full-refresh")
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {_get_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    spark = build_session()
    report = args.run(spark, args)
    if report is None:
        return 0
    report.to_frame(spark).show(len(report.results), truncate=False)
    return 0 if report.passed else 1


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one table per CSV file of a folder."""
    quarantine = Store(spark, args.quarantine) if args.quarantine else None
    target = _open_table_store(spark, args.target)
    options = args.load_id, args.infer_types, args.multi_line, args.max_record_bytes
    ingest.upload_folder(args.folder, target, quarantine, *options)


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the tables of a source schema into a folder, as they are."""
    source = _open_table_store(spark, args.source)
    target = Store(spark, args.target)
    ingest.replicate(source, target, args.include, args.load_id)


def _reload(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Copy the source tables again under their published views, and run the staging checks."""
    warehouse = ReloadedWarehouse(Store(spark, args.target), args.schema)
    return warehouse.reload(_open_table_store(spark, args.source), args.load_id).report


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored RSVP rollup up to date, incrementally unless told otherwise."""
    staged = Staged(spark, args.raw)
    warehouse = Store(spark, args.target)
    rollup = RollupTable.for_source(staged.store, warehouse, args.grain)
    if args.late_rows:
        DirtyDateRefresher(warehouse, rollup).run(staged.store.read(RSVPS.source))
    elif args.changed_dates:
        refresh_changed_dates(rollup, staged.store.read(RSVPS.source))
    else:
        refresh.build(staged, rollup, args.full_refresh, args.lookback_days)


def _upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the rollup exact under change capture: by default, follow the change files."""
    source = Store(spark, args.raw)
    upkeep = RollupUpkeep(Store(spark, args.target), args.grain)
    if args.full_refresh:
        received = source.read(CHANGES_TABLE) if source.has(CHANGES_TABLE) else None
        upkeep.full_refresh(source.read(RSVPS.source), received, args.as_of)
    elif args.backfill:
        upkeep.backfill(*args.backfill)
    elif args.batches:
        changes = source.read(CHANGES_TABLE)
        upkeep.deliver(changes.where(changes["batch_no"].between(*args.batches)))
    else:
        pace = Pace(args.files_per_batch, args.interval)
        upkeep.follow(read_table_stream(source, CHANGES_TABLE, pace), pace)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute an inclusive range of dates in the stored rollup."""
    raw = Store(spark, args.raw).read(RSVPS.source)
    RollupTable(Store(spark, args.target)).backfill(raw, args.first, args.last)


def _check(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Check the staging views and, given a target, its rollup: by default or as a file declares."""
    models, checks = Staged(spark, args.raw).usable_views(), list(
        quality.STAGING_CHECKS
    )
    if args.target:
        models[ROLLUP] = RollupTable(Store(spark, args.target)).read()
        checks += [*quality.ROLLUP_CHECKS, quality.ROLLUP_KEY_IS_UNIQUE]
    if not (args.checks or args.save):
        return run_checks(models, checks)
    named = {f"{check.model}.{check.column}.{check.name}": check for check in checks}
    named = declared.load_checks(spark, args.checks) if args.checks else named
    return declared.store_failures(
        Store(spark, args.save).table(declared.FAILURES_TABLE), models, named
    )


def _reconcile(
    spark: SparkSession, args: argparse.Namespace
) -> comparisons.ComparisonReport:
    """Verify that the numbers add up between the tables that a file pairs up."""
    table = Store(spark, args.save).table(comparisons.DIFFERENCES_TABLE)
    declared_pairs = comparisons.load_comparisons(spark, args.comparisons)
    return comparisons.store_differences(table, Store(spark, args.raw), declared_pairs)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Name the staging views and the stored rollup in SQL, and print the rollup's plain export."""
    publication = Publication(spark, args.target)
    rollup = refresh.get_or_build_rollup(spark, args.raw, args.target).read()
    publication.publish(Store(spark, args.raw), rollup, args.schema)
    print(publication.export_folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement on what is published in a folder."""
    Publication(spark, args.target).attach()
    spark.sql(args.statement).show(args.show, truncate=False)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and merge the change deliveries not yet applied, and store each team's figures."""
    warehouse = Warehouse(Store(spark, args.raw), Store(spark, args.target))
    warehouse.run()
    if args.schema:
        warehouse.publish(args.schema)


def _resync(
    spark: SparkSession, args: argparse.Namespace
) -> comparisons.ComparisonReport | None:
    """Mend what change capture has lost, from extracts of the source tables."""
    drift = resync(
        Store(spark, args.extracts), Store(spark, args.target), args.as_of, args.dry_run
    )
    drift.groupBy("table_name", "drift").count().orderBy("table_name", "drift").show(
        truncate=False
    )
    return (
        comparisons.ComparisonReport({"extracts": drift.count()})
        if args.dry_run
        else None
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that no table of a target needs any more. Nothing is removed."""
    store = Store(spark, args.target)
    for name in store.names():
        for folder in store.table(name).unused_folders():
            print(folder)


def _chain(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Upload, replicate, stage, build and check, resuming a run that was stopped."""
    return ingest.run_all(spark, args.folder, args.target, args.grain)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the jobs that the list command shows."""
    job = JOBS[args.name]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _get_job_options(job)
    }
    if "files_per_batch" in args:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rollcall", description="Team, event and RSVP analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")
    either = f"a folder, or '{DATABASE}' for the one named in {URL_VARIABLE}"

    def command(run: Callable, **positional: str) -> argparse.ArgumentParser:
        each = commands.add_parser(
            run.__name__.lstrip("_"), help=_get_docstring_summary(run)
        )
        each.set_defaults(run=run)
        for name, meaning in positional.items():
            each.add_argument(name, help=meaning)
        return each

    upload = command(_upload, folder="the folder of CSV files", target=either)
    upload.add_argument(
        "--quarantine", help="folder for rejected lines; by default the target"
    )
    upload.add_argument(
        "--infer-types", action="store_true", help="load numbers as numbers"
    )
    upload.add_argument(
        "--multi-line", action="store_true", help="let quoted fields span lines"
    )
    upload.add_argument(
        "--max-record-bytes",
        type=int,
        default=MAX_RECORD_BYTES,
        help="quarantine a record that spans lines and is longer than this",
    )
    replicate = command(_replicate, source=either, target="the folder for the copies")
    replicate.add_argument(
        "--include", default="%", help="a LIKE pattern for table names"
    )
    reload = command(_reload, source=either, target="the folder for the copies")
    reload.add_argument(
        "--schema", default=STAGING_SCHEMA, help="where the views are named"
    )
    for each in (upload, replicate, reload):
        each.add_argument(
            "--load-id", help="repeat it to skip the tables that are already loaded"
        )

    folders = {
        "raw": "the folder of raw tables",
        "target": "the folder that holds the rollup",
    }
    build = command(_build, **folders)
    mode = build.add_mutually_exclusive_group()
    mode.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all history"
    )
    mode.add_argument(
        "--lookback-days", type=int, help="also replace this many earlier days"
    )
    mode.add_argument(
        "--late-rows", action="store_true", help="replace the dates that got rows"
    )
    mode.add_argument(
        "--changed-dates", action="store_true", help="replace the dates that differ"
    )
    upkeep = command(_upkeep, **folders)
    kind = upkeep.add_mutually_exclusive_group()
    span = {"nargs": 2, "metavar": ("FIRST", "LAST")}
    kind.add_argument(
        "--full-refresh", action="store_true", help="start over from the source"
    )
    kind.add_argument("--batches", type=int, help="apply these change batches", **span)
    kind.add_argument(
        "--backfill", type=date.fromisoformat, help="recompute these dates", **span
    )
    extracted = {"type": datetime.fromisoformat, "help": "when the rows were extracted"}
    upkeep.add_argument("--as-of", **extracted)
    _add_pace_arguments(upkeep)
    backfill = command(_backfill, **folders)
    for end in ("first", "last"):
        backfill.add_argument(
            end, type=date.fromisoformat, help=f"the {end} date, as YYYY-MM-DD"
        )
    check = command(_check, raw=folders["raw"])
    check.add_argument("target", nargs="?", help=folders["target"])
    check.add_argument(
        "--checks", help="a JSON file of checks to run instead of the built-in ones"
    )
    check.add_argument("--save", help="a folder in which to store the failing rows")
    reconcile = command(
        _reconcile, raw=folders["raw"], comparisons="a JSON file of comparisons"
    )
    reconcile.add_argument("--save", help="a folder in which to store the differences")
    command(_publish, **folders).add_argument("--schema", default=DEFAULT_SCHEMA)
    sql = command(
        _sql, target="the folder that was published to", statement="the SQL to run"
    )
    sql.add_argument("--show", type=int, default=20, help="rows to print")
    sync = command(_sync, raw=folders["raw"], target="the folder of the warehouse")
    sync.add_argument(
        "--schema", help="also copy the teams, and name the staging views here"
    )
    mend = command(
        _resync, extracts="the folder of extracts", target="a folder of sync or upkeep"
    )
    mend.add_argument("as_of", **extracted)
    mend.add_argument(
        "--dry-run", action="store_true", help="only list the rows that differ"
    )
    command(_unused, target="a folder of stored tables")
    chain = command(
        _chain, folder="the folder of CSV files", target="the folder for all layers"
    )
    for each in (build, upkeep, chain):
        each.add_argument(
            "--grain",
            choices=["day", "month", "year"],
            help="how a full build partitions the rollup; by default as suits the data's size",
        )

    jobs = command(_job).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in JOBS.items():
        _add_job_arguments(jobs.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of raw tables")
    parser.add_argument(
        "--output", help="a new folder for the result, as plain Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parameters = inspect.signature(job).parameters
    for name, read in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        default = parameters[name].default
        parser.add_argument(
            flag, type=read, default=default, help="default: %(default)s"
        )
    if "pace" in parameters:
        _add_pace_arguments(parser)


def _add_pace_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files per micro-batch"
    )
    parser.add_argument(
        "--interval", help="keep running, and look for files this often"
    )


def _get_job_options(job: Callable) -> dict[str, Callable[[str], Any]]:
    """The job's optional parameters that a flag can give, with the function that reads each."""
    options = {}
    for name, hint in get_type_hints(job).items():
        is_optional = type(None) in get_args(hint)
        kind = get_args(hint)[0] if is_optional else hint
        if name != "data_dir" and kind in _OPTION_TYPES:
            options[name] = _OPTION_TYPES[kind]
    return options


def _open_table_store(spark: SparkSession, location: str) -> Store | Database:
    return (
        Database.from_environment(spark)
        if location == DATABASE
        else Store(spark, location)
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
