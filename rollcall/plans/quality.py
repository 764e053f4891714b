"""Data quality checks for the staging views and the rollup, and queries for the failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StringType

from rollcall.operators.checks import (
    AcceptedValues,
    Check,
    Expression,
    Models,
    NotNull,
    Relationship,
    Unique,
    label_rows,
    run_checks,
)
from rollcall.operators.keys import union_all
from rollcall.operators.profile import profile_columns
from rollcall.operators.skew import HotKeys, flag_existing_keys, salted_join
from rollcall.plans.refresh import get_or_build_rollup
from rollcall.plans.rollup import KEYS, MEMBER_COUNTS, ROLLUP, ROW_COUNTS
from rollcall.plans.staging import (
    EVENTS,
    MEMBERSHIPS,
    MODELS,
    RAW_TABLES,
    RSVPS,
    STATUSES,
    TEAMS,
    Model,
    Staged,
    has_status,
)
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store

FOREIGN_KEYS = (
    Relationship(MEMBERSHIPS.name, "team_id", TEAMS.name),
    Relationship(EVENTS.name, "team_id", TEAMS.name),
    Relationship(RSVPS.name, "event_id", EVENTS.name),
    Relationship(RSVPS.name, "membership_id", MEMBERSHIPS.name),
)
KNOWN_STATUS = AcceptedValues(RSVPS.name, "rsvp_status_code", tuple(STATUSES.values()))

STAGING_CHECKS = (
    *(Unique(model.name, model.key) for model in MODELS),
    *(NotNull(model.name, column) for model in MODELS for column in model.staged_names),
    *FOREIGN_KEYS,
    KNOWN_STATUS,
)

# Events have no such column. The check is reported as an error, and the others still run.
EVENTS_HAVE_MEMBERS = NotNull(EVENTS.name, "membership_id")

_ROWS = ROW_COUNTS["unanswered"]
_MEMBERS = MEMBER_COUNTS["unanswered"]
ROLLUP_CHECKS = (
    *(NotNull(ROLLUP, column) for column in (*KEYS, _ROWS, _MEMBERS)),
    *(Unique(ROLLUP, column) for column in KEYS),
    Relationship(ROLLUP, "event_id", EVENTS.name),
    Expression(ROLLUP, _ROWS, "non_negative", f"{_ROWS} >= 0"),
    Expression(ROLLUP, _MEMBERS, "non_negative", f"{_MEMBERS} >= 0"),
    Expression(ROLLUP, _MEMBERS, "at_most_rsvps", f"{_MEMBERS} <= {_ROWS}"),
)

# Valid data fails the per-column uniqueness checks above; only the composite key is unique.
ROLLUP_KEY_IS_UNIQUE = Unique(ROLLUP, ",".join(KEYS))

EVENT_RULES = {
    "ends_after_start": "event_end_time >= event_start_time",
    "created_before_start": "created_time <= event_start_time",
    "latitude_in_range": "latitude BETWEEN -90 AND 90",
    "longitude_in_range": "longitude BETWEEN -180 AND 180",
}


def find_duplicate_keys(model: Model, staged: DataFrame) -> DataFrame:
    """Return duplicate primary keys with their total and distinct row counts."""
    return (
        staged.where(col(model.key).isNotNull())
        .groupBy(*model.staged_names)
        .count()
        .groupBy(col(model.key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .where(col("row_count") > 1)
        .select(lit(model.source).alias("table_name"), "*")
    )


def orphans(
    views: Models, foreign_keys: Sequence[Relationship] = FOREIGN_KEYS
) -> DataFrame:
    """Return rows whose foreign key has no parent, labelled with the raw table and column names."""
    violations = []
    for model in MODELS:
        checks = [check for check in foreign_keys if check.model == model.name]
        hot_keys_per_check = HotKeys.of_each(
            views[model.name], *(check.column for check in checks)
        )
        staged_to_raw = dict(zip(model.staged_names, model.raw_names))
        violations += [
            check.violations(views, hot_keys).select(
                lit(model.source).alias("table_name"),
                lit(staged_to_raw[check.column]).alias("column_name"),
                col(model.key).alias("row_id"),
                col(check.column).alias("missing_key"),
            )
            for check, hot_keys in zip(checks, hot_keys_per_check)
        ]
    return union_all(violations)


def classify_rsvps(
    raw: DataFrame, events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Label each raw RSVP with an ``outcome``: the first check it fails, or ``clean``."""
    columns = [
        "event_rsvp_id",
        "event_id",
        "membership_id",
        "rsvp_status",
        "responded_time",
    ]
    rsvps = RSVPS.stage(raw, keep=["rsvp_status"])
    hot_ids, hot_events, hot_members = HotKeys.of_each(rsvps, *columns[:3])
    duplicate_keys = Unique(RSVPS.name, RSVPS.key).violations({RSVPS.name: rsvps})
    flagged = salted_join(rsvps, duplicate_keys, RSVPS.key, hot=hot_ids)
    flagged = flag_existing_keys(flagged, events, "event_id", "has_event", hot_events)
    flagged = flag_existing_keys(
        flagged, memberships, "membership_id", "has_member", hot_members
    )

    has_null = greatest(*map(isnull, columns))
    outcome = (
        when(has_null, "null_value")
        .when(~has_status().eqNullSafe(True), "bad_status")
        .when(col("row_count").isNotNull(), "repeated_id")
        .when(~col("has_event"), "unknown_event")
        .when(~col("has_member"), "unknown_member")
        .otherwise("clean")
    )
    return flagged.select(*columns, outcome.alias("outcome"))


def staging_checks_report(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[Check] = (*STAGING_CHECKS, EVENTS_HAVE_MEMBERS),
) -> DataFrame:
    """Run the checks on the staging views, and report each as pass, fail or error."""
    return run_checks(Staged(spark, data_dir).usable_views(), checks).to_frame(spark)


def serve_checks_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checks: Sequence[Check] = (*ROLLUP_CHECKS, ROLLUP_KEY_IS_UNIQUE),
) -> DataFrame:
    """Run the checks on the stored rollup, building it first if it does not exist."""
    models = {
        ROLLUP: get_or_build_rollup(spark, data_dir, target).read(),
        EVENTS.name: Staged(spark, data_dir).events,
    }
    return run_checks(models, checks).to_frame(spark).drop("model_name")


def check_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged RSVPs that fail not-null checks, with one row per null column."""
    rsvps = Staged(spark, data_dir).rsvps.select(*RSVPS.staged_names)
    null_conditions = {
        column: NotNull(RSVPS.name, column).fails() for column in rsvps.columns
    }
    return label_rows(rsvps, "column_name", null_conditions)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in all four tables; one variant means exact duplicates."""
    staged = Staged(spark, data_dir)
    return union_all(find_duplicate_keys(model, staged.view(model)) for model in MODELS)


def check_relationship_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail foreign-key checks."""
    return orphans(Staged(spark, data_dir).views())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw status codes outside the accepted values, with their row and event counts."""
    check = AcceptedValues(RSVPS.source, "rsvp_status", KNOWN_STATUS.values)
    raw = {RSVPS.source: Store(spark, data_dir).read(RSVPS.source)}
    return check.violations(raw, count_distinct("event_id").alias("event_count"))


def check_event_expressions(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = EVENT_RULES
) -> DataFrame:
    """Return staged events that violate the named SQL rules, with one row per violation."""
    failure_conditions = {name: ~expr(condition) for name, condition in rules.items()}
    return label_rows(
        Staged(spark, data_dir).events, "rule_name", failure_conditions
    ).select(
        "rule_name",
        "event_id",
        "event_start_time",
        "event_end_time",
        "created_time",
        "latitude",
        "longitude",
    )


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column for nulls, blanks, padding and its most frequent value."""
    store, tables = Store(spark, data_dir), {}
    for name in RAW_TABLES:
        raw = store.read(name)
        tables[name] = raw.select(
            *(f.name for f in raw.schema if f.dataType == StringType())
        )
    return profile_columns(spark, tables).drop("column_position", "total_chars")


def rsvp_quarantine_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the clean and quarantined RSVP tables and return their union."""
    staged = Staged(spark, data_dir)
    warehouse = Store(spark, target)
    classified = classify_rsvps(
        staged.store.read(RSVPS.source), staged.events, staged.memberships
    )
    is_clean = col("outcome") == "clean"
    with intermediate_scope(spark):
        classified = materialize(classified)
        clean = warehouse.save("clean_rsvps", classified.where(is_clean))
        quarantined = warehouse.save("quarantined_rsvps", classified.where(~is_clean))
    return clean.union(quarantined)
