"""The staging layer: rename and cast the columns of the four raw tables, one row per raw row.

Nothing is filtered, trimmed or deduplicated here, so data quality checks see the data as received.
Values that fail to cast become null. The views are not materialized; casts run on each scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rollcall.functions.casts import build_cast_sql
from rollcall.operators.checks import is_check_error, reason
from rollcall.operators.keys import deduplicate_by_key
from rollcall.sources.store import Store

log = logging.getLogger(__name__)

# RSVP status codes.
UNANSWERED, ACCEPTED, DECLINED = 0, 1, 2
STATUSES = {"unanswered": UNANSWERED, "accepted": ACCEPTED, "declined": DECLINED}


@dataclass(frozen=True)
class Model:
    """The definition of a staging view.

    ``columns`` holds (raw name, staged name, type) tuples, with the id first. ``dates`` maps raw
    timestamp columns to the date columns derived from them.
    """

    name: str
    source: str
    columns: Sequence[tuple[str, str, str]]
    dates: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][1]

    @property
    def raw_names(self) -> list[str]:
        return [raw_name for raw_name, _, _ in self.columns]

    @property
    def staged_names(self) -> list[str]:
        return [staged_name for _, staged_name, _ in self.columns]

    def stage(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Rename and cast the columns of ``raw``, dropping unmapped ones not listed in ``keep``."""
        return raw.selectExpr(*keep, *self.select_list(raw.schema))

    def select_list(self, raw: StructType) -> list[str]:
        """Build the SQL expressions for the staged columns from the ``raw`` schema."""
        if missing := [name for name in self.raw_names if name not in raw.names]:
            raise ValueError(
                f"{self.source} lacks the columns {missing} that {self.name} needs"
            )
        columns = [
            *self.columns,
            *(
                (time_col, date_col, "date")
                for time_col, date_col in self.dates.items()
            ),
        ]
        return [
            f"{build_cast_sql(name, raw[name].dataType, dtype)} AS {alias}"
            for name, alias, dtype in columns
        ]

    def limited_to(self, raw_names: Sequence[str]) -> Model:
        """Return a copy of the model with only the columns derivable from ``raw_names``."""
        columns = [column for column in self.columns if column[0] in raw_names]
        dates = {
            time_col: date_col
            for time_col, date_col in self.dates.items()
            if time_col in raw_names
        }
        return replace(self, columns=columns, dates=dates)


TEAMS = Model(
    "stg_teams",
    "teams",
    [
        ("team_id", "team_id", "string"),
        ("team_activity", "activity", "string"),
        ("country_code", "country_code", "string"),
        ("created_at", "created_time", "timestamp_ntz"),
    ],
)
MEMBERSHIPS = Model(
    "stg_memberships",
    "memberships",
    [
        ("membership_id", "membership_id", "string"),
        ("group_id", "team_id", "string"),
        ("role_title", "role_title", "string"),
        ("joined_at", "joined_time", "timestamp_ntz"),
    ],
    dates={"joined_at": "joined_date"},
)
EVENTS = Model(
    "stg_events",
    "team_events",
    [
        ("event_id", "event_id", "string"),
        ("team_id", "team_id", "string"),
        ("event_start", "event_start_time", "timestamp_ntz"),
        ("event_end", "event_end_time", "timestamp_ntz"),
        ("latitude", "latitude", "double"),
        ("longitude", "longitude", "double"),
        ("created_at", "created_time", "timestamp_ntz"),
    ],
)
RSVPS = Model(
    "stg_event_rsvps",
    "event_rsvps",
    [
        ("event_rsvp_id", "event_rsvp_id", "string"),
        ("event_id", "event_id", "string"),
        ("membership_id", "membership_id", "string"),
        ("rsvp_status", "rsvp_status_code", "int"),
        ("responded_at", "responded_time", "timestamp_ntz"),
    ],
    dates={"responded_at": "responded_date"},
)
MODELS = (TEAMS, MEMBERSHIPS, EVENTS, RSVPS)
RAW_TABLES = tuple(model.source for model in MODELS)


class Staged:
    """Lazily opened staging views over a directory of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.store = Store(spark, data_dir)

    @cached_property
    def teams(self) -> DataFrame:
        return self.view(TEAMS)

    @cached_property
    def memberships(self) -> DataFrame:
        return self.view(MEMBERSHIPS)

    @cached_property
    def events(self) -> DataFrame:
        return self.view(EVENTS)

    @cached_property
    def rsvps(self) -> DataFrame:
        return self.view(RSVPS)

    def view(self, model: Model) -> DataFrame:
        return model.stage(self.store.read(model.source))

    def views(self, models: Sequence[Model] = MODELS) -> dict[str, DataFrame]:
        return {model.name: self.view(model) for model in models}

    def usable_views(self) -> dict[str, DataFrame]:
        """Stage whichever tables and columns are available, so that their checks can still run."""

        def stage_available_columns(model: Model) -> DataFrame:
            raw = self.store.read(model.source)
            return model.limited_to(raw.columns).stage(raw)

        return open_readable_views(stage_available_columns)

    def publish(self, models: Sequence[Model] = MODELS) -> dict[str, DataFrame]:
        """Register each model as a temporary view under its name, for use with ``spark.sql``."""
        views = self.views(models)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views


def open_readable_views(
    open_view: Callable[[Model], DataFrame],
) -> dict[str, DataFrame]:
    """Return views by model name, skipping those whose table is missing or unreadable."""
    views = {}
    for model in MODELS:
        try:
            views[model.name] = open_view(model)
        except Exception as error:
            if not is_check_error(error):
                raise
            log.warning("%s cannot be opened: %s", model.name, reason(error))
    return views


def has_status() -> Column:
    """Return whether a staged RSVP has a known status, and so counts as an invitation."""
    return col("rsvp_status_code").isin(*STATUSES.values())


def is_answer() -> Column:
    """Return whether a staged RSVP is accepted or declined, which indicates member activity."""
    return col("rsvp_status_code").isin(ACCEPTED, DECLINED)


def deduplicate_by_id(
    model: Model, staged: DataFrame, through: str | None = None
) -> DataFrame:
    """Keep the minimum row per non-null id, with model columns up to and including ``through``."""
    columns = model.staged_names
    return deduplicate_by_key(
        staged, model.key, columns[1 : columns.index(through or columns[-1]) + 1]
    )


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of teams."""
    return Staged(spark, data_dir).publish([TEAMS])[TEAMS.name]


def stg_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of memberships, with the join date."""
    return Staged(spark, data_dir).publish([MEMBERSHIPS])[MEMBERSHIPS.name]


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of events, with coordinates at full precision."""
    return Staged(spark, data_dir).publish([EVENTS])[EVENTS.name]


def stg_event_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of RSVPs, with the response date."""
    return Staged(spark, data_dir).publish([RSVPS])[RSVPS.name]
