"""The daily RSVP rollup and its stored table.

The rollup has one row per event and response date, including null keys. For each status it counts
RSVP rows and distinct members. Unknown statuses are not counted, but still produce a rollup row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    unix_date,
)

from rollcall.functions.times import add_days, day
from rollcall.operators.keys import join_old_and_new
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.plans.staging import RSVPS, STATUSES
from rollcall.session import create_small_dataframe
from rollcall.sources.keyed import split_by_key_filter
from rollcall.sources.store import Store
from rollcall.sources.table import Table, date_partition_expr, choose_partition_grain

ROLLUP = "rsvp_daily_rollup"
KEYS = ("event_id", "responded_date")
ROW_COUNTS = {status: f"num_{status}_event_rsvps" for status in STATUSES}
MEMBER_COUNTS = {
    status: f"unique_members_with_{status}_event_rsvps" for status in STATUSES
}
MEASURES = (*ROW_COUNTS.values(), *MEMBER_COUNTS.values())

_MAX_PUSHED_RANGES = 32


def count_statuses(rsvps: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compute additive row counts by ``keys``: one per status, plus ``source_rows`` for all."""
    status = col("rsvp_status_code")
    return rsvps.groupBy(*keys).agg(
        *(
            count_if(status == code).alias(ROW_COUNTS[name])
            for name, code in STATUSES.items()
        ),
        count("*").alias("source_rows"),
    )


def count_per_member(rsvps: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Pre-aggregate RSVPs per member. The extra grouping key reduces skew from large events."""
    return count_statuses(rsvps, [*keys, "membership_id"])


def count_deltas_per_member(signed_rsvps: DataFrame) -> DataFrame:
    """Compute net ``count_per_member`` deltas from staged RSVPs with a ``sign`` of 1 or -1."""
    keys = [*KEYS, "membership_id"]
    counts = count_statuses(signed_rsvps, [*keys, "sign"])
    count_cols = [*ROW_COUNTS.values(), "source_rows"]
    deltas = counts.groupBy(*keys).agg(
        *(F.sum(col(c) * col("sign")).alias(c) for c in count_cols)
    )
    return deltas.where(greatest(*(col(name) != 0 for name in count_cols)))


def sum_over_members(per_member: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Aggregate one row per member and key into the six measures and ``source_rows``."""
    has_member_id = col("membership_id").isNotNull()
    return per_member.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in ROW_COUNTS.values()),
        *(
            count_if(has_member_id & (col(ROW_COUNTS[status]) > 0)).alias(column)
            for status, column in MEMBER_COUNTS.items()
        ),
        F.sum("source_rows").alias("source_rows"),
    )


def roll_up(rsvps: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compute the rollup from staged RSVPs.

    Three distinct counts in one aggregation would make Spark expand every row into four before the
    shuffle. A two-stage aggregation gives the same exact counts without the expansion.
    """
    return sum_over_members(count_per_member(rsvps, keys), keys).drop("source_rows")


def stage_date_range(
    raw: DataFrame, first: date | None, last: date | None = None
) -> DataFrame:
    """Stage the raw RSVPs in an inclusive date range, or all rows if neither bound is set."""
    if first is None and last is None:
        return RSVPS.stage(raw)
    first, last = first or date.min, last or date.max
    # Parseable timestamp strings sort in date order. Unlike a filter on the parsed date, this
    # predicate is pushed down to the scan, which can then skip whole row groups.
    if dict(raw.dtypes).get("responded_at") == "string":
        raw = raw.where(
            col("responded_at").between(first.isoformat(), f"{last.isoformat()}~")
        )
    return RSVPS.stage(raw).where(col("responded_date").between(day(first), day(last)))


def stage_dates(raw: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Stage the raw RSVPs for the given dates.

    Range predicates on the timestamp string are pushed down to skip the largest gaps between the
    dates. This is not possible if ``dates`` contains ``None``, which selects rows with a null date.
    """
    if dates and None not in dates and dict(raw.dtypes).get("responded_at") == "string":
        sorted_dates = sorted(dates)
        largest_gaps = sorted(pairwise(sorted_dates), key=lambda gap: gap[0] - gap[1])[
            : _MAX_PUSHED_RANGES - 1
        ]
        bounds = sorted(
            [
                sorted_dates[0],
                *(bound for gap in largest_gaps for bound in gap),
                sorted_dates[-1],
            ]
        )
        predicates = (
            f"responded_at BETWEEN '{lo}' AND '{hi}~'"
            for lo, hi in zip(bounds[::2], bounds[1::2])
        )
        raw = raw.where(" OR ".join(predicates))
    return RSVPS.stage(raw).where(is_in_dates(dates))


def is_in_dates(dates: Collection[date | None]) -> Column:
    """Return whether ``responded_date`` is in ``dates``, where ``None`` matches null."""
    date_literals = ", ".join(f"DATE '{d}'" for d in dates if d)
    is_listed = (
        expr(f"responded_date IN ({date_literals})") if date_literals else lit(False)
    )
    return is_listed.eqNullSafe(True) | (isnull("responded_date") & lit(None in dates))


def replace_dates(
    table: Table, updates: DataFrame, first: date, last: date, notes: dict | None = None
) -> None:
    """Overwrite an inclusive date range of a date-partitioned table with rows from ``updates``."""
    if last < first:
        raise ValueError(f"The range {first} to {last} is empty")
    partitions = table.partitions_between(first, last)
    in_range = col("responded_date").between(day(first), day(last))
    unchanged = table.read(partitions).where(~in_range)
    table.replace_partitions(
        unchanged.unionByName(updates.where(in_range)), partitions, notes
    )


@dataclass(frozen=True)
class IncrementalRun:
    """Metrics for an incremental run. ``mark`` is its starting high-water mark, as an ISO date."""

    mark: str | None
    rows_read: int
    keys_inserted: int
    keys_replaced: int
    accepted_change: int


class RollupTable:
    """The stored rollup, partitioned by date at the given ``grain``: day, month or year.

    Each write is a single atomic commit that rewrites only the affected partitions, so an
    interrupted or retried run neither loses nor duplicates data.
    """

    def __init__(self, store: Store, grain: str = "month"):
        self.layout = date_partition_expr("responded_date", grain)
        self.table = store.table(ROLLUP, self.layout)

    @classmethod
    def for_source(
        cls, source: Store, warehouse: Store, grain: str | None = None
    ) -> RollupTable:
        """Open the rollup in ``warehouse``. The default grain depends on the raw RSVP data size."""
        return cls(
            warehouse, grain or choose_partition_grain(source.size(RSVPS.source))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def between(self, first: date, last: date) -> DataFrame:
        """Read the rows in an inclusive date range, using partition pruning."""
        stored = self.table.read(self.table.partitions_between(first, last))
        return stored.where(col("responded_date").between(day(first), day(last)))

    def latest_date(self) -> date | None:
        """Return the high-water mark from the last partition, or ``None`` if no row has a date."""
        last_partition = self.table.partitions_between(None)[-1:]
        if not last_partition:
            return None
        dates = self.table.read(last_partition).select("responded_date")
        return dates.orderBy(desc("responded_date")).first()[0]

    def rebuild(self, raw: DataFrame, notes: dict | None = None) -> None:
        """Run a full refresh, overwriting the table with the rollup of all history."""
        self.table.replace(roll_up(RSVPS.stage(raw)), notes)

    def refresh(self, raw: DataFrame, run_id: str | None = None) -> IncrementalRun:
        """Recompute incrementally from the latest stored date onward, and upsert by key.

        Counts for the latest date are overwritten, not incremented. Keys are never deleted and
        earlier rows are ignored; ``refresh_with_lookback`` handles both cases. If no date is stored,
        all rows are read. Metrics are saved in the ``last_run`` note, along with ``run_id``.
        """
        high_water_mark = self.latest_date()
        updates = sum_over_members(
            count_per_member(stage_date_range(raw, high_water_mark))
        )
        partitions = (
            self.table.partitions_between(high_water_mark)
            if high_water_mark
            else self.table.partitions
        )
        stored = (
            self.table.read(partitions)
            if partitions
            else updates.drop("source_rows").limit(0)
        )

        old, new = col("old"), col("new")
        accepted_col = ROW_COUNTS["accepted"]
        merged = join_old_and_new(stored, updates, KEYS).select(
            *KEYS,
            *(coalesce(new[name], old[name]).alias(name) for name in MEASURES),
            new["source_rows"].alias("source_rows"),
            old.isNotNull().alias("was_stored"),
            (new[accepted_col] - coalesce(old[accepted_col], lit(0))).alias("change"),
        )
        is_upserted = col("source_rows").isNotNull()
        was_stored = col("was_stored")
        metrics = {
            "rows_read": coalesce(F.sum("source_rows"), lit(0)),
            "keys_inserted": count_if(is_upserted & ~was_stored),
            "keys_replaced": count_if(is_upserted & was_stored),
            "accepted_change": coalesce(F.sum("change"), lit(0)),
        }
        helper_cols = ["source_rows", "was_stored", "change"]
        pending_write = self.table.write(merged, totals=metrics, helpers=helper_cols)
        run = IncrementalRun(
            high_water_mark and high_water_mark.isoformat(), **pending_write.totals
        )
        self.table.publish(
            pending_write, partitions, {"last_run_id": run_id, "last_run": asdict(run)}
        )
        return run

    def refresh_with_lookback(self, raw: DataFrame, days: int) -> None:
        """Recompute and overwrite all dates starting ``days`` before the latest stored date."""
        if days < 0:
            raise ValueError("The lookback cannot be negative")
        high_water_mark = self.latest_date()
        if high_water_mark is None:
            self.rebuild(raw)
        else:
            self.backfill(raw, add_days(high_water_mark, -days), date.max)

    def backfill(self, raw: DataFrame, first: date, last: date) -> None:
        """Overwrite an inclusive date range, deleting keys that no longer have source rows."""
        replace_dates(
            self.table, roll_up(stage_date_range(raw, first, last)), first, last
        )

    def refresh_dates(
        self, rsvps: DataFrame, dates: Collection[date | None], notes: dict
    ) -> None:
        """Recompute ``dates`` from their staged ``rsvps``, rewriting only affected partitions."""
        dates_df = create_small_dataframe(
            rsvps.sparkSession, zip(dates), "responded_date date"
        )
        partitions = self.table.partitions_of(dates_df)
        unchanged = self.table.read(partitions).where(~is_in_dates(dates))
        self.table.replace_partitions(
            unchanged.unionByName(roll_up(rsvps)), partitions, notes
        )

    def replace_groups(
        self, group_keys: DataFrame, updates: DataFrame, notes: dict
    ) -> None:
        """Replace the stored rows whose key is in ``group_keys`` with ``updates``."""
        partitions = self.table.partitions_of(group_keys)
        unaffected, candidates = split_by_key_filter(
            self.table.read(partitions), group_keys, KEYS
        )
        # Rollup keys are unique, so there are no hot keys to salt.
        rows = updates.unionByName(
            filter_by_rollup_keys(candidates, group_keys, "left_anti", HotKeys())
        )
        rows = rows if unaffected is None else rows.unionByName(unaffected)
        self.table.replace_partitions(rows, partitions, notes)


def filter_by_rollup_keys(
    df: DataFrame,
    group_keys: DataFrame,
    how: str = "left_semi",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep rows whose rollup key is in the distinct ``group_keys``; ``left_anti`` drops them."""
    # A struct join key would also be null-safe, but Spark sorts primitive columns much faster.
    join_keys = {
        "_event": coalesce("event_id", lit("")),
        "_days": coalesce(unix_date("responded_date"), lit(0)),
        "_nulls": 2 * isnull("event_id").cast("int")
        + isnull("responded_date").cast("int"),
    }
    keys_df = group_keys.withColumns(join_keys).select(*join_keys)
    return salted_join(
        df.withColumns(join_keys), keys_df, list(join_keys), how, hot_keys
    ).drop(*join_keys)
