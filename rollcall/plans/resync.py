"""Detect and repair changes missed by change data capture (CDC), using source table extracts.

A lost batch, or an update made while CDC was disabled, never appears in the change log and can only
be detected from the source. Each replica is therefore compared with an extract using checksums, and
mismatched keys are corrected like any other change. The rollup and team metrics are updated
incrementally from those corrections, and changes delivered after the extract are preserved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollcall.operators.keys import union_all
from rollcall.plans.staging import RSVPS
from rollcall.plans.upkeep import RollupUpkeep
from rollcall.plans.warehouse import CHANGE_LOGS, Warehouse
from rollcall.session import run_concurrently, intermediate_scope
from rollcall.sources.captured import Replica
from rollcall.sources.store import Store

DRIFT_TABLE = "replica_drift"


def resync(
    extracts: Store, target: Store, as_of: datetime, dry_run: bool = False
) -> DataFrame:
    """Reconcile each replica in ``target`` whose source table is present in ``extracts``.

    Overwrites and returns ``DRIFT_TABLE``, which lists each ``table_name`` and ``row_id`` that was
    ``missing``, ``surplus`` or ``different``, with its ``stored_rows`` and ``source_rows``. With
    ``dry_run``, only that table is written. Rerun an interrupted resync to complete it; the rerun
    reports only the remaining drift.
    """
    warehouse = Warehouse(extracts, target)
    maintainer = RollupUpkeep(target)
    sources = {
        warehouse.replicas[log]: model.source for log, model in CHANGE_LOGS.items()
    }
    sources[maintainer.rsvps] = RSVPS.source
    replicas = [r for r in sources if r.entries.exists and extracts.has(sources[r])]
    if not replicas:
        raise FileNotFoundError(
            f"{target.folder} replicates no table of {extracts.folder}"
        )

    def reconcile_replica(replica: Replica) -> DataFrame:
        repair = maintainer.resync if replica is maintainer.rsvps else replica.resync
        drift = (replica.drift if dry_run else repair)(
            extracts.read(sources[replica]), as_of
        )
        row_id = col(replica.key).cast("string").alias("row_id")
        return drift.select(
            lit(replica.name).alias("table_name"), row_id, *drift.columns[1:]
        )

    with intermediate_scope(target.spark):
        report = target.save(
            DRIFT_TABLE,
            union_all(run_concurrently(target.spark, reconcile_replica, replicas)),
        )
    if warehouse.runs and not dry_run:
        warehouse.close_run()
    return report
