"""Registry of jobs that can be run by name on a directory of raw tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.learning import behaviour, effects, forecasts, identity, places, segments
from rollcall.plans import (
    answers,
    attendance,
    audits,
    comparisons,
    declared,
    history,
    ingest,
    late_rows,
    members,
    publishing,
    quality,
    refresh,
    regions,
    staging,
    teams,
    upkeep,
    uploads,
    warehouse,
)
from rollcall.streaming import activity, arrivals, sync

_JOB_MODULES = (
    *(ingest, uploads, staging, refresh, late_rows, upkeep, publishing),
    *(quality, declared, comparisons, audits, history, warehouse),
    *(attendance, regions, members, answers, teams),
    *(sync, arrivals, activity),
    *(behaviour, forecasts, effects, places, segments, identity),
)


def _is_job(member: object) -> bool:
    """Return whether ``member`` is a function ``(spark, data_dir, ...) -> DataFrame``."""
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation == "DataFrame"


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
