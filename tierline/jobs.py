"""Job registry: discovers the functions that take a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierline.plans import (
    compliance,
    dashboards,
    data_quality,
    drills,
    estimates,
    gold,
    increments,
    lifecycle,
    monitoring,
    refresh,
    service,
    silver,
)
from tierline.streaming import backfills

_JOB_MODULES = (
    refresh,
    silver,
    gold,
    increments,
    dashboards,
    data_quality,
    monitoring,
    compliance,
    service,
    lifecycle,
    estimates,
    backfills,
    drills,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module
        and not name.startswith("_")
        and _is_job(member)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
