"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sunledger.plans import (
    auditing,
    blending,
    cubes,
    delivering,
    evaluating,
    exchange,
    fitting,
    hourly_model,
    legacy,
    observing,
    profiling,
    release,
    verifying,
    versioning,
)
from sunledger.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    cubes,
    exchange,
    hourly_model,
    blending,
    delivering,
    release,
    legacy,
    evaluating,
    auditing,
    verifying,
    versioning,
    observing,
    profiling,
    fitting,
    streams,
)


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member) and member.__module__ == module.__name__
}
