"""Registry of jobs by name, used by the command line and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stipple.plans import (
    end_to_end,
    ingest,
    logged_outputs,
    pictures,
    points,
    preparation,
    sampling,
    scoring,
    service,
    tracking,
    training,
)
from stipple.streaming import deliveries, runs, serving

_MODULES = (
    ingest,
    pictures,
    points,
    sampling,
    preparation,
    training,
    end_to_end,
    tracking,
    scoring,
    logged_outputs,
    service,
    deliveries,
    runs,
    serving,
)


def _is_job(member: object, module: ModuleType) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module.__name__:
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in the modules."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job(member, module)
    }


JOBS = discover_jobs(*_MODULES)
