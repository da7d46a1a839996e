"""Look up built-in jobs and their reference SQL by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from inspect import getmembers, isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame

from tabwright import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in :mod:`tabwright.plans` and :mod:`tabwright.streaming`, keyed by name."""
    modules = [
        import_module(info.name)
        for package in (plans, streaming)
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs in the given modules, keyed by name."""
    return {
        name: job for module in modules for name, job in getmembers(module, _is_job)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference query from its sibling ``*_sql`` module, or None if absent."""
    module_name = f"{job.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), job.__name__.upper(), None)


def _is_job(member) -> bool:
    """Check whether ``member`` is a public function that requires exactly ``(spark, data_dir)``."""
    if not isfunction(member) or member.__name__.startswith("_"):
        return False
    required_params = [
        p.name for p in signature(member).parameters.values() if p.default is p.empty
    ]
    return required_params == ["spark", "data_dir"]
