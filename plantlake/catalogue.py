"""Discover the library's jobs so they can be listed and run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plantlake.plans",
    "plantlake.reports",
    "plantlake.streaming",
    "plantlake.models",
)


def _is_job(func: Callable[..., object]) -> bool:
    params = inspect.signature(func).parameters.values()
    required_params = [param.name for param in params if param.default is param.empty]
    return required_params == ["spark", "data_dir"]


def jobs() -> dict[str, Job]:
    """Return the functions that require exactly ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs_by_name[name] = func
    return jobs_by_name


def options(job: Job) -> dict[str, str]:
    """Map each of a job's optional parameters to its type name."""
    params = list(inspect.signature(job).parameters.values())[2:]
    return {param.name: param.annotation.removesuffix(" | None") for param in params}


def summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
