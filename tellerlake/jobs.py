"""Registry of named jobs that the CLI can list and run."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking (spark, data_dir) as a job under its own name, and return it unchanged."""
    if function.__name__ in _JOBS:
        raise ValueError(f"there are two jobs named {function.__name__}")
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs in the `plans` package and return them keyed by name."""
    plans = importlib.import_module("tellerlake.plans")
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
