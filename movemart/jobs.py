"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from movemart import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Discover public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(func).parameters)
                if is_local_public and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs
