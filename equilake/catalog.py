"""Catalog of built-in jobs: every `run_<name>(spark, data_dir)` function in this package."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from equilake.sources.data_folder import DataDir

Job = Callable[[SparkSession, DataDir], DataFrame]

_JOB_PACKAGES = ("jobs", "plans", "quality", "analytics", "models", "streaming")
_JOB_PREFIX = "run_"


def jobs() -> dict[str, Job]:
    """Discover the built-in jobs and return them keyed by name.

    Each job reads a data folder, writes only to scratch storage, and returns a DataFrame.
    """
    registry = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for attr_name, job in vars(
                importlib.import_module(module_info.name)
            ).items():
                if attr_name.startswith(_JOB_PREFIX):
                    registry[attr_name.removeprefix(_JOB_PREFIX)] = job
    return registry
