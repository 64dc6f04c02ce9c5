"""Discovery of the jobs that can be run on a data directory."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadwatch import plans, streaming

_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming ``run_<name>`` functions, keyed and sorted by job name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = value
    return dict(sorted(jobs.items()))
