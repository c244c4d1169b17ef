"""Discovery of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from waybill import models, plans, sources

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that require only ``(spark, source)`` and return a DataFrame."""
    jobs = {}
    for package in (plans, models, sources):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs.update(
                {name: member for name, member in members.items() if _is_job(member)}
            )
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "source"] and signature.return_annotation is DataFrame
