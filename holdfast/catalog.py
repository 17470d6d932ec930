"""Job registry: discovers jobs and indexes them by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "holdfast.plans.ingestion",
    "holdfast.plans.cleaning",
    "holdfast.plans.features",
    "holdfast.plans.profiling",
    "holdfast.plans.preparation",
    "holdfast.plans.modelling",
    "holdfast.plans.scoring",
    "holdfast.plans.retention",
    "holdfast.plans.activity",
    "holdfast.plans.revenue",
    "holdfast.streaming",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, in definition order."""
    module = import_module(f"{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    return {
        name: job
        for package in packages
        for name, job in get_package_jobs(package).items()
    }
