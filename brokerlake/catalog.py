"""Registry of batch jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from brokerlake.plans.cleansing import jobs as cleansing
from brokerlake.plans.marts import jobs as marts
from brokerlake.plans.models import jobs as models
from brokerlake.plans.quality import jobs as quality
from brokerlake.plans.reports import jobs as reports
from brokerlake.plans.upkeep import jobs as upkeep
from brokerlake.plans.warehouse import jobs as warehouse


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module` that require only a SparkSession and an input directory."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if _get_required_parameters(member)
        in (["spark", "feed_dir"], ["spark", "source_dir"])
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


JOBS = {
    name: job
    for module in (warehouse, cleansing, marts, quality, upkeep, reports, models)
    for name, job in _discover_jobs(module).items()
}


def supports_warehouse_input(job_name: str) -> bool:
    """Return whether the job accepts a stored warehouse as input in addition to feeds."""
    return "source_dir" in _get_required_parameters(JOBS[job_name])


def writes_output(job_name: str) -> bool:
    """Return whether the job writes tables, in which case its third argument is the output directory."""
    return not {"warehouse_dir", "output_dir"}.isdisjoint(
        inspect.signature(JOBS[job_name]).parameters
    )
