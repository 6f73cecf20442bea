"""Job discovery. A job is a function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "audits",
    "reports",
    "customers",
    "incremental",
    "streaming",
    "estimates",
    "models",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"perkmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and not name.startswith("_")
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs
