"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "audits",
    "changes",
    "customers",
    "models",
    "products",
    "renewals",
    "reports",
    "revenue",
    "sources",
    "streaming",
    "tracing",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that need only ``spark`` and ``source`` and return a DataFrame."""
    packages = (importlib.import_module(f"termbook.{name}") for name in _JOB_PACKAGES)
    modules = (
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation == DataFrame.__name__
        and not function.__name__.startswith("_")
    )
