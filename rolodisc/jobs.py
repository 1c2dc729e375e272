"""Discover runnable jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from rolodisc import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``.

    Searches the ``plans`` and ``streaming`` packages by default.
    """
    jobs = {}
    for package in packages or (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and _required_parameters(func) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = func
    return jobs


def expected_sql(*packages: ModuleType) -> dict[str, str]:
    """Return the DuckDB reference queries over the input tables, keyed by job name.

    Queries named ``exact_...`` compute the exact values that the approximate jobs estimate.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages or (plans, streaming)
        for file in (resources.files(package) / "sql").iterdir()
    }


def _required_parameters(func: Job) -> list[str]:
    return [
        name
        for name, parameter in inspect.signature(func).parameters.items()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.VAR_KEYWORD
    ]
