"""Registry of built-in queries by name: every job function that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "tillworks.plans",
    "tillworks.streaming",
    "tillworks.linkage",
    "tillworks.models",
)


def _discover_queries() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    yield name, function


QUERIES = dict(_discover_queries())

__all__ = sorted(QUERIES)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in QUERIES:
        raise AttributeError(f"there is no query {name!r}")
    return QUERIES[name]
