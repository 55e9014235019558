"""Discovery of queries that run on a tables directory, so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "jobloom.operators",
    "jobloom.plans",
    "jobloom.analytics",
    "jobloom.models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take `(spark, tables_dir)` and return a DataFrame."""
    queries = {}
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's query functions, keyed by name."""
    return dict(inspect.getmembers(module, _is_query))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "tables_dir"] and signature.return_annotation is DataFrame
    )
