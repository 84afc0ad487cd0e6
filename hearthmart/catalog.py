"""Discover the library's queries: public functions whose first parameters are ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("jobs", "plans", "history", "quality", "analytics", "geography", "models")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    for package in (import_module(f"hearthmart.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith(
                    ("_", "read_")
                ):
                    queries[name] = function
    return queries
