"""Discovers the built-in queries so that new ones are tested automatically."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from quotelake import plans


def discover_queries() -> list[Callable]:
    names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name[0] != "_"
    )
    modules = (importlib.import_module(f"{plans.__name__}.{name}") for name in names)
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def get_reference_sql(query: Callable) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
