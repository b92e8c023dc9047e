"""Registry of named queries: the public functions of each `queries` module. Each takes a session and a data folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "warehouse",
    "quality",
    "analytics",
    "graph",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"forgelake.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
