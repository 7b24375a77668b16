"""Registry of named queries that run on a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "tastegrid.plans.ingest",
    "tastegrid.plans.dataset",
    "tastegrid.plans.upkeep",
    "tastegrid.plans.profiling",
    "tastegrid.plans.training",
    "tastegrid.plans.evaluation",
    "tastegrid.plans.serving",
    "tastegrid.streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
