"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans import (
    bars,
    dashboard,
    estimates,
    feed,
    live,
    log,
    market,
    stores,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    log,
    ticks,
    bars,
    stores,
    dashboard,
    live,
    streams,
    market,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or ``None`` if it has no SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
