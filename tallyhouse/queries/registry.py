"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    changes,
    estimates,
    extracts,
    metrics,
    pages,
    publishing,
    quality,
    reports,
    streams,
)

_QUERY_MODULES = (
    publishing,
    pages,
    extracts,
    metrics,
    quality,
    reports,
    changes,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
