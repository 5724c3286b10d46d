"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trastienda.plans import audits, calls, directory, models, orders, sales, streams


def ready_made_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (orders, calls, sales, directory, audits, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
