"""HTTP status codes and predicates. A null status means the request got no response."""

from __future__ import annotations

from pyspark.sql import Column

NOT_FOUND = 404
GONE = 410
THROTTLED = 429


def is_success(status: Column) -> Column:
    """Return true for a 2xx status; never null."""
    return status.isNotNull() & status.between(200, 299)


def is_fault(status: Column) -> Column:
    """Return true for a service-side failure (no response, 429 or 5xx); never null."""
    return status.isNull() | (status == THROTTLED) | (status >= 500)
