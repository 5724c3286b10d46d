"""Dimension labels for reports with subtotals."""

from __future__ import annotations

from pyspark.sql import Column

from trastienda.functions.text import fill_null

UNKNOWN = "unknown"
ALL = "ALL"


def fill_unknown(value: Column | str) -> Column:
    """Replace null with ``UNKNOWN``. Apply before grouping so that null only marks subtotals."""
    return fill_null(value, UNKNOWN)


def or_all(dimension: str) -> Column:
    """Label a dimension as ``ALL`` where a cube or rollup has aggregated over it."""
    return fill_null(dimension, ALL).alias(dimension)
