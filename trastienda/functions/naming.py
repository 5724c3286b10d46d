"""Helpers for aliasing column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
