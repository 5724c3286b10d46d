"""Run user-supplied SQL against the input tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trastienda.filesystem import Folder
from trastienda.sources.schemas import SCHEMAS
from trastienda.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlResult:
    """A statement's result rows, with their order and types preserved, and the row count."""

    rows: DataFrame
    row_count: int


def register_views(tables: Tables) -> None:
    """Register each existing input table as a temporary view of the same name."""
    for name in SCHEMAS:
        if Folder(tables.spark, tables.path(name)).exists():
            tables[name].createOrReplaceTempView(name)


def run_sql(
    tables: Tables, statement: str, parameters: Mapping[str, object] | None = None
) -> SqlResult:
    """Run a SQL statement and return its rows and row count.

    ``:name`` markers are bound to ``parameters`` as values rather than interpolated, which
    prevents SQL injection. Spark's error for an invalid statement propagates unchanged.
    """
    register_views(tables)
    result_df = tables.spark.sql(statement, args=dict(parameters or {}))
    row_count = result_df.count()
    log.info("the statement returned %d rows", row_count)
    return SqlResult(result_df, row_count)
