"""Projection of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.naming import alias_columns


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, which repeats expensive work
    such as JSON parsing or decryption. Spark does not do this for a generator's output.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )
