"""A persisted table containing only the latest load of each sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join
from trastienda.sales.books import LOAD_KEY, SALE_KEY, line_amount, total
from trastienda.sales.views import UNENCRYPTED_COLUMNS, PROTECTED_COLUMNS
from trastienda.sinks.merged_tables import WideMergedTable


class CurrentSalesTable:
    """The current sale lines of both views, with the customer columns still encrypted.

    A newer load replaces all of a sale's lines and an older load is ignored, so merges are
    idempotent and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = WideMergedTable(
            spark, path, SALE_KEY, _latest_load_lines, _latest_load_lines_windowed
        )

    def merge(self, batch_name: str, rows: DataFrame) -> None:
        """Upsert ``rows`` from the unioned views, inserting new sales and replacing reloaded ones."""
        self._table.merge(batch_name, rows)

    def lines(self) -> DataFrame:
        """Return the lines of each sale's latest load."""
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return one row per stored sale, including annulled sales."""
        return (
            self.lines()
            .groupBy(*LOAD_KEY)
            .agg(
                F.min("current_state").alias("current_state"),
                F.min("delivery_date").alias("delivery_date"),
                F.count("*").alias("line_count"),
                total(line_amount()).alias("amount"),
            )
        )


def _latest_load_lines(rows: DataFrame) -> DataFrame:
    latest_loads_df = rows.groupBy(*SALE_KEY).agg(
        F.max("partition_date").alias("partition_date")
    )
    return (
        lookup_join(rows, latest_loads_df, LOAD_KEY, "inner")
        .groupBy("view_name", *UNENCRYPTED_COLUMNS)
        .agg(*(F.min(name).alias(name) for name in PROTECTED_COLUMNS))
        .select(*rows.columns)
    )


def _latest_load_lines_windowed(rows: DataFrame, sale: Sequence[str]) -> DataFrame:
    """Compute :func:`_latest_load_lines` using windows that share one sort by ``sale`` and line."""
    line_cols = [name for name in UNENCRYPTED_COLUMNS if name not in sale]
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    sale_window = (
        Window.partitionBy(*sale)
        .orderBy(*line_cols)
        .rowsBetween(frame_start, frame_end)
    )
    line_window = Window.partitionBy(*sale, *line_cols)
    row_number = F.count("*").over(
        line_window.rowsBetween(frame_start, Window.currentRow)
    )
    min_ciphertexts = {
        name: F.min(name).over(line_window) for name in PROTECTED_COLUMNS
    }
    return (
        rows.dropna(subset=list(SALE_KEY))
        .withColumn("_newest", F.max("partition_date").over(sale_window))
        .where(F.col("partition_date") == F.col("_newest"))
        .withColumns({**min_ciphertexts, "_copy_no": row_number})
        .where(F.col("_copy_no") == 1)
        .select(*rows.columns)
    )
