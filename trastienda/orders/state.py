"""Upserted order tables: the latest order state and a reconciliation report with retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.calls.responses import TIME_ORDER, with_parsed_body
from trastienda.operators.picking import latest_per_key
from trastienda.orders.documents import ORDER_BODY_SCHEMA, ORDER_KEY
from trastienda.orders.reconciliation import OrderRecords, reconcile
from trastienda.sinks.merged_tables import MergedTable


class OrderStateTable:
    """Persisted table of the last known state of each order.

    Merges use only min and max aggregates, so they are idempotent and unaffected by batch order
    or duplicate rows. A failed call never overwrites data from a valid response.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(spark, path, ORDER_KEY, self._one_per_order)

    def merge(self, batch_name: str, responses: DataFrame) -> None:
        """Upsert a batch of order responses into the table."""
        valid_state = F.struct(*TIME_ORDER, "document.status", "document.isCompleted")
        states = with_parsed_body(responses, ORDER_BODY_SCHEMA).select(
            *ORDER_KEY,
            F.col("fetched_at").alias("first_fetched_at"),
            F.struct(*TIME_ORDER, "http_status").alias("last"),
            F.when(F.col("document").isNotNull(), valid_state).alias("good"),
        )
        self._table.merge(batch_name, self._one_per_order(states))

    def read(self) -> DataFrame:
        """Return one row per order, with its latest response and latest valid response."""
        return self._table.read().select(
            *ORDER_KEY,
            "first_fetched_at",
            F.col("last.response_id").alias("last_response_id"),
            F.col("last.http_status").alias("last_http_status"),
            F.col("good.response_id").alias("good_response_id"),
            F.col("good.fetched_at").alias("good_fetched_at"),
            F.col("good.status").alias("order_status"),
            F.col("good.isCompleted").alias("order_is_completed"),
        )

    @staticmethod
    def _one_per_order(states: DataFrame) -> DataFrame:
        return states.groupBy(*ORDER_KEY).agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last").alias("last"),
            F.max("good").alias("good"),
        )


class StoredReconciliation:
    """Persisted reconciliation report whose failed rows can be retried with newer responses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, path, ["seq"], lambda df: latest_per_key(df, ["seq"], ["attempt"])
        )

    def store_first_run(self, requests: DataFrame, records: OrderRecords) -> None:
        """Reconcile the accepted ``requests`` and store them as attempt 1, if not yet stored."""
        report = reconcile(requests, records).withColumns(
            {"first_error_prefix": F.col("error_prefix"), "attempt": F.lit(1)}
        )
        self._table.merge("attempt-1", report)

    def retry_failed(self, records: OrderRecords, attempt: int = 2) -> None:
        """Retry failed rows and upsert by ``seq``. Rerunning a completed ``attempt`` is a no-op."""
        failed_df = self.read().where(~F.col("success"))
        retried_df = reconcile(failed_df, records.narrowed_to(failed_df)).join(
            failed_df.select("seq", "first_error_prefix"), "seq"
        )
        self._table.merge(
            f"attempt-{attempt}", retried_df.withColumn("attempt", F.lit(attempt))
        )

    def read(self) -> DataFrame:
        """Return the latest report row per request, with ``attempt`` and ``first_error_prefix``."""
        return self._table.read()
