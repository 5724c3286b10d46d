"""Streaming jobs for order lists, order responses and payment responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.calls.responses import TIME_ORDER, filter_valid_responses
from trastienda.functions.http import is_success
from trastienda.functions.times import epoch_seconds
from trastienda.operators.joins import build_prefilter, tiled_join
from trastienda.operators.picking import latest_per_key
from trastienda.orders.documents import (
    ORDER_BODY_SCHEMA,
    PAYMENT_BODY_SCHEMA,
    PAYMENT_KEY,
)
from trastienda.orders.lists import accepted_requests, rejected_requests
from trastienda.orders.payments import status_conflict
from trastienda.orders.reconciliation import (
    OrderRecords,
    attach_outcomes,
    order_outcomes,
)
from trastienda.sinks.merged_tables import AppendOnlyTable, MergedTable
from trastienda.streaming.job import StreamJob
from trastienda.streaming.ledger import DeduplicationStore
from trastienda.workspace import materialize, materialize_with_aggregate

# The report is partitioned into ranges of this many request lines.
_LINES_PER_BUCKET = 1 << 26


class ReconciliationStream(StreamJob):
    """Reconciles incoming order lists against a snapshot of the records taken at startup."""

    inputs = ("request_lines",)

    def __init__(self, spark: SparkSession, folder: str, records: OrderRecords) -> None:
        super().__init__(spark, folder)
        self._records = records
        self._outcomes: DataFrame | None = None
        bucket = F.floor(F.col("seq") / _LINES_PER_BUCKET)
        self._report = AppendOnlyTable(spark, f"{folder}/report", bucket, "seq")
        self._rejected = AppendOnlyTable(spark, f"{folder}/rejected", bucket, "seq")

    def read(self) -> DataFrame:
        """Return the report, with one row per request and all report columns."""
        return self._report.read()

    def rejected(self) -> DataFrame:
        """The requests of unknown tenants."""
        return self._rejected.read()

    def _prepare(self, lines: DataFrame) -> DataFrame:
        # Sort by order ID so that each batch's scan can skip data outside its ID range.
        self._outcomes = materialize(order_outcomes(self._records).orderBy("order_id"))
        return lines

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        requests, id_range = materialize_with_aggregate(
            accepted_requests(batch, self._records.tenants),
            F.struct(F.min("order_id"), F.max("order_id")),
        )
        outcomes_in_range = self._outcomes.where(F.col("order_id").between(*id_range))
        outcomes = build_prefilter(requests, "order_id")(outcomes_in_range)
        self._report.merge(batch_id, attach_outcomes(requests, outcomes))
        self._rejected.merge(batch_id, rejected_requests(batch, self._records.tenants))


class PaymentMismatchStream(StreamJob):
    """Maintains a table of orders whose status conflicts with their payment status.

    The streaming state is one small row per order, holding the latest valid order and payment
    responses. The max aggregation is unaffected by duplicates or arrival order.
    """

    inputs = ("order_responses", "payment_responses")

    def __init__(self, spark: SparkSession, folder: str, tenants: DataFrame) -> None:
        super().__init__(spark, folder)
        self._tenants = tenants
        self._table = MergedTable(
            spark, f"{folder}/mismatches", PAYMENT_KEY, self._still_open
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _prepare(
        self, order_responses: DataFrame, payment_responses: DataFrame
    ) -> DataFrame:
        response = F.struct(*TIME_ORDER, "document.status")
        orders = filter_valid_responses(
            order_responses.join(self._tenants, "tenant"), ORDER_BODY_SCHEMA
        )
        payments = filter_valid_responses(payment_responses, PAYMENT_BODY_SCHEMA)
        return (
            orders.select(*PAYMENT_KEY, response.alias("order"))
            .unionByName(payments.select(*PAYMENT_KEY, response.alias("payment")), True)
            .groupBy(*PAYMENT_KEY)
            .agg(F.max("order").alias("order"), F.max("payment").alias("payment"))
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.dropna(subset=["order", "payment"]).select(
            *PAYMENT_KEY,
            status_conflict(F.col("order.status"), F.col("payment.status")).alias(
                "mismatch"
            ),
            F.col("order.response_id").alias("order_response_id"),
            F.col("payment.response_id").alias("payment_response_id"),
            F.col("payment.status").alias("payment_status"),
            F.lit(batch_id).alias("batch_id"),
        )
        # Materialize because Spark commits state only when the batch is read, which a replayed merge skips.
        self._table.merge(batch_id, materialize(changes))

    @staticmethod
    def _still_open(changes: DataFrame) -> DataFrame:
        """Keep the latest change per order. A change with a null mismatch deletes the order's row."""
        return latest_per_key(changes, PAYMENT_KEY, ["batch_id"]).where(
            F.isnotnull("mismatch")
        )


class OrderPaymentPairStream(StreamJob):
    """Joins each successful order lookup to the payment lookups that follow within ``max_gap``.

    An unmatched order lookup gets a row with null payment columns, which is retracted if a match
    arrives later.
    """

    inputs = ("order_responses", "payment_responses")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tenants: DataFrame,
        max_gap: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        if not timedelta(seconds=1) <= max_gap <= timedelta(days=1):
            raise ValueError("lookups can be paired within a second to a day")
        self._tenants = tenants
        self._seconds = int(max_gap.total_seconds())
        dedup_key = ["is_order", "response_id"]
        merge_key = ["order_response_id"]
        self._ledger = DeduplicationStore(
            spark, f"{folder}/calls", "call_day", "second", dedup_key
        )
        self._table = MergedTable(
            spark, f"{folder}/pairs", merge_key, self._without_withdrawn
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _prepare(
        self, order_responses: DataFrame, payment_responses: DataFrame
    ) -> DataFrame:
        successful = order_responses.where(is_success(F.col("http_status")))
        orders = successful.join(self._tenants, "tenant").withColumn(
            "is_order", F.lit(True)
        )
        payments = payment_responses.join(self._tenants, "company_code")
        return orders.unionByName(payments.withColumn("is_order", F.lit(False))).select(
            "is_order",
            "response_id",
            "tenant",
            "order_id",
            "http_status",
            epoch_seconds(F.col("fetched_at")).alias("second"),
            F.col("fetched_at").cast("date").alias("call_day"),
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        calls = self._ledger.admit(
            batch, batch_id, around=_adjacent_days, reach=self._seconds
        )
        candidate_calls = materialize(
            build_prefilter(calls.new, "order_id")(calls.marked())
        )
        self._table.merge(
            batch_id, build_new_call_pairs(candidate_calls, self._seconds)
        )

    @staticmethod
    def _without_withdrawn(pairs: DataFrame) -> DataFrame:
        matched = pairs.where(F.isnotnull("payment_response_id"))
        unmatched = pairs.where(F.isnull("payment_response_id")).join(
            matched.select("order_response_id").distinct(),
            "order_response_id",
            "left_anti",
        )
        return matched.unionByName(unmatched)


def build_new_call_pairs(calls: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return the pairs in which either call ``is_new``, plus a null-payment row per new order lookup.

    Calls are joined only within a time slot, and skewed slots use a tiled join, so even a
    continuously polled order is spread over many tasks. ``calls`` is read more than once and should
    be materialized.
    """
    slot = F.floor(F.col("second") / max_gap_seconds)
    join_key = ["tenant", "order_id", "slot"]
    call = F.struct("response_id", "http_status", "second", "is_new")
    orders = (
        calls.where("is_order")
        .withColumn("slot", slot)
        .select(*join_key, call.alias("order"))
    )
    payments = (
        calls.where(~F.col("is_order"))
        .withColumn("slot", F.explode(F.array(slot, slot - 1)))
        .select(*join_key, call.alias("payment"))
    )
    new_orders = orders.where("order.is_new")
    old_orders = orders.where("NOT order.is_new")
    gap_seconds = F.col("payment.second") - F.col("order.second")
    return (
        tiled_join(payments, new_orders, join_key)
        .unionByName(tiled_join(old_orders, payments.where("payment.is_new"), join_key))
        .where(gap_seconds.between(0, max_gap_seconds))
        .unionByName(new_orders, allowMissingColumns=True)
        .select(
            F.col("order.response_id").alias("order_response_id"),
            F.col("payment.response_id").alias("payment_response_id"),
            "tenant",
            "order_id",
            F.col("payment.http_status").alias("payment_http_status"),
            (gap_seconds * 1000).cast("bigint").alias("gap_ms"),
        )
    )


def _adjacent_days(day: date) -> list[date]:
    return [day + timedelta(days=offset) for offset in (-1, 0, 1)]
