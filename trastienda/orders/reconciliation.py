"""Reconciliation of listed order IDs against the latest order and payment service responses.

Each order is processed once, however often it was listed or polled, and requests are joined to
the result last. Failures produce error rows instead of raising exceptions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import get_latest_responses
from trastienda.functions.text import fill_null
from trastienda.functions.times import BUSINESS_ZONE, timestamp_ntz_literal
from trastienda.operators.joins import build_prefilter, salted_lookup_join
from trastienda.orders.documents import (
    LOOKUP_ERROR,
    NULL_ELEMENT,
    OK,
    ORDER_FIELDS,
    ORDER_KEY,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    UNREADABLE,
    is_offline_method,
    parse_orders,
    parse_payments,
)
from trastienda.orders.lists import accepted_requests
from trastienda.workspace import materialize

# Error message prefixes in the report: for a failed order lookup, an order that cannot be
# flattened, and a failed payment lookup.
ORDER_ERROR = "Error VTEX API: "
UNEXPECTED_ERROR = "Error inesperado: "
PAYMENT_ERROR = "Error Payment API: "

_NO_RESPONSE = "no response recorded"


@dataclass(frozen=True)
class MaterializedRequests:
    """Accepted requests and their :func:`build_prefilter` filter, computed once per run."""

    rows: DataFrame
    narrow: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, lines: DataFrame, tenants: DataFrame) -> MaterializedRequests:
        requests = materialize(
            accepted_requests(lines, tenants).select("seq", "list_id", *ORDER_KEY)
        )
        return cls(requests, build_prefilter(requests, "order_id"))


@dataclass(frozen=True)
class OrderRecords:
    """The tenants and the recorded responses that orders are reconciled against.

    An optional ``time_zone`` column in ``tenants`` overrides the default (Lima) for order dates.
    """

    tenants: DataFrame
    orders: DataFrame
    payments: DataFrame

    def before(self, cutoff: datetime) -> OrderRecords:
        """Return the records fetched strictly before ``cutoff`` (UTC)."""
        is_before = F.col("fetched_at") < timestamp_ntz_literal(cutoff)
        return replace(
            self,
            orders=self.orders.where(is_before),
            payments=self.payments.where(is_before),
        )

    def narrowed_to(self, requests: DataFrame | MaterializedRequests) -> OrderRecords:
        """Prefilter the records to cut costs for small ``requests``, without changing results."""
        is_materialized = isinstance(requests, MaterializedRequests)
        prefilter = (
            requests.narrow
            if is_materialized
            else build_prefilter(requests, "order_id")
        )
        return replace(
            self, orders=prefilter(self.orders), payments=prefilter(self.payments)
        )


def reconcile(requests: DataFrame, records: OrderRecords) -> DataFrame:
    """Return one report row per accepted request.

    ``success`` means that the lookups succeeded, not that the order was paid.
    """
    return attach_outcomes(requests, order_outcomes(records))


def order_outcomes(records: OrderRecords) -> DataFrame:
    """Return the report fields and error details for every order that has a response."""
    order_outcome = F.col("order_outcome")
    needs_payment = _needs_payment()
    payment_failed = needs_payment & ~F.col("payment_outcome").eqNullSafe(OK)
    error_prefix = (
        F.when(order_outcome == NULL_ELEMENT, UNEXPECTED_ERROR)
        .when(order_outcome != OK, ORDER_ERROR)
        .when(payment_failed, PAYMENT_ERROR)
    )
    return _orders_with_payments(records).select(
        *ORDER_KEY,
        *ORDER_FIELDS,
        *(F.when(needs_payment, F.col(name)).alias(name) for name in PAYMENT_FIELDS),
        error_prefix.isNull().alias("success"),
        error_prefix.alias("error_prefix"),
        F.coalesce("order_problem", "payment_problem").alias("problem"),
    )


def attach_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join requests to :func:`order_outcomes`, marking unmatched requests as errors."""
    error_prefix = F.when(F.col("success").isNull(), ORDER_ERROR).otherwise(
        F.col("error_prefix")
    )
    request_columns = ["seq", "list_id", *ORDER_KEY]
    return salted_lookup_join(
        requests.select(*request_columns), outcomes, ORDER_KEY
    ).select(
        *request_columns,
        *ORDER_FIELDS,
        *PAYMENT_FIELDS,
        fill_null("success", False).alias("success"),
        error_prefix.alias("error_prefix"),
        F.concat(error_prefix, fill_null("problem", _NO_RESPONSE)).alias(
            "error_message"
        ),
    )


def has_payment_lookup() -> Column:
    """Check whether a report row depends on a payment lookup, successful or not."""
    has_order = F.col("success") | (F.col("error_prefix") == PAYMENT_ERROR)
    return has_order & ~is_offline_method("payment_system_name")


def plan_payment_lookups(requests: DataFrame, records: OrderRecords) -> DataFrame:
    """Return the payment lookups needed to reconcile ``requests``.

    ``needs_fetch`` flags those with no usable response yet. Offline methods, failed orders and
    duplicate requests add no lookups.
    """
    request_counts = (
        requests.join(records.tenants, "tenant")
        .groupBy(*PAYMENT_KEY)
        .agg(F.count("*").alias("request_count"))
    )
    return (
        _orders_with_payments(records)
        .where(_needs_payment())
        .join(request_counts, list(PAYMENT_KEY))
        .select(
            *PAYMENT_KEY,
            F.format_string("/%s/%s/detail", *PAYMENT_KEY).alias("lookup_path"),
            "request_count",
            (~F.col("payment_outcome").eqNullSafe(OK)).alias("needs_fetch"),
        )
    )


def _orders_with_payments(records: OrderRecords) -> DataFrame:
    """Parse each order's latest response and left join its latest parsed payment response.

    Both sides are deduplicated by the payment key, so the join needs no extra shuffle. Bodies are
    parsed only after superseded responses are dropped.
    """
    has_time_zone = "time_zone" in records.tenants.columns
    tenant_columns = ["tenant", "time_zone"] if has_time_zone else ["tenant"]
    zone = fill_null("time_zone", BUSINESS_ZONE) if has_time_zone else BUSINESS_ZONE
    order_responses = records.orders.join(
        records.tenants.select("company_code", *tenant_columns), "tenant"
    )
    orders = parse_orders(
        get_latest_responses(order_responses, PAYMENT_KEY, *tenant_columns), zone
    ).select(*PAYMENT_KEY, "tenant", *ORDER_FIELDS, *_outcome_columns("order"))
    payments = parse_payments(
        get_latest_responses(records.payments, PAYMENT_KEY)
    ).select(*PAYMENT_KEY, *PAYMENT_FIELDS, *_outcome_columns("payment"))
    return orders.join(payments, list(PAYMENT_KEY), "left")


def _outcome_columns(prefix: str) -> list[Column]:
    """Return the outcome and error detail columns.

    The client's error text is omitted because it may contain a URL.
    """
    outcome = F.col("outcome")
    status_text = F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    error_detail = (
        F.when(outcome == LOOKUP_ERROR, fill_null(status_text, "no answer"))
        .when(outcome == UNREADABLE, "unreadable body")
        .when(outcome == NULL_ELEMENT, "null where an entry was expected")
    )
    return [outcome.alias(f"{prefix}_outcome"), error_detail.alias(f"{prefix}_problem")]


def _needs_payment() -> Column:
    return (F.col("order_outcome") == OK) & ~is_offline_method("payment_system_name")
