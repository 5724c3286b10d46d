"""Schemas and parsers for order and payment service response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import get_latest_documents, with_parsed_body
from trastienda.functions.http import is_success
from trastienda.functions.text import fill_null
from trastienda.functions.times import BUSINESS_ZONE, localized_text, wall_clock_text

ORDER_KEY = ("tenant", "order_id")
PAYMENT_KEY = ("company_code", "order_id")

ORDER_BODY_SCHEMA = """
    status string, statusDescription string, isCompleted boolean, creationDate string,
    hostname string,
    cancellationData struct<CancellationDate: string>,
    cancellationRequests array<struct<cancellationRequestDate: string>>,
    paymentData struct<transactions: array<struct<
        payments: array<struct<id: string, paymentSystem: string, paymentSystemName: string>>>>>
"""
ORDER_FIELDS = (
    "hostname",
    "creation_date",
    "cancellation_date",
    "cancellation_request_date",
    "payment_id",
    "payment_system",
    "payment_system_name",
    "order_status",
    "order_status_description",
    "order_is_completed",
)

# Maps each payment column to its source field in the response body.
PAYMENT_FIELDS = {
    "payment_date": "paymentDate",
    "payment_status": "status",
    "payment_method": "paymentMethod",
    "card_issuer": "cardIssuer",
    "card_brand": "cardBrand",
    "purchase_type": "purchaseType",
    "trx_type": "trxType",
    "trx_status": "trxStatus",
    "trx_response": "trxResponse",
    "message": "message",
}
PAYMENT_BODY_SCHEMA = ", ".join(f"{field} string" for field in PAYMENT_FIELDS.values())

# Terminal order statuses, and the payment statuses that the reports distinguish.
INVOICED = "invoiced"
CANCELED = "canceled"
APPROVED = "APPROVED"
DECLINED = "DECLINED"
REFUNDED = "REFUNDED"

# The payment service has no data for these payment methods, so they are never looked up.
OFFLINE_METHODS = ("SafetyPay", "Lotérica")

# Response parsing outcomes.
OK = "ok"
LOOKUP_ERROR = "lookup_error"
UNREADABLE = "unreadable"
NULL_ELEMENT = "null_element"


def first_payment(order: Column) -> Column:
    """Return the first payment of an order's first transaction, with no fallback to later ones."""
    return F.get(F.get(order["paymentData"]["transactions"], 0)["payments"], 0)


def payment_count(transactions: Column) -> Column:
    """Count the non-null payments across all of an order's transactions."""
    return F.size(F.array_compact(F.flatten(F.array_compact(transactions["payments"]))))


def cancellation_time(order: Column) -> Column:
    """Return the order's cancellation timestamp as the raw string from the service."""
    return order["cancellationData"]["CancellationDate"]


def cancellation_request_time(order: Column) -> Column:
    """Return the first cancellation request's timestamp as the raw string from the service."""
    return F.get(order["cancellationRequests"], 0)["cancellationRequestDate"]


def is_offline_method(method_name: Column | str) -> Column:
    """Check whether a payment method is offline. Ignores case but not accents; never null."""
    return fill_null(
        F.lower(method_name).isin([method.lower() for method in OFFLINE_METHODS]), False
    )


def parse_orders(responses: DataFrame, zone: Column | str = BUSINESS_ZONE) -> DataFrame:
    """Parse order responses, adding ``outcome`` and the ``ORDER_FIELDS`` (null unless ``OK``)."""
    document = F.col("document")
    transactions = document["paymentData"]["transactions"]
    has_null_element = (
        F.col("is_json_null")
        | _starts_with_null(transactions)
        | _starts_with_null(F.get(transactions, 0)["payments"])
        | _starts_with_null(document["cancellationRequests"])
    )
    outcome = (
        F.when(~is_success(F.col("http_status")), LOOKUP_ERROR)
        .when(has_null_element, NULL_ELEMENT)
        .when(document.isNull(), UNREADABLE)
        .otherwise(OK)
    )
    payment = first_payment(document)
    fields = {
        "hostname": document["hostname"],
        "creation_date": localized_text(document["creationDate"], zone),
        "cancellation_date": localized_text(cancellation_time(document), zone),
        "cancellation_request_date": localized_text(
            cancellation_request_time(document), zone
        ),
        "payment_id": payment["id"],
        "payment_system": payment["paymentSystem"],
        "payment_system_name": payment["paymentSystemName"],
        "order_status": document["status"],
        "order_status_description": document["statusDescription"],
        "order_is_completed": document["isCompleted"],
    }
    return (
        with_parsed_body(responses, ORDER_BODY_SCHEMA)
        .withColumn("outcome", outcome)
        .withColumn("document", F.when(F.col("outcome") == OK, document))
        .withColumns(fields)
        .drop("document", "is_json_null")
    )


def parse_payments(responses: DataFrame) -> DataFrame:
    """Parse payment responses, adding ``outcome`` and the ``PAYMENT_FIELDS`` (null unless ``OK``).

    The service returns a JSON ``null`` body when it has no details, so that counts as ``OK``.
    """
    outcome = (
        F.when(~is_success(F.col("http_status")), LOOKUP_ERROR)
        .when(F.col("is_json_null") | F.col("document").isNotNull(), OK)
        .otherwise(UNREADABLE)
    )
    fields = {
        name: F.col(f"document.{field}") for name, field in PAYMENT_FIELDS.items()
    }
    fields["payment_date"] = wall_clock_text(fields["payment_date"])
    return (
        with_parsed_body(responses, PAYMENT_BODY_SCHEMA)
        .withColumns({"outcome": outcome, **fields})
        .drop("document", "is_json_null")
    )


def latest_order_documents(responses: DataFrame, **fields: Column) -> DataFrame:
    """Select ``fields`` from the ``document`` of each order's latest valid response."""
    return get_latest_documents(responses, ORDER_KEY, ORDER_BODY_SCHEMA, **fields)


def latest_payment_documents(responses: DataFrame, **fields: Column) -> DataFrame:
    """Select ``fields`` from the ``document`` of each payment's latest valid response."""
    return get_latest_documents(responses, PAYMENT_KEY, PAYMENT_BODY_SCHEMA, **fields)


def _starts_with_null(array: Column) -> Column:
    return (F.size(array) > 0) & F.get(array, 0).isNull()
