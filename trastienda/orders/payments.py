"""Order payment analysis: split payments, approval rates and status mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import get_latest_documents
from trastienda.functions.subtotals import or_all, fill_unknown
from trastienda.functions.text import fill_null
from trastienda.orders.documents import (
    APPROVED,
    CANCELED,
    DECLINED,
    INVOICED,
    ORDER_BODY_SCHEMA,
    ORDER_KEY,
    PAYMENT_KEY,
    REFUNDED,
    first_payment,
    is_offline_method,
    latest_order_documents,
    payment_count,
    latest_payment_documents,
)


def explode_payments(order_responses: DataFrame) -> DataFrame:
    """Return one row per order payment; ``in_report`` flags the one shown in the reconciliation."""
    orders = latest_order_documents(
        order_responses, transactions=F.col("document.paymentData.transactions")
    )
    return (
        orders.withColumn(
            "order_payments", payment_count(F.col("transactions")).cast("bigint")
        )
        .select(
            *ORDER_KEY,
            "order_payments",
            F.posexplode("transactions").alias("outer", "entry"),
        )
        .select("*", F.posexplode("entry.payments").alias("inner", "payment"))
        .where(F.col("payment").isNotNull())
        .select(
            *ORDER_KEY,
            (F.col("outer") + 1).alias("transaction_no"),
            (F.col("inner") + 1).alias("payment_no"),
            F.col("payment.id").alias("payment_id"),
            F.col("payment.paymentSystem").alias("payment_system"),
            F.col("payment.paymentSystemName").alias("payment_system_name"),
            ((F.col("outer") == 0) & (F.col("inner") == 0)).alias("in_report"),
            "order_payments",
        )
    )


def approval_rates(payment_responses: DataFrame) -> DataFrame:
    """Compute approval rates by company, method and issuer, including all cube subtotals.

    Refunded payments count as approved because they were approved first. Pending payments are
    excluded from the rate.
    """
    dimensions = ["company_code", "payment_method", "card_issuer"]
    statuses = {"approved": APPROVED, "declined": DECLINED, "refunded": REFUNDED}
    base_counts = (
        latest_payment_documents(
            payment_responses,
            payment_method=fill_unknown("document.paymentMethod"),
            card_issuer=fill_unknown("document.cardIssuer"),
            status=F.col("document.status"),
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("payments"),
            *(
                F.count_if(F.col("status") == value).alias(name)
                for name, value in statuses.items()
            ),
        )
    )
    count_columns = ["payments", *statuses]
    total_approved = F.col("approved") + F.col("refunded")
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select(
            F.col("rolled_up").cast("int"),
            *map(or_all, dimensions),
            *count_columns,
            F.try_divide(total_approved, total_approved + F.col("declined")).alias(
                "approval_rate"
            ),
        )
    )


def status_conflict(order_status: Column, payment_status: Column) -> Column:
    """Classify the conflict between an order's status and its payment's status; null if none."""
    is_charged = payment_status.eqNullSafe(APPROVED)
    return F.when((order_status == CANCELED) & is_charged, "canceled_but_charged").when(
        (order_status == INVOICED) & ~is_charged, "invoiced_unpaid"
    )


def find_payment_mismatches(
    tenants: DataFrame, order_responses: DataFrame, payment_responses: DataFrame
) -> DataFrame:
    """Return orders with a conflicting or missing payment, and payments with no matching order."""
    companies = tenants.select("tenant", "company_code")
    document = F.col("document")
    orders = get_latest_documents(
        order_responses.join(companies, "tenant"),
        PAYMENT_KEY,
        ORDER_BODY_SCHEMA,
        order_status=document["status"],
        offline=is_offline_method(first_payment(document)["paymentSystemName"]),
    )
    payments = latest_payment_documents(
        payment_responses, payment_status=document["status"], has_payment=F.lit(True)
    )
    order_status = F.col("order_status")
    is_offline = F.col("offline")
    mismatch = (
        F.when(is_offline.isNull(), "orphan_payment")
        .when(
            fill_null("has_payment", False),
            status_conflict(order_status, F.col("payment_status")),
        )
        .when((order_status == INVOICED) & ~is_offline, "no_payment")
    )
    return (
        orders.join(payments, list(PAYMENT_KEY), "full")
        .withColumn("mismatch", mismatch)
        .where(F.col("mismatch").isNotNull())
        .join(companies, "company_code", "left")
        .select(*PAYMENT_KEY, "tenant", "mismatch", "order_status", "payment_status")
    )
