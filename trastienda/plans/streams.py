"""Queries that replay the input tables through a streaming job and return its final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.plans.wiring import Inputs
from trastienda.streaming.audits import AuditAlertStream
from trastienda.streaming.calls import (
    DIRECTORY_QUOTA,
    DirectoryQuotaStream,
    HourlyErrorRateStream,
)
from trastienda.streaming.inputs import replay
from trastienda.streaming.job import StreamJob
from trastienda.streaming.orders import (
    OrderPaymentPairStream,
    PaymentMismatchStream,
    ReconciliationStream,
)
from trastienda.streaming.sales import SalesExtractStream
from trastienda.workspace import run_concurrently, new_scratch_path

# Factories that build each streaming job from the static tables and a dedicated directory.
STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "reconciliation": lambda inputs, folder: ReconciliationStream(
        inputs.spark, folder, inputs.order_records()
    ),
    "payment-mismatches": lambda inputs, folder: PaymentMismatchStream(
        inputs.spark, folder, inputs["tenant_settings"]
    ),
    "order-payment-pairs": lambda inputs, folder: OrderPaymentPairStream(
        inputs.spark, folder, inputs["tenant_settings"]
    ),
    "error-rates": lambda inputs, folder: HourlyErrorRateStream(inputs.spark, folder),
    "directory-quota": lambda inputs, folder, **settings: DirectoryQuotaStream(
        inputs.spark, folder, **settings
    ),
    "sales-extract": lambda inputs, folder, **settings: SalesExtractStream(
        inputs.spark, folder, inputs.keys(), **settings
    ),
    "audit-alerts": lambda inputs, folder: AuditAlertStream(inputs.spark, folder),
}


def stream_reconcile_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order lists as they arrive, appending to a report table."""
    return _replay_stream(Inputs(spark, folder), "reconciliation").select(
        "seq",
        "list_id",
        "tenant",
        "order_id",
        "creation_date",
        "order_status",
        "payment_system_name",
        "payment_status",
        "success",
        "error_prefix",
    )


def stream_payment_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live table of orders whose status is inconsistent with their payment."""
    return _replay_stream(Inputs(spark, folder), "payment-mismatches")


def stream_order_payment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order lookup to the payment lookups that follow within ten minutes."""
    return _replay_stream(Inputs(spark, folder), "order-payment-pairs")


def stream_lookup_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor each remote service's hourly call count, failures and latency."""
    return _replay_stream(Inputs(spark, folder), "error-rates")


def stream_directory_quota(
    spark: SparkSession, folder: str, quota: int = DIRECTORY_QUOTA
) -> DataFrame:
    """Track directory calls in sliding ten-minute windows against the quota."""
    return _replay_stream(Inputs(spark, folder), "directory-quota", quota=quota)


def stream_sales_extract(
    spark: SparkSession, folder: str, profile: str = "a"
) -> DataFrame:
    """Decrypt sales loads as they arrive, appending each distinct row exactly once."""
    return _replay_stream(Inputs(spark, folder), "sales-extract", profile=profile)


def stream_audit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per confirmed high-severity exposure as observations arrive."""
    return _replay_stream(Inputs(spark, folder), "audit-alerts")


def _replay_stream(inputs: Inputs, job_name: str, **settings: object) -> DataFrame:
    job = STREAM_JOBS[job_name](
        inputs, new_scratch_path(inputs.spark, job_name), **settings
    )
    streams = run_concurrently(
        inputs.spark, *(partial(replay, inputs, name) for name in job.inputs)
    )
    return job.catch_up(*streams)
