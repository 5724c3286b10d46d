"""Queries for order lists, orders and payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.batches import split_by_id_range
from trastienda.orders import (
    documents,
    history,
    jobs,
    payments,
    reconciliation,
    summaries,
)
from trastienda.orders.state import OrderStateTable, StoredReconciliation
from trastienda.plans.wiring import DEFAULT_CUTOFF, Inputs
from trastienda.sinks.text_files import csv_record
from trastienda.sources.tables import ensure_parallelism


def reconcile_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile every listed order against the order and payment services, and write the report."""
    inputs = Inputs(spark, folder)
    lines = inputs["request_lines"]
    records = inputs.order_records()
    return jobs.run_reconciliation(lines, records, *inputs.report_run(output)).table()


def export_orders_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and verify the CSV report, and return each record without its error message."""
    inputs = Inputs(spark, folder)
    lines = inputs["request_lines"]
    records = inputs.order_records()
    report = jobs.run_reconciliation(
        lines, records, *inputs.report_run(output), verify=True
    )
    record_prefix = csv_record(
        F.slice(jobs.csv_layout().fields, 1, len(jobs.CSV_COLUMNS) - 1)
    )
    return report.table().select("seq", "tenant", record_prefix.alias("record_start"))


def validate_order_lists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each order list's tenant, ID formats and uniqueness, and write the invalid lines."""
    inputs = Inputs(spark, folder)
    lines = inputs["request_lines"]
    tenants = inputs["tenant_settings"]
    return jobs.run_list_validation(lines, tenants, *inputs.report_run(output)).table()


def parse_order_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten order responses, with timestamps in Lima time, and quarantine malformed ones."""
    inputs = Inputs(spark, folder)
    responses = ensure_parallelism(inputs["order_responses"])
    return jobs.run_order_parsing(responses, *inputs.report_run(output)).table()


def parse_payment_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten payment responses and quarantine malformed ones."""
    inputs = Inputs(spark, folder)
    responses = ensure_parallelism(inputs["payment_responses"])
    return jobs.run_payment_parsing(responses, *inputs.report_run(output)).table()


def plan_payment_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """List the payment lookups required for reconciliation."""
    inputs = Inputs(spark, folder)
    return reconciliation.plan_payment_lookups(
        inputs.order_requests(), inputs.order_records()
    )


def order_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each order list's totals, success rate and failure causes."""
    inputs = Inputs(spark, folder)
    report = reconciliation.reconcile(inputs.order_requests(), inputs.order_records())
    return summaries.run_summary(inputs["request_lines"], report)


def order_progress(spark: SparkSession, folder: str, step_pct: int = 10) -> DataFrame:
    """Return running counts at each order list's progress checkpoints (every 10% by default)."""
    inputs = Inputs(spark, folder)
    report = reconciliation.reconcile(inputs.order_requests(), inputs.order_records())
    return summaries.progress(report, step_pct)


def retry_failed_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Persist the reconciliation as of the cutoff, then retry failed rows with all responses."""
    inputs = Inputs(spark, folder)
    records = inputs.order_records()
    report_table = StoredReconciliation(spark, inputs.destination(output))
    report_table.store_first_run(inputs.order_requests(), records.before(cutoff))
    report_table.retry_failed(records)
    return report_table.read().select(
        "seq",
        *documents.ORDER_KEY,
        "attempt",
        "order_status",
        "payment_status",
        "success",
        "error_prefix",
        "first_error_prefix",
    )


def upsert_order_state(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert order responses in batches into a table of each order's last known state."""
    inputs = Inputs(spark, folder)
    state_table = OrderStateTable(spark, inputs.destination(output))
    for name, batch in split_by_id_range(
        inputs["order_responses"], "response_id", batches
    ).items():
        state_table.merge(name, batch)
    return state_table.read()


def order_payment_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between orders and their payments, and payments without an order."""
    records = Inputs(spark, folder).order_records()
    return payments.find_payment_mismatches(
        records.tenants, records.orders, records.payments
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the intervals that each order spent in each status."""
    return history.status_history(Inputs(spark, folder)["order_responses"])


def order_status_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed order's status as of request time, and whether it has since changed."""
    inputs = Inputs(spark, folder)
    return history.status_at_request(inputs.order_requests(), inputs["order_responses"])


def unnest_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Explode orders into one row per payment, including split payments."""
    return payments.explode_payments(Inputs(spark, folder)["order_responses"])


def payment_approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approval rates by company, payment method and card issuer, with all subtotals."""
    return payments.approval_rates(Inputs(spark, folder)["payment_responses"])


def cancellation_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long customers wait for a cancellation, by tenant and week."""
    return history.cancellation_lead_times(Inputs(spark, folder)["order_responses"])
