"""Order jobs that write files: the reconciliation report, parsed responses and list validation."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.orders.documents import UNREADABLE, parse_orders, parse_payments
from trastienda.orders.fetching import answer_states, fetch_order_records
from trastienda.orders.lists import offending_lines, rejected_requests, validate_lists
from trastienda.orders.reconciliation import (
    OrderRecords,
    MaterializedRequests,
    reconcile,
)
from trastienda.orders.summaries import outcome_counts
from trastienda.sinks.reports import Report, build_tables, publish_report, write_summary
from trastienda.sinks.text_files import CsvLayout, verify_csv, write_csv
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import Pacing
from trastienda.sources.text_lists import ORDER_LIST, read_request_lines
from trastienda.workspace import materialize, run_concurrently, write_and_reload

log = logging.getLogger(__name__)

# Maps the 23 CSV report headers, in output order, to their source columns.
CSV_COLUMNS = {
    "hostname": "hostname",
    "orderId": "order_id",
    "creationDate": "creation_date",
    "CancellationDate": "cancellation_date",
    "cancellationRequestDate": "cancellation_request_date",
    "vtexPaymentId": "payment_id",
    "paymentSystem": "payment_system",
    "paymentSystemName": "payment_system_name",
    "orderStatus": "order_status",
    "orderStatusDescription": "order_status_description",
    "orderIsCompleted": "order_is_completed",
    "paymentDate": "payment_date",
    "paymentStatus": "payment_status",
    "paymentMethod": "payment_method",
    "cardIssuer": "card_issuer",
    "cardBrand": "card_brand",
    "purchaseType": "purchase_type",
    "trxType": "trx_type",
    "trxStatus": "trx_status",
    "trxResponse": "trx_response",
    "message": "message",
    "success": "success",
    "errorMessage": "error_message",
}


def csv_layout() -> CsvLayout:
    """Return the report's CSV layout. A null completion flag is written as the string ``null``."""
    completed = fill_null(F.col("order_is_completed").cast("string"), "null")
    return CsvLayout.of({**CSV_COLUMNS, "orderIsCompleted": completed})


def export_csv(report: DataFrame, path: str, verify: bool = True) -> None:
    """Write the report as CSV in request order, partitioned by tenant, and optionally verify it."""
    layout = csv_layout()
    write_csv(report, layout, ["seq"], path, folders=["tenant"])
    if verify:
        verify_csv(report, layout, path)


def run_reconciliation(
    lines: DataFrame,
    records: OrderRecords,
    output: str,
    run_time: datetime,
    *,
    verify: bool = False,
    name: str = "orders",
) -> Report:
    """Reconcile order lists and publish ``<name>_<timestamp>`` in ``output``.

    The output contains the report as the ``rows`` table and as ``csv``, the ``rejected`` requests
    from unknown tenants, and a ``summary`` of counts and elapsed time. With ``verify``, the report
    is published only if the CSV files pass a round-trip check.
    """
    start_time = time.monotonic()

    def write(folder: str) -> None:
        requests = MaterializedRequests.of(lines, records.tenants)
        _write_reconciliation(lines, requests, records, folder, start_time, verify)

    return publish_report(lines.sparkSession, output, name, run_time, write)


def run_reconciliation_of_file(
    tenant: str, id_file: str, records: OrderRecords, output: str, run_time: datetime
) -> Report:
    """Reconcile a known tenant's ID file and publish ``orders_<tenant>_<timestamp>``.

    See :func:`run_reconciliation` for the output.
    """
    lines = _read_order_id_file(tenant, id_file, records.tenants)
    return run_reconciliation(
        lines, records, output, run_time, name=f"orders_{tenant.lower()}"
    )


def fetch_and_reconcile(
    tenant: str,
    id_file: str,
    tenants: DataFrame,
    orders: Service,
    payments: Service,
    output: str,
    run_time: datetime,
    *,
    max_age: timedelta | None = None,
    retry_faults: bool = False,
    pacing: Pacing = Pacing(),
) -> Report:
    """Fetch and reconcile the orders and payments for a known tenant's ID file.

    The report is published as ``orders_<tenant>_<timestamp>``. Responses are stored in
    ``<output>/responses_<tenant>`` as they arrive and reused by later runs. ``retry_faults``
    retries service-side failures. ``max_age`` retries those too, and also refetches responses
    older than ``max_age`` at ``run_time``.
    """
    lines = _read_order_id_file(tenant, id_file, tenants)
    tenant_name = tenant.lower()
    store = ResponseStore(
        tenants.sparkSession, f"{output}/responses_{tenant_name}", pacing
    )
    refresh = RefreshPolicy(run_time, max_age, retry_faults)
    return fetch_and_reconcile_lists(
        lines,
        tenants,
        orders,
        payments,
        store,
        output,
        refresh,
        name=f"orders_{tenant_name}",
    )


def fetch_and_reconcile_lists(
    lines: DataFrame,
    tenants: DataFrame,
    orders: Service,
    payments: Service,
    store: ResponseStore,
    output: str,
    refresh: RefreshPolicy,
    *,
    name: str = "orders",
) -> Report:
    """Refresh the responses in ``store``, then reconcile as in :func:`run_reconciliation`.

    The report is timestamped with ``refresh.run_time``. Its ``answer_states`` table records the
    state of each order's and payment's stored response before the run.
    """
    start_time = time.monotonic()

    def write(folder: str) -> None:
        requests = MaterializedRequests.of(lines, tenants)
        records = fetch_order_records(
            lines, tenants, store, orders, payments, refresh, requests
        )
        report = _write_reconciliation(lines, requests, records, folder, start_time)
        write_and_reload(
            answer_states(report, records, refresh), f"{folder}/answer_states"
        )

    return publish_report(lines.sparkSession, output, name, refresh.run_time, write)


def run_list_validation(
    lines: DataFrame, tenants: DataFrame, output: str, run_time: datetime
) -> Report:
    """Publish ``order_lists_<timestamp>`` with per-list results in ``rows`` and ``offending_lines``."""
    spark = lines.sparkSession
    tables = {
        "rows": lambda: validate_lists(lines, tenants),
        "offending_lines": lambda: offending_lines(lines, tenants),
    }
    return publish_report(
        spark,
        output,
        "order_lists",
        run_time,
        lambda folder: build_tables(spark, folder, tables),
    )


def run_order_parsing(responses: DataFrame, output: str, run_time: datetime) -> Report:
    """Publish ``parsed_orders_<timestamp>``: flattened ``rows``, unparseable bodies in ``quarantine``."""
    return _run_parsing(responses, parse_orders, "parsed_orders", output, run_time)


def run_payment_parsing(
    responses: DataFrame, output: str, run_time: datetime
) -> Report:
    """Publish ``parsed_payments_<timestamp>`` with the same tables as :func:`run_order_parsing`."""
    return _run_parsing(responses, parse_payments, "parsed_payments", output, run_time)


def _read_order_id_file(tenant: str, id_file: str, tenants: DataFrame) -> DataFrame:
    if tenants.where(F.col("tenant") == tenant.lower()).isEmpty():
        raise ValueError(f"unknown tenant: {tenant!r}")
    return read_request_lines(tenants.sparkSession, id_file, ORDER_LIST, tenant)


def _write_reconciliation(
    lines: DataFrame,
    requests: MaterializedRequests,
    records: OrderRecords,
    folder: str,
    start_time: float,
    verify: bool = False,
) -> DataFrame:
    spark = lines.sparkSession
    report_metrics = Observation()
    rejected_metrics = Observation()
    reconciled_df = reconcile(requests.rows, records.narrowed_to(requests))
    report = write_and_reload(
        reconciled_df.observe(report_metrics, *outcome_counts()), f"{folder}/rows"
    )
    rejected_df = rejected_requests(lines, records.tenants).observe(
        rejected_metrics, F.count("*").alias("rows")
    )
    run_concurrently(
        spark,
        lambda: write_and_reload(rejected_df, f"{folder}/rejected"),
        lambda: export_csv(report, f"{folder}/csv", verify),
    )
    if rejected_count := rejected_metrics.get["rows"]:
        log.warning("%d requests of unknown tenants were rejected", rejected_count)
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    write_summary(
        spark,
        folder,
        **report_metrics.get,
        rejected=rejected_count,
        elapsed_ms=elapsed_ms,
    )
    return report


def _run_parsing(
    responses: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    name: str,
    output: str,
    run_time: datetime,
) -> Report:
    spark = responses.sparkSession

    def write(folder: str) -> None:
        is_unreadable = F.col("outcome") == UNREADABLE
        parsed_df = materialize(
            parse(responses)
            .withColumn("body", F.when(is_unreadable, F.col("body")))
            .drop("http_status", "error_text", "elapsed_ms", "fetched_at")
        )
        tables = {
            "rows": parsed_df.drop("body").distinct,
            "quarantine": parsed_df.where(is_unreadable)
            .select("response_id", "body")
            .distinct,
        }
        build_tables(spark, folder, tables)

    return publish_report(spark, output, name, run_time, write)
