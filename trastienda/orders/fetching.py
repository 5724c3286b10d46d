"""Fetching of order and payment service responses for the orders in request lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from trastienda.orders.documents import ORDER_KEY, PAYMENT_KEY
from trastienda.orders.reconciliation import (
    OrderRecords,
    MaterializedRequests,
    has_payment_lookup,
    plan_payment_lookups,
)
from trastienda.sources.fetch import (
    RefreshPolicy,
    ResponseStore,
    ResponseTable,
    Service,
)
from trastienda.workspace import scratch_scope

ORDER_URL = "{base_url}/orders/{order_id}"


def get_response_tables(store: ResponseStore) -> tuple[ResponseTable, ResponseTable]:
    """Return the store's order and payment response tables."""
    return (
        store.table("order_responses", ORDER_KEY),
        store.table("payment_responses", PAYMENT_KEY),
    )


def fetch_order_records(
    lines: DataFrame,
    tenants: DataFrame,
    store: ResponseStore,
    order_service: Service,
    payment_service: Service,
    refresh: RefreshPolicy = RefreshPolicy(),
    requests: MaterializedRequests | None = None,
) -> OrderRecords:
    """Fetch each listed order, then any required payments, and save the responses in ``store``.

    The URL template of ``order_service`` may use tenant settings and ``order_id``; that of
    ``payment_service`` may use ``company_code``, ``order_id`` and ``lookup_path``. A key with a
    stored response is refetched only if ``refresh`` requires it. Pass ``requests`` if they are
    already materialized, to avoid reading ``lines`` again.
    """
    order_table, payment_table = get_response_tables(store)

    def read_records() -> OrderRecords:
        return OrderRecords(tenants, order_table.read(), payment_table.read())

    with scratch_scope(lines.sparkSession):
        requests = requests or MaterializedRequests.of(lines, tenants)
        order_table.fetch_missing(
            requests.rows.join(tenants, "tenant"), order_service, refresh
        )
        # Plan payment lookups from the orders alone; fetch_missing checks which are already stored.
        orders_only = replace(
            read_records(), payments=payment_table.read().limit(0)
        ).narrowed_to(requests)
        payment_table.fetch_missing(
            plan_payment_lookups(requests.rows, orders_only), payment_service, refresh
        )
    return read_records()


def answer_states(
    report: DataFrame, records: OrderRecords, refresh: RefreshPolicy
) -> DataFrame:
    """Return the ``order_answer`` and ``payment_answer`` states for each order in a run's report.

    States are as of before the run. ``payment_answer`` is null if the report used no payment lookup.
    """
    payment_lookups = report.where(has_payment_lookup()).join(records.tenants, "tenant")
    payment_states = (
        refresh.states(
            payment_lookups.select(*PAYMENT_KEY), records.payments, "payment_answer"
        )
        .join(records.tenants, "company_code")
        .select(*ORDER_KEY, "payment_answer")
    )
    order_states = refresh.states(
        report.select(*ORDER_KEY), records.orders, "order_answer"
    )
    return order_states.join(payment_states, list(ORDER_KEY), "left")
