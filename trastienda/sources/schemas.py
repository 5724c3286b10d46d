"""Explicit schemas for the input tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

# One row per line item per load of a sale, in the column order of the sales extract.
SALES_COLUMNS = {
    "partition_date": "date",
    "source_system": "string",
    "internal_code": "string",
    "sell_tenant_id": "string",
    "dispatch_tenant_id": "string",
    "order_id": "string",
    "sale_note_number": "string",
    "invoice_number": "string",
    "store_type": "string",
    "sale_date": "timestamp_ntz",
    "sale_store_code": "string",
    "sale_store_name": "string",
    "pos": "string",
    "sequence_no": "string",
    "total_amount_order": "decimal(18,2)",
    "document_type": "string",
    "id_document_type": "string",
    "ruc_company": "string",
    "transaction_type": "string",
    "customer_document": "binary",
    "customer_document_type": "string",
    "customer_name": "binary",
    "customer_last_name": "binary",
    "customer_email": "binary",
    "customer_phone": "binary",
    "sku_code": "string",
    "product_name": "string",
    "quantity": "decimal(18,2)",
    "measurement_unit": "string",
    "origin_store_code": "string",
    "origin_store_name": "string",
    "origin_store_type": "string",
    "price": "decimal(18,2)",
    "brand": "string",
    "current_state": "string",
    "current_state_description": "string",
    "delivery_date": "timestamp_ntz",
    "delivery_mode": "string",
    "delivery_type": "string",
    "withdraw_store_code": "string",
    "withdraw_store_name": "string",
    "department_code": "string",
    "department_name": "string",
    "category_code": "string",
    "category_name": "string",
    "flag_dad": "string",
}


def _to_ddl(columns: Mapping[str, str], without: str | None = None) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in columns.items() if name != without
    )


def _response_schema(key_ddl: str) -> str:
    return (
        f"response_id bigint, {key_ddl}, http_status int, body string, error_text string,"
        " elapsed_ms int, fetched_at timestamp_ntz"
    )


SCHEMAS = {
    "tenant_settings": "tenant string, company_code string, base_url string",
    "request_lines": (
        "seq bigint, list_id bigint, list_kind string, tenant string, line_text string,"
        " received_at timestamp_ntz"
    ),
    "order_responses": _response_schema("tenant string, order_id string"),
    "payment_responses": _response_schema("company_code string, order_id string"),
    "user_responses": _response_schema("lookup_key string"),
    "column_keys": "key_set string, code string, key_bytes binary",
    "sales_view_a": _to_ddl(SALES_COLUMNS),
    "sales_view_b": _to_ddl(SALES_COLUMNS, without="source_system"),
    "warehouse_keysets": "key_set string, code string, keyset_bytes binary",
    "warehouse_sales_a": _to_ddl(SALES_COLUMNS),
    "warehouse_sales_b": _to_ddl(SALES_COLUMNS, without="source_system"),
    "directory_pages": "page_id bigint, snapshot_date date, page_kind string, body string",
    "memberships": (
        "entry_id bigint, snapshot_date date, member_id string, object_type string,"
        " object_id string, display_name string, description string, error_text string"
    ),
    "audit_observations": (
        "observation_id bigint, run_id bigint, bucket_name string, test_id string,"
        " has_token boolean, http_status int, has_payload boolean, fallback_status int,"
        " error_text string, evidence array<struct<field_name: string, field_text: string>>,"
        " observed_at timestamp_ntz"
    ),
    "object_listings": "page_id bigint, bucket_name string, listed_on date, body string",
}
