"""Helpers for reading response tables, which may contain multiple calls per key and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.http import is_success
from trastienda.operators.documents import with_parsed_document
from trastienda.operators.picking import latest_per_key

TIME_ORDER = ("fetched_at", "response_id")


def get_latest_responses(
    responses: DataFrame, key: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the status, body and ``extra_cols`` of the latest response per key, even if it failed."""
    projected = responses.select(*key, *TIME_ORDER, "http_status", "body", *extra_cols)
    return latest_per_key(projected, key, TIME_ORDER)


def with_parsed_body(responses: DataFrame, schema: str) -> DataFrame:
    """Add ``document`` and ``is_json_null`` columns. The body of a failed call is not parsed."""
    body = F.when(is_success(F.col("http_status")), F.col("body"))
    return with_parsed_document(responses, schema, body)


def filter_valid_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Keep responses with a 2xx status and a parseable body, which is added as ``document``."""
    parsed_responses = with_parsed_document(
        responses.where(is_success(F.col("http_status"))), schema
    )
    return parsed_responses.where(F.col("document").isNotNull())


def get_latest_documents(
    responses: DataFrame, key: Sequence[str], schema: str, **fields: Column
) -> DataFrame:
    """Return ``fields`` of the latest valid ``document`` per key, without shuffling whole documents."""
    valid_responses = filter_valid_responses(responses, schema).withColumns(fields)
    latest = latest_per_key(
        valid_responses.select(*key, *TIME_ORDER, *fields), key, TIME_ORDER
    )
    return latest.drop(*TIME_ORDER)
