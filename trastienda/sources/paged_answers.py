"""Fetch paginated responses for many keys.

Pages are fetched breadth-first: every key's first page, then the second page of those that have
one, and so on. Each round is a regular fetch, so it is distributed across tasks, committed in
parts and rate-limited. Later pages are keyed by their first page's response ID, so refetching the
first page invalidates the older response's pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.calls.responses import get_latest_responses
from trastienda.functions.http import is_success
from trastienda.sources.calling import Paging
from trastienda.sources.fetch import (
    RefreshPolicy,
    ResponseStore,
    Service,
    url_from_pattern,
)
from trastienda.workspace import materialize_counting, scratch_scope

_PAGE_KEY = ["answer_id", "page_no"]
# Replacements that convert Spark's form encoding to URL percent-encoding.
_FORM_ESCAPES = {"+": "%20", "*": "%2A", "%7E": "~"}


class PagedResponses:
    """Two response tables: ``first`` (named ``name``) for first pages and ``later`` for the rest."""

    def __init__(self, store: ResponseStore, name: str, key: Sequence[str]) -> None:
        self._key = list(key)
        self.first = store.table(name, key)
        self.later = store.table(f"{name}_continued", [*key, *_PAGE_KEY])

    def history(self) -> DataFrame:
        """Return the full call history across all pages."""
        return self.first.history().unionByName(self.later.history().drop(*_PAGE_KEY))

    def fetch_missing(
        self,
        keys_df: DataFrame,
        service: Service,
        refresh: RefreshPolicy = RefreshPolicy(),
    ) -> None:
        """Paginate through each key, fetching the pages that have no usable stored response.

        A failed page or a cursor cycle ends pagination for that key only. When ``refresh`` retries
        faults, pagination resumes from the failed page.
        """
        self.first.fetch_missing(keys_df, service, refresh)
        if self.first.read().where(F.isnotnull(_next_cursor(service.paging))).isEmpty():
            return
        page_key = [*self._key, *_PAGE_KEY]
        next_page_service = replace(service, url_pattern="{next_url}")
        pages_df = (
            service.urls(keys_df, self._key)
            .join(_first_pages(self.first.read(), self._key), self._key)
            .withColumn("visited", F.array(F.xxhash64("url")))
        )
        with scratch_scope(keys_df.sparkSession):
            for page_no in map(str, count(2)):
                requests_df = _pages_to_follow(pages_df, service.paging).withColumn(
                    "page_no", F.lit(page_no)
                )
                requests_df, n_requests = materialize_counting(requests_df)
                if not n_requests:
                    return
                self.later.fetch_missing(requests_df, next_page_service, refresh)
                responses_df = self.later.read().where(F.col("page_no") == page_no)
                pages_df = requests_df.join(
                    get_latest_responses(responses_df, page_key), page_key
                )
                pages_df = pages_df.select(*requests_df.columns, "http_status", "body")


def latest_response_pages(
    first_df: DataFrame, later_df: DataFrame | None, key: Sequence[str], paging: Paging
) -> DataFrame:
    """Return ``page_no``, ``http_status`` and ``body`` for each page of each key's latest response.

    A key's pages are contiguous and in order within one partition. ``is_cut`` flags a truncated
    response: it is true on the last page if that page still has a next cursor.
    """
    pages_df = _first_pages(first_df, key)
    if later_df is not None:
        matched_df = get_latest_responses(later_df, [*key, *_PAGE_KEY]).join(
            pages_df, [*key, "answer_id"], "left_semi"
        )
        matched_df = matched_df.withColumn("page_no", F.col("page_no").cast("int"))
        pages_df = pages_df.union(matched_df.select(*pages_df.columns))
    is_last = (
        F.lead("page_no").over(Window.partitionBy(*key).orderBy("page_no")).isNull()
    )
    is_truncated = (is_last & F.isnotnull(_next_cursor(paging))).alias("is_cut")
    pages_df = pages_df.select(*key, "page_no", "http_status", "body", is_truncated)
    return pages_df.sortWithinPartitions(*key, "page_no")


def _first_pages(responses_df: DataFrame, key: Sequence[str]) -> DataFrame:
    page_key_cols = F.col("response_id").cast("string").alias("answer_id"), F.lit(
        1
    ).alias("page_no")
    return get_latest_responses(responses_df, key).select(
        *key, *page_key_cols, "http_status", "body"
    )


def _next_cursor(paging: Paging) -> Column:
    """Extract the next page's cursor, which is null for a failed call or the last page."""
    cursor = F.get_json_object("body", f"$['{paging.cursor_field}']")
    return F.when(is_success(F.col("http_status")), F.nullif(cursor, F.lit("")))


def _pages_to_follow(pages_df: DataFrame, paging: Paging) -> DataFrame:
    """Return the pages with a ``next_url`` that is not yet in their response's ``visited`` list."""
    encoded_cursor = F.url_encode("cursor")
    url_hash = F.xxhash64("next_url")
    for form_escape, url_escape in _FORM_ESCAPES.items():
        encoded_cursor = F.replace(
            encoded_cursor, F.lit(form_escape), F.lit(url_escape)
        )
    return (
        pages_df.withColumn("cursor", _next_cursor(paging))
        .withColumn("encoded", encoded_cursor)
        .withColumn("next_url", url_from_pattern(paging.next_url))
        .where(F.isnotnull("cursor") & ~F.array_contains("visited", url_hash))
        .withColumn("visited", F.array_append("visited", url_hash))
        .drop("http_status", "body", "cursor", "encoded")
    )
