"""Fetch lists from a service that uses cursor-based pagination.

Each page holds the cursor for the next, so a list is fetched sequentially by one task at a time,
while different lists run in parallel. Pages are persisted in parts along with their cursors. A new
or restarted run uses the stored cursors to find the first page of each list still to be fetched.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.http import GONE
from trastienda.operators.documents import with_parsed_document
from trastienda.operators.picking import first_per_key, latest_per_key
from trastienda.sources.calling import Paging, Transport, follow_pages
from trastienda.sources.fetch import ResponseStore
from trastienda.sources.pacing import FetchStopped, FetchPart, PartSizer

log = logging.getLogger(__name__)

_PAGE_KEY = ["list_name", "page_no"]
_LINK_SCHEMA = "page_no bigint, cursor string, next_cursor string, is_good boolean"


class PagedList(NamedTuple):
    """A paginated list's initial ``url`` and the DDL ``schema`` used to parse its pages."""

    url: str
    schema: str


@dataclass(frozen=True)
class PagedService:
    """Configuration for a paginated service, with its lists keyed by name.

    A failed page is retried after each delay in ``retry_waits``. ``expired_statuses`` are the HTTP
    statuses that indicate an expired cursor.
    """

    lists: Mapping[str, PagedList]
    transport: Transport
    paging: Paging = Paging()
    retry_waits: Sequence[timedelta] = (timedelta(seconds=1), timedelta(seconds=4))
    max_in_flight: int = 32
    expired_statuses: Collection[int] = (GONE,)


class _PagePosition(NamedTuple):
    """A list's resume position, by default its first page. ``cursor`` is None once it is complete."""

    list_name: str
    page_no: int = 1
    cursor: str | None = ""
    http_status: int | None = None
    was_bad: bool = False


class PageTable:
    """The pages from one pass over a service's lists, persisted as table ``name`` in a store."""

    def __init__(self, store: ResponseStore, name: str, service: PagedService) -> None:
        self._table = store.table(name, ["list_name"], _LINK_SCHEMA)
        self._service = service

    def fetch(self) -> DataFrame:
        """Fetch all pages of every list and return their ``list_name``, ``page_no`` and ``body``.

        Page numbers start at 1, and an empty page does not end pagination. Valid pages that are
        already stored are not requested again. Raises :class:`FetchStopped` if a page still fails
        or cannot be parsed after all retries, or if the cursors form a cycle. If a cursor expires,
        as it may between runs, its list restarts from the first page, at most once per run.
        """
        part_sizer = PartSizer(self._table.dispatcher.pacing.commits)
        retry_counts = Counter()
        restarted_lists: set[str] = set()
        while True:
            positions = self._places()
            pending = [
                position for position in positions if position.cursor is not None
            ]
            if not pending:
                return self._pages_before(positions)
            n_stored = sum(position.page_no - 1 for position in positions)
            log.info("%d pages are stored, and %d lists go on", n_stored, len(pending))
            for index, position in enumerate(pending):
                has_expired = (
                    position.cursor
                    and position.http_status in self._service.expired_statuses
                )
                if has_expired and position.list_name not in restarted_lists:
                    log.warning(
                        "a cursor of %s has expired, so it begins anew",
                        position.list_name,
                    )
                    restarted_lists.add(position.list_name)
                    pending[index] = _PagePosition(position.list_name)
                elif position.was_bad:
                    self._wait_to_retry(
                        position, retry_counts[position.list_name, position.page_no]
                    )
                    retry_counts[position.list_name, position.page_no] += 1
            self._follow(pending, part_sizer.next(n_stored))

    def _places(self) -> list[_PagePosition]:
        """Return the position of each list's first missing or invalid page."""
        links = self._table.read().select(
            *_PAGE_KEY, "response_id", "cursor", "next_cursor", "is_good", "http_status"
        )
        links = latest_per_key(links, _PAGE_KEY, ["response_id"])
        list_names = F.explode(F.lit(list(self._service.lists)))
        expected_pages = (
            links.where("is_good")
            .select("list_name", F.col("page_no") + 1, "next_cursor")
            .union(
                links.sparkSession.range(0, 1, 1, 1).select(
                    list_names, F.lit(1), F.lit("")
                )
            )
            .toDF(*_PAGE_KEY, "cursor")
        )
        pending = (
            expected_pages.join(links, [*_PAGE_KEY, "cursor"], "left")
            .where(~F.col("is_good").eqNullSafe(True))
            .select(
                *_PAGE_KEY,
                "cursor",
                "http_status",
                F.isnotnull("is_good").alias("was_bad"),
            )
        )
        return sorted(
            map(
                _PagePosition._make,
                first_per_key(pending, ["list_name"], ["page_no"]).collect(),
            )
        )

    def _wait_to_retry(self, position: _PagePosition, n_retries: int) -> None:
        if n_retries == len(self._service.retry_waits):
            status = (
                f"HTTP {position.http_status}" if position.http_status else "no answer"
            )
            page = f"page {position.page_no} of {position.list_name}"
            raise FetchStopped(f"{page} stays failed or unreadable ({status})")
        self._table.dispatcher.pacing.clock.sleep(self._service.retry_waits[n_retries])

    def _follow(self, positions: Sequence[_PagePosition], n_pages: int) -> None:
        """Fetch one part. A failed page is retried alone, since later pages may already be stored."""
        service = self._service
        dispatcher = self._table.dispatcher
        n_lanes = min(dispatcher.lane_count(service.max_in_flight), len(positions))
        first_id = self._table.next_id()
        ids_per_list = n_pages * dispatcher.pacing.attempts
        requests = [
            {
                "response_id": first_id + index * ids_per_list,
                "lane": index % n_lanes,
                "list_name": position.list_name,
                "url": service.lists[position.list_name].url,
                "page_no": position.page_no,
                "cursor": position.cursor,
                "n_pages": 1 if position.was_bad else n_pages,
            }
            for index, position in enumerate(positions)
        ]
        part = FetchPart(
            dispatcher.spark.createDataFrame(pa.Table.from_pylist(requests)),
            n_lanes,
            n_pages * math.ceil(len(positions) / n_lanes),
            n_lanes,
            service.transport,
            partial(follow_pages, paging=service.paging),
            self._table.schema,
        )
        dispatcher.run_part(part, lambda pages: self._table.append(self._judged(pages)))

    def _judged(self, pages: DataFrame) -> DataFrame:
        """Validate each page against its list's schema, since fetch tasks only extract the cursor."""
        for name, (_, schema) in self._service.lists.items():
            is_in_list = F.col("list_name") == name
            is_good = F.col("is_good") & (~is_in_list | F.isnotnull("document"))
            parsed = with_parsed_document(
                pages, schema, F.when(is_in_list, F.col("body"))
            )
            pages = parsed.withColumn("is_good", is_good).select(*pages.columns)
        return pages

    def _pages_before(self, end_positions: Sequence[_PagePosition]) -> DataFrame:
        """Return the latest valid version of each page before its list's end position.

        Pages past the end are stale: they belong to a cursor chain that a refetch superseded.
        """
        names = [end.list_name for end in end_positions]
        page_nos = [end.page_no for end in end_positions]
        end_page_no = F.map_from_arrays(F.lit(names), F.lit(page_nos))[
            F.col("list_name")
        ]
        valid = self._table.read().where(
            F.col("is_good") & (F.col("page_no") < end_page_no)
        )
        pages = latest_per_key(
            valid.select(*_PAGE_KEY, "response_id", "body"), _PAGE_KEY, ["response_id"]
        )
        return pages.drop("response_id")
