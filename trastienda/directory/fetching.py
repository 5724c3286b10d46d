"""Fetch from the directory API, either the users in request lists or a full export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import with_parsed_body
from trastienda.directory.exports import (
    PAGE_SCHEMAS,
    ROLE_TYPE,
    ROLES_SCHEMA,
    DirectoryExports,
    parse_directory_users,
    is_role_entry,
)
from trastienda.directory.listed_users import find_existing_users, parse_user_requests
from trastienda.functions.http import is_success
from trastienda.functions.text import fill_null
from trastienda.sources.calling import Paging, Quota, Transport
from trastienda.sources.fetch import (
    RefreshPolicy,
    ResponseStore,
    ResponseTable,
    Service,
)
from trastienda.sources.pacing import Pacing
from trastienda.sources.paged_answers import PagedResponses, latest_response_pages
from trastienda.sources.paging import PagedList, PagedService, PageTable
from trastienda.sources.tables import Tables
from trastienda.workspace import write_and_reload

# The directory API rate limit is 10,000 calls per ten minutes per application.
DIRECTORY_PACING = Pacing(Quota())


@dataclass(frozen=True)
class DirectoryService:
    """Directory API endpoints for listing users, listing roles and fetching a user's roles."""

    transport: Transport
    users_url: str = "/users"
    roles_url: str = "/roles"
    user_roles_url: str = "/users/{user_id:encoded}/roles"
    paging: Paging = Paging()
    max_in_flight: int = 32

    def lists(self) -> PagedService:
        urls = {"users": self.users_url, "roles": self.roles_url}
        endpoints = {
            kind: PagedList(url, PAGE_SCHEMAS[kind]) for kind, url in urls.items()
        }
        return PagedService(
            endpoints, self.transport, self.paging, max_in_flight=self.max_in_flight
        )

    def user_roles(self) -> Service:
        return Service(
            self.user_roles_url, self.transport, self.max_in_flight, self.paging
        )


class UserResponses(NamedTuple):
    """Stored responses for ``users`` (by ``lookup_key``) and their ``roles`` (by ``user_id``)."""

    users: ResponseTable
    roles: PagedResponses

    def call_log(self) -> DataFrame:
        """Return one row per attempt, with ``call_kind`` (``user``/``roles``) and ``call_key``."""

        def get_attempts(
            table: ResponseTable | PagedResponses, kind: str, key_col: str
        ) -> DataFrame:
            call_cols = F.lit(kind).alias("call_kind"), F.col(key_col).alias("call_key")
            return table.history().select(
                *call_cols, "attempt_no", "http_status", "fetched_at"
            )

        return get_attempts(self.users, "user", "lookup_key").union(
            get_attempts(self.roles, "roles", "user_id")
        )


def fetch_listed_users(
    lines: DataFrame,
    user_service: Service,
    role_service: Service,
    folder: str,
    refresh: RefreshPolicy = RefreshPolicy(),
    pacing: Pacing = DIRECTORY_PACING,
) -> UserResponses:
    """Fetch each listed user into ``folder``, then all role pages for the users that exist.

    The ``user_service`` URL may reference ``lookup_key``, and the ``role_service`` URL ``user_id``.
    A key with a stored response is refetched only if the ``refresh`` policy requires it.
    """
    store = ResponseStore(lines.sparkSession, folder, pacing)
    user_table = store.table("user_responses", ["lookup_key"])
    role_table = PagedResponses(store, "role_responses", ["user_id"])
    requested_keys = parse_user_requests(lines).select("requested").distinct()

    user_table.fetch_missing(requested_keys.toDF("lookup_key"), user_service, refresh)
    existing_users = find_existing_users(user_table.read()).join(
        requested_keys, "requested"
    )
    role_table.fetch_missing(existing_users, role_service, refresh)
    return UserResponses(user_table, role_table)


def fetch_export(
    directory: DirectoryService,
    store: ResponseStore,
    snapshot_date: date,
    target: Tables,
    refresh: RefreshPolicy = RefreshPolicy(),
) -> DirectoryExports:
    """Fetch all users, all roles and each user's roles as the snapshot for ``snapshot_date``.

    The results are written to new ``directory_pages`` and ``memberships`` tables in ``target``. A
    user page's ``page_id`` is its page number, and role pages are numbered after the user pages.
    Responses in ``store`` are reused only if they belong to the same snapshot date.
    """
    fetched_pages = PageTable(
        store, f"pages_{snapshot_date}", directory.lists()
    ).fetch()
    is_user_page = F.col("list_name") == "users"
    page_offset = F.when(is_user_page, 0).otherwise(
        fetched_pages.where(is_user_page).count()
    )
    pages = fetched_pages.select(
        (F.col("page_no") + page_offset).alias("page_id"),
        F.lit(snapshot_date).alias("snapshot_date"),
        F.col("list_name").alias("page_kind"),
        "body",
    )
    pages = write_and_reload(pages, target.path("directory_pages"))

    roles = PagedResponses(store, f"roles_{snapshot_date}", ["user_id"])
    roles.fetch_missing(parse_directory_users(pages), directory.user_roles(), refresh)
    memberships = responses_to_memberships(
        roles.first.read(), snapshot_date, directory.paging, roles.later.read()
    )
    return DirectoryExports(
        pages, write_and_reload(memberships, target.path("memberships"))
    )


def responses_to_memberships(
    role_responses: DataFrame,
    snapshot_date: date,
    paging: Paging = Paging(),
    later_pages: DataFrame | None = None,
) -> DataFrame:
    """Convert each user's latest role response and its ``later_pages`` to ``memberships`` to store.

    Entry order is preserved, and entries without an ID or a name are dropped. A failed call or an
    unparseable body yields one row with ``error_text`` set. A truncated response keeps its entries
    but is also flagged with an error, so that reports do not treat it as complete.
    """
    status = F.col("http_status")
    page_no = F.col("page_no")
    failure_message = F.when(is_success(status), "unreadable body").otherwise(
        fill_null(F.concat(F.lit("HTTP "), status.cast("string")), "no answer")
    )
    truncation_message = F.when(page_no == 1, "only the first page").otherwise(
        F.format_string("only the first %d pages", page_no)
    )
    error_text = F.when(F.isnull("document"), failure_message).when(
        F.col("is_cut"), truncation_message
    )
    return (
        with_parsed_body(
            latest_response_pages(role_responses, later_pages, ["user_id"], paging),
            ROLES_SCHEMA,
        )
        .withColumn("error_text", error_text)
        .withColumn("entry", F.explode_outer("document.value"))
        .select(
            F.monotonically_increasing_id().alias("entry_id"),
            F.lit(snapshot_date).alias("snapshot_date"),
            F.col("user_id").alias("member_id"),
            F.when(F.isnotnull("entry"), ROLE_TYPE).alias("object_type"),
            F.col("entry.id").alias("object_id"),
            F.col("entry.displayName").alias("display_name"),
            "entry.description",
            "error_text",
        )
        .where(is_role_entry() | F.isnotnull("error_text"))
    )
