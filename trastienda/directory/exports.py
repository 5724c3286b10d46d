"""Parse directory exports: user pages, role pages and per-member memberships."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import join_in_order, fill_null
from trastienda.operators.documents import explode_page_entries, with_parsed_document
from trastienda.operators.picking import first_per_key

USER_SCHEMA = (
    "id string, userPrincipalName string, displayName string, department string,"
    " jobTitle string, accountEnabled boolean, mail string"
)
ROLES_SCHEMA = "value array<struct<id string, displayName string, description string>>"
PAGE_SCHEMAS = {"users": f"value array<struct<{USER_SCHEMA}>>", "roles": ROLES_SCHEMA}

# Maps each user column to its source field in the response body.
USER_FIELDS = {
    "display_name": "displayName",
    "user_principal_name": "userPrincipalName",
    "department": "department",
    "job_title": "jobTitle",
    "account_enabled": "accountEnabled",
}

USER_KEY = ["snapshot_date", "user_id"]
ROLE_KEY = ["snapshot_date", "role_name"]
EXPORT_ORDER = ["page_id", "place"]
ROLE_TYPE = "directoryRole"
ROLE_SEPARATOR = "; "
DIRECT, THROUGH_GROUP = "Direct", "Group"


@dataclass(frozen=True)
class DirectoryExports:
    """The ``directory_pages`` and ``memberships`` tables."""

    pages: DataFrame
    memberships: DataFrame

    def newest(self) -> DirectoryExports:
        """Filter both tables to the latest snapshot that has pages."""
        is_latest = is_latest_snapshot(self.pages)
        return DirectoryExports(
            self.pages.where(is_latest), self.memberships.where(is_latest)
        )


def is_latest_snapshot(df: DataFrame) -> Column:
    """Return a predicate for the latest ``snapshot_date``, using a literal so scans can prune."""
    latest_date = df.agg(F.max("snapshot_date")).first()[0]
    return F.col("snapshot_date") == F.lit(latest_date)


def parse_directory_users(pages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per snapshot and user, with its export position and the given ``USER_FIELDS``.

    Entries without an ID are dropped, and duplicate IDs keep the first entry. Missing string fields
    are null, and ``account_enabled`` defaults to false.
    """
    field_cols = (F.col(f"entry.{USER_FIELDS[name]}").alias(name) for name in fields)
    users = _deduplicate_entries(pages, "users", "user_id", *field_cols)
    return users.fillna(False)


def parse_role_catalogue(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot and catalogued role. Missing string fields default to ''."""
    roles = _deduplicate_entries(
        pages,
        "roles",
        "role_id",
        fill_null("entry.displayName", "").alias("role_name"),
        fill_null("entry.description", "").alias("description"),
    )
    return roles.drop(*EXPORT_ORDER)


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct pages that yield no entries because their body cannot be parsed."""
    user_pages, role_pages = (
        _parsed(pages, page_kind).where(F.isnull("document")).select(*pages.columns)
        for page_kind in PAGE_SCHEMAS
    )
    return user_pages.union(role_pages).distinct()


def is_role_entry() -> Column:
    """Return a predicate for memberships that grant a directory role."""
    has_id_and_name = F.isnotnull("object_id") & F.isnotnull("display_name")
    return (F.col("object_type") == ROLE_TYPE) & has_id_and_name


def is_group_membership() -> Column:
    """Return a predicate for group memberships, where ``object_id`` identifies the group."""
    return (F.col("object_type") == "group") & F.isnotnull("object_id")


def filter_role_entries(memberships: DataFrame) -> DataFrame:
    """Return the role entries, including duplicates, with ``member_id`` renamed to ``user_id``."""
    return memberships.where(is_role_entry()).select(
        "snapshot_date",
        F.col("member_id").alias("user_id"),
        "entry_id",
        F.col("object_id").alias("role_id"),
        F.col("display_name").alias("role_name"),
        "description",
    )


def get_user_roles(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per user and role name, with its ``entry_count`` and first ``description``."""
    return (
        filter_role_entries(memberships)
        .groupBy(*USER_KEY, "role_name")
        .agg(
            F.count("*").alias("entry_count"),
            F.min_by("description", "entry_id").alias("description"),
        )
        .join(users, USER_KEY)
    )


def aggregate_roles_per_member(memberships: DataFrame) -> DataFrame:
    """Aggregate ``role_names``, ``role_count`` and ``roles_error`` per member.

    Only members with roles or a failed lookup are returned. Role names are concatenated in response
    order, including duplicates.
    """
    role_name = F.when(is_role_entry(), F.col("display_name"))
    has_error = F.isnotnull("error_text")
    return (
        memberships.where(is_role_entry() | has_error)
        .groupBy("snapshot_date", F.col("member_id").alias("user_id"))
        .agg(
            join_in_order(role_name, "entry_id", ROLE_SEPARATOR).alias("role_names"),
            F.count(role_name).alias("role_count"),
            F.bool_or(has_error).alias("roles_error"),
        )
    )


def _parsed(pages: DataFrame, page_kind: str) -> DataFrame:
    return with_parsed_document(
        pages.where(F.col("page_kind") == page_kind), PAGE_SCHEMAS[page_kind]
    )


def _deduplicate_entries(
    pages: DataFrame, page_kind: str, id_col: str, *value_cols: Column
) -> DataFrame:
    entries = (
        explode_page_entries(
            _parsed(pages, page_kind), "value", "snapshot_date", "page_id"
        )
        .where(F.isnotnull("entry.id"))
        .select(
            "snapshot_date", F.col("entry.id").alias(id_col), *EXPORT_ORDER, *value_cols
        )
    )
    return first_per_key(entries, ["snapshot_date", id_col], EXPORT_ORDER)
