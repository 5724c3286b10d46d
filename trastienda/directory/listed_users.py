"""Audit user lists: check whether each user exists and which roles they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import get_latest_responses, with_parsed_body
from trastienda.directory.exports import (
    USER_SCHEMA,
    parse_directory_users,
    is_latest_snapshot,
    filter_role_entries,
    aggregate_roles_per_member,
)
from trastienda.functions import http
from trastienda.functions.text import fill_null, trim
from trastienda.operators.edit_distance import find_nearest_words
from trastienda.operators.joins import lookup_join, build_prefilter, salted_lookup_join
from trastienda.operators.ordering import numbered
from trastienda.operators.picking import first_per_key
from trastienda.sources.text_lists import USER_LIST, is_request
from trastienda.workspace import materialize

# The three statuses of a listed user, and the regex matching "user not found" error messages.
EXISTS = "Existe"
NOT_FOUND = "No existe"
ERROR = "Error"
NOT_FOUND_PATTERN = "does not exist|ResourceNotFound"


def parse_user_requests(lines: DataFrame) -> DataFrame:
    """Return the user list lines that name a user, trimmed, as ``requested``. Keeps duplicates."""
    requested = trim("line_text").alias("requested")
    return lines.where(_is_user_request()).select("seq", "list_id", requested)


def resolve_user_statuses(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Derive each request's ``estatus`` from its latest response, even if that call failed.

    Existing users get a ``user_id`` and their principal name as ``usuario``. Otherwise ``usuario``
    falls back to the requested text, so that reports still show who was requested.
    """
    return _join_requests_to_lookups(lines, _get_latest_lookups(responses))


def get_current_memberships(memberships: DataFrame) -> DataFrame:
    """Return the memberships of the latest snapshot, which user audits are based on."""
    return memberships.where(is_latest_snapshot(memberships))


def audit_requests(
    lines: DataFrame, responses: DataFrame, current_memberships: DataFrame
) -> DataFrame:
    """Extend :func:`resolve_user_statuses` with each user's roles from ``current_memberships``."""
    roles = aggregate_roles_per_member(current_memberships).withColumnRenamed(
        "role_count", "total_roles"
    )
    lookups = lookup_join(_get_latest_lookups(responses), roles, ["user_id"])
    role_defaults = {"total_roles": 0, "role_names": "", "roles_error": False}
    return _join_requests_to_lookups(lines, lookups, *role_defaults).fillna(
        role_defaults
    )


def explode_request_roles(
    audit: DataFrame, current_memberships: DataFrame
) -> DataFrame:
    """Return one row per request and role entry, numbered as ``role_no`` (0 if it has no roles)."""
    entries = numbered(
        filter_role_entries(current_memberships), ["user_id"], ["entry_id"], "role_no"
    )
    role_details = entries.withColumn("role_description", fill_null("description", ""))
    return salted_lookup_join(audit, role_details, ["user_id"]).select(
        "seq",
        fill_null("role_no", 0).cast("int").alias("role_no"),
        "requested",
        "estatus",
        "user_id",
        "role_id",
        "role_name",
        "role_description",
        "roles_error",
    )


def summarize_statuses(
    lines: DataFrame, audit: DataFrame, current_memberships: DataFrame
) -> DataFrame:
    """Count requests by status and distinct roles per user list, including empty lists."""
    status_counts = audit.groupBy("list_id").agg(*_status_count_aggregates())
    existing_users = (
        audit.where(F.isnotnull("user_id")).select("list_id", "user_id").distinct()
    )
    user_roles = (
        filter_role_entries(current_memberships)
        .select("user_id", "role_name")
        .distinct()
    )
    role_counts = (
        lookup_join(existing_users, user_roles, ["user_id"], "inner")
        .groupBy("list_id")
        .agg(F.count_distinct("role_name").alias("distinct_roles"))
    )
    list_ids = lines.where(F.col("list_kind") == USER_LIST).select("list_id").distinct()
    return (
        list_ids.join(status_counts, "list_id", "left")
        .join(role_counts, "list_id", "left")
        .fillna(0)
    )


def compute_overall_counts(
    audit: DataFrame, current_memberships: DataFrame
) -> DataFrame:
    """Return a single row with the :func:`summarize_statuses` metrics across all lists."""
    user_ids = audit.select("user_id").distinct()
    user_roles = (
        filter_role_entries(current_memberships)
        .select("user_id", "role_name")
        .distinct()
    )
    role_count = user_roles.join(user_ids, "user_id").agg(F.count_distinct("role_name"))
    return audit.agg(*_status_count_aggregates()).withColumn(
        "distinct_roles", role_count.scalar()
    )


def first_requests(audit: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` requests, each with its role count or, if unresolved, its status."""
    status = F.col("estatus")
    result = F.when(
        status == EXISTS, F.format_string("%d roles", "total_roles")
    ).otherwise(status)
    return (
        audit.orderBy("seq").limit(n).select("seq", "usuario", result.alias("result"))
    )


def preview_requests(
    lines: DataFrame, responses: DataFrame, current_memberships: DataFrame, n: int
) -> DataFrame:
    """Compute :func:`first_requests` without a full audit, looking up only those users."""
    first_lines = materialize(lines.where(_is_user_request()).orderBy("seq").limit(n))
    keys = parse_user_requests(first_lines).withColumnRenamed("requested", "lookup_key")
    filtered_responses = materialize(build_prefilter(keys, "lookup_key")(responses))
    members = find_existing_users(filtered_responses).withColumnRenamed(
        "user_id", "member_id"
    )
    audit = audit_requests(
        first_lines,
        filtered_responses,
        build_prefilter(members, "member_id")(current_memberships),
    )
    return first_requests(audit, n)


def find_existing_users(responses: DataFrame) -> DataFrame:
    """Return each ``requested`` value whose latest response found a user, with the ``user_id``."""
    return (
        _get_latest_lookups(responses)
        .where(F.isnotnull("user_id"))
        .select("requested", "user_id")
    )


def find_missing_users(statuses: DataFrame) -> DataFrame:
    """Return the requests for users that do not exist. Failed lookups do not count as missing."""
    return statuses.where(F.col("estatus") == NOT_FOUND).select(
        "seq", "list_id", "requested"
    )


def suggest_principals(
    statuses: DataFrame, pages: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each missing user with the closest principal name within ``max_edits``, if any."""
    missing_users = materialize(
        find_missing_users(statuses)
        .groupBy(F.lower("requested").alias("text"))
        .agg(F.count("*").alias("request_count"))
    )
    users = parse_directory_users(
        pages.where(is_latest_snapshot(pages)), "user_principal_name"
    )
    principals = users.select(F.lower("user_principal_name").alias("word")).dropna()
    return missing_users.join(
        find_nearest_words(missing_users, principals, max_edits), "text", "left"
    ).select(
        F.col("text").alias("missing_key"),
        "request_count",
        F.col("word").alias("suggestion"),
        F.col("distance").alias("edit_distance"),
    )


def resolve_from_export(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Match requests to the latest export by ID or principal name, ignoring case.

    No API calls are made. Each user is indexed under both keys, which turns the OR condition into a
    single equi-join.
    """
    users = parse_directory_users(
        pages.where(is_latest_snapshot(pages)), "user_principal_name", "account_enabled"
    )
    match_keys = users.withColumns(
        {"id": F.lower("user_id"), "principal": F.lower("user_principal_name")}
    ).unpivot(["user_id", "account_enabled"], ["id", "principal"], "matched_by", "name")
    # 'id' sorts before 'principal', so a match by ID takes precedence.
    user_index = first_per_key(
        match_keys.where(F.isnotnull("name")), ["name"], ["matched_by", "user_id"]
    )
    requests = parse_user_requests(lines).withColumn("name", F.lower("requested"))
    return salted_lookup_join(requests, user_index, ["name"]).select(
        "seq",
        "requested",
        fill_null("matched_by", "none").alias("matched_by"),
        "user_id",
        "account_enabled",
    )


def _is_user_request() -> Column:
    return (F.col("list_kind") == USER_LIST) & is_request("line_text", USER_LIST)


def _status_count_aggregates() -> list[Column]:
    status = F.col("estatus")
    return [
        F.count("*").alias("request_count"),
        F.count_if(status == EXISTS).alias("existing"),
        F.count_if(status == NOT_FOUND).alias("not_found"),
        F.count_if(status == ERROR).alias("errors"),
        F.count_if("roles_error").alias("role_errors"),
    ]


def _get_latest_lookups(responses: DataFrame) -> DataFrame:
    """Return the latest lookup result per ``requested`` value. ``estatus`` is null on error."""
    user_id = F.col("document.id")
    has_not_found_error = F.col("error_text").rlike(NOT_FOUND_PATTERN)
    is_missing = has_not_found_error | (F.col("http_status") == http.NOT_FOUND)
    latest_responses = get_latest_responses(responses, ["lookup_key"], "error_text")
    return with_parsed_body(latest_responses, USER_SCHEMA).select(
        F.col("lookup_key").alias("requested"),
        F.when(user_id.isNotNull(), fill_null("document.userPrincipalName", "")).alias(
            "principal"
        ),
        F.when(user_id.isNotNull(), EXISTS)
        .when(is_missing, NOT_FOUND)
        .alias("estatus"),
        user_id.alias("user_id"),
    )


def _join_requests_to_lookups(
    lines: DataFrame, lookups: DataFrame, *extra_cols: str
) -> DataFrame:
    return salted_lookup_join(
        parse_user_requests(lines), lookups, ["requested"]
    ).select(
        "seq",
        "list_id",
        "requested",
        F.coalesce("principal", "requested").alias("usuario"),
        fill_null("estatus", ERROR).alias("estatus"),
        "user_id",
        *extra_cols,
    )
