"""Account, department and role reports over full directory exports.

``users`` comes from ``parse_directory_users`` and ``user_roles`` from ``get_user_roles``. Both must
include the user fields named in the function's docstring. Roles inherited only through groups are
not counted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.directory.exports import (
    DIRECT,
    EXPORT_ORDER,
    ROLE_KEY,
    USER_KEY,
    USER_FIELDS,
    DirectoryExports,
    parse_directory_users,
    parse_role_catalogue,
    filter_role_entries,
    aggregate_roles_per_member,
)
from trastienda.functions.text import fill_null
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import numbered
from trastienda.operators.picking import top_n_per_key

DEPARTMENT_KEY = ["snapshot_date", "department"]


def join_users_with_roles(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return every user with all fields ('' if null) and their role names in response order."""
    return (
        users.join(aggregate_roles_per_member(memberships), USER_KEY, "left")
        .fillna({"role_count": 0, "roles_error": False})
        .fillna("")
        .withColumnRenamed("role_names", "assigned_roles")
        .select(
            *USER_KEY,
            *USER_FIELDS,
            "assigned_roles",
            "role_count",
            "roles_error",
            *EXPORT_ORDER,
        )
    )


def build_role_assignments(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each user's role entries, including duplicates, numbered in response order."""
    entries = lookup_join(
        filter_role_entries(memberships), users, USER_KEY, "left_semi"
    )
    return numbered(entries, USER_KEY, ["entry_id"], "role_no").select(
        *USER_KEY,
        "role_no",
        "role_id",
        "role_name",
        fill_null("description", "").alias("role_description"),
        F.lit(DIRECT).alias("assignment_type"),
    )


def summarize_accounts(
    pages: DataFrame, users: DataFrame, user_roles: DataFrame
) -> DataFrame:
    """Count users by ``account_enabled`` and roles in use per snapshot, including empty ones."""
    account_counts = users.groupBy("snapshot_date").agg(
        F.count("*").alias("total_users"),
        F.count_if("account_enabled").alias("active_users"),
        F.count_if(~F.col("account_enabled")).alias("inactive_users"),
    )
    role_counts = user_roles.groupBy("snapshot_date").agg(
        F.count_distinct("user_id").alias("users_with_roles"),
        F.count_distinct("role_name").alias("total_roles"),
    )
    return (
        pages.select("snapshot_date")
        .distinct()
        .join(account_counts, "snapshot_date", "left")
        .join(role_counts, "snapshot_date", "left")
        .fillna(0)
    )


def count_users_by_department(users: DataFrame, output_col: str) -> DataFrame:
    """Count users per ``department`` as ``output_col``, skipping null and empty departments."""
    return (
        _filter_has_department(users)
        .groupBy(*DEPARTMENT_KEY)
        .agg(F.count("*").alias(output_col))
    )


def rank_departments(users: DataFrame) -> DataFrame:
    """Rank each ``department`` within its snapshot by descending user count."""
    order_by = [F.desc("user_count"), "department"]
    ranked = numbered(
        count_users_by_department(users, "user_count"),
        ["snapshot_date"],
        order_by,
        "rank_no",
    )
    return ranked.select(*DEPARTMENT_KEY, "user_count", "rank_no")


def compute_role_distribution(user_roles: DataFrame) -> DataFrame:
    """Count entries per role name. A user with two entries for the same name counts twice."""
    return user_roles.groupBy(*ROLE_KEY).agg(F.sum("entry_count").alias("entry_count"))


def top_roles(user_roles: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequently assigned roles per snapshot, breaking ties by name."""
    order_by = [F.desc("entry_count"), "role_name"]
    top_roles = top_n_per_key(
        compute_role_distribution(user_roles), ["snapshot_date"], order_by, n, "rank_no"
    )
    return top_roles.select("snapshot_date", "rank_no", "role_name", "entry_count")


def role_reports(user_roles: DataFrame) -> DataFrame:
    """Return each role's rank, first description, user count and distinct ``department`` count."""
    first_description = F.min_by("description", F.struct(*EXPORT_ORDER))
    role_stats = user_roles.groupBy(*ROLE_KEY).agg(
        fill_null(first_description, "").alias("role_description"),
        F.count("*").alias("total_assignments"),
        F.count_distinct(F.nullif("department", F.lit(""))).alias("department_count"),
    )
    order_by = [F.desc("total_assignments"), "role_name"]
    return numbered(role_stats, ["snapshot_date"], order_by, "rank_no").select(
        *ROLE_KEY,
        "rank_no",
        "role_description",
        "total_assignments",
        F.col("total_assignments").alias("direct_assignments"),
        F.lit(0).cast("bigint").alias("group_assignments"),
        "department_count",
    )


def role_members(user_roles: DataFrame) -> DataFrame:
    """List each role's members with their ``display_name``, numbered in export order."""
    members = user_roles.select(
        *ROLE_KEY, *EXPORT_ORDER, "user_id", "display_name", "entry_count"
    )
    return (
        numbered(members, ROLE_KEY, EXPORT_ORDER, "member_no")
        .select(*ROLE_KEY, "user_id", "member_no", "display_name", "entry_count")
        .fillna("")
    )


def count_holders_by_department(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Count each role's holders per ``department``, along with the department's total users."""
    return (
        _filter_has_department(user_roles)
        .groupBy(*ROLE_KEY, "department")
        .agg(F.count("*").alias("holders"))
        .join(count_users_by_department(users, "department_users"), DEPARTMENT_KEY)
        .select(*ROLE_KEY, "department", "holders", "department_users")
    )


def compute_catalogue_usage(exports: DirectoryExports) -> DataFrame:
    """Count holders of every catalogued or assigned role, to find unused and uncatalogued roles."""
    join_keys = ["snapshot_date", "role_id"]
    assigned_roles = (
        filter_role_entries(exports.memberships)
        .groupBy(*join_keys, "user_id")
        .agg(F.min("role_name").alias("assigned_name"))
        .join(parse_directory_users(exports.pages), USER_KEY, "left")
        .groupBy(*join_keys)
        .agg(
            F.min("assigned_name").alias("assigned_name"),
            F.count("page_id").alias("holders"),
        )
    )
    return (
        parse_role_catalogue(exports.pages)
        .join(assigned_roles, join_keys, "full")
        .select(
            *join_keys,
            F.coalesce("role_name", "assigned_name").alias("role_name"),
            fill_null("description", "").alias("description"),
            F.isnotnull("role_name").alias("in_catalogue"),
            fill_null("holders", 0).alias("holders"),
        )
    )


def count_uncatalogued_entries(exports: DirectoryExports) -> DataFrame:
    """Count each member's role entries that are not in the catalogue, omitting zero counts."""
    join_keys = ["snapshot_date", "role_id"]
    entries = filter_role_entries(exports.memberships)
    uncatalogued = lookup_join(
        entries, parse_role_catalogue(exports.pages), join_keys, "left_anti"
    )
    return uncatalogued.groupBy(*USER_KEY).agg(F.count("*").alias("uncatalogued_roles"))


def _filter_has_department(users: DataFrame) -> DataFrame:
    return users.where(F.col("department") != "")
