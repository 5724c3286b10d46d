"""Access reviews: role changes, stale or unusual assignments, inherited roles, similar access."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.directory.analysis import count_holders_by_department
from trastienda.directory.exports import (
    DIRECT,
    ROLE_KEY,
    THROUGH_GROUP,
    USER_KEY,
    DirectoryExports,
    parse_directory_users,
    get_user_roles,
    is_group_membership,
    is_role_entry,
    filter_role_entries,
)
from trastienda.directory.matrix import to_role_column_name
from trastienda.operators.batches import collect_distinct_dates
from trastienda.operators.graphs import find_min_cost_reachable, cycles
from trastienda.operators.joins import lookup_join
from trastienda.operators.picking import first_per_key
from trastienda.operators.set_similarity import find_similar_owners
from trastienda.operators.snapshots import snapshot_date_pairs
from trastienda.workspace import materialize


def detect_role_changes(memberships: DataFrame) -> DataFrame:
    """Return the roles granted or revoked between consecutive snapshots, for users and groups.

    Members whose lookup failed on either date are excluded, since a failure is not a revocation.
    """
    date_pairs = snapshot_date_pairs(memberships, [], "snapshot_date")
    is_later = F.col("is_later")

    def join_date_pairs(df: DataFrame) -> DataFrame:
        return lookup_join(df, date_pairs, ["snapshot_date"], "inner")

    member_key = ["later_date", "member_id"]
    failed_lookups = (
        join_date_pairs(memberships.where(F.isnotnull("error_text")))
        .select(*member_key)
        .distinct()
    )
    return (
        join_date_pairs(memberships.where(is_role_entry()))
        .groupBy(*member_key, "display_name", "earlier_date")
        .agg(F.bool_or(is_later).alias("has"), F.bool_or(~is_later).alias("had"))
        .where(F.col("has") != F.col("had"))
        .join(failed_lookups, member_key, "left_anti")
        .select(
            F.col("later_date").alias("snapshot_date"),
            "member_id",
            F.col("display_name").alias("role_name"),
            F.col("earlier_date").alias("previous_date"),
            F.when(F.col("has"), "granted").otherwise("revoked").alias("change_kind"),
        )
    )


def find_confusable_roles(memberships: DataFrame) -> DataFrame:
    """Find distinct roles whose names match when ignoring case, spaces, dots and underscores.

    Reports group by name, so these roles are counted together or share a matrix ``role_column``.
    """
    name_key = ["snapshot_date", "common_name"]
    roles = (
        filter_role_entries(memberships)
        .groupBy("snapshot_date", "role_id", "role_name")
        .agg(F.count_distinct("user_id").alias("members"))
        .withColumn("role_column", to_role_column_name("role_name"))
        .withColumn("common_name", F.lower(F.translate("role_name", " ._", "")))
    )
    name_collisions = (
        roles.groupBy(*name_key)
        .agg(F.count_distinct("role_id").alias("ids"))
        .where("ids > 1")
    )
    return lookup_join(roles, name_collisions, name_key, "left_semi")


def find_stale_role_holders(exports: DirectoryExports) -> DataFrame:
    """Find roles held by disabled accounts, or by members that are neither a user nor a group."""
    snapshot_date = F.col("snapshot_date")
    account_enabled = F.col("account_enabled")
    # Each user has one row per snapshot, so these lists are bounded by the number of exports.
    accounts = (
        parse_directory_users(exports.pages, "account_enabled")
        .groupBy("user_id")
        .agg(
            F.collect_list(F.when(account_enabled, snapshot_date)).alias("enabled_on"),
            F.collect_list(F.when(~account_enabled, snapshot_date)).alias(
                "disabled_on"
            ),
        )
    )
    groups = (
        exports.memberships.where(is_group_membership())
        .select(F.col("object_id").alias("user_id"), F.lit(True).alias("is_group"))
        .distinct()
    )
    assignments = (
        filter_role_entries(exports.memberships)
        .where(
            snapshot_date.isin(collect_distinct_dates(exports.pages, "snapshot_date"))
        )
        .select(*USER_KEY, "role_name")
        .distinct()
    )
    is_enabled = F.array_contains("enabled_on", snapshot_date).eqNullSafe(True)
    reason = F.when(F.array_contains("disabled_on", snapshot_date), "disabled").when(
        ~is_enabled & F.isnull("is_group"), "unknown_member"
    )
    return (
        assignments.join(accounts, "user_id", "left")
        .join(groups, "user_id", "left")
        .select(
            snapshot_date,
            F.col("user_id").alias("member_id"),
            "role_name",
            reason.alias("reason"),
            F.array_max(
                F.filter("enabled_on", lambda date: date < snapshot_date)
            ).alias("last_enabled_on"),
        )
        .where(F.isnotnull("reason"))
    )


def find_unusual_role_holders(
    exports: DirectoryExports, max_percent: float = 5
) -> DataFrame:
    """Find users with a role that at most ``max_percent`` of their department holds."""
    users = materialize(
        parse_directory_users(exports.pages, "department").select(
            *USER_KEY, "department"
        )
    )
    user_roles = get_user_roles(users, exports.memberships).select(
        *USER_KEY, "role_name", "department"
    )
    rare_roles = count_holders_by_department(users, user_roles).where(
        F.col("holders") * 100 <= F.col("department_users") * max_percent
    )
    return lookup_join(
        user_roles, rare_roles, [*ROLE_KEY, "department"], "inner"
    ).select(
        *user_roles.columns,
        F.col("holders").alias("department_holders"),
        "department_users",
    )


def resolve_effective_roles(exports: DirectoryExports) -> DataFrame:
    """Return each user's roles in the latest export, whether direct or through nested groups.

    Roles are first propagated through the group-only graph. Users far outnumber groups, so they
    are joined to that result in a single hop.
    """
    latest = exports.newest()
    edges = latest.memberships.where(is_group_membership()).select(
        F.col("member_id").alias("source"), F.col("object_id").alias("target")
    )
    direct_roles = filter_role_entries(latest.memberships).select(
        F.col("user_id").alias("source"),
        F.col("role_name").alias("topic"),
        F.lit(0).alias("cost"),
    )
    groups = materialize(edges.select(F.col("target").alias("source")).distinct())
    direct_group_roles = lookup_join(
        direct_roles, groups, ["source"], "left_semi"
    ).distinct()
    effective_group_roles = find_min_cost_reachable(
        lookup_join(edges, groups, ["source"], "left_semi"),
        direct_group_roles.withColumnRenamed("source", "node"),
    ).withColumnRenamed("node", "target")
    inherited_roles = lookup_join(edges, effective_group_roles, ["target"], "inner")
    paths = direct_roles.unionByName(
        inherited_roles.withColumn("cost", F.col("cost") + 1).drop("target"),
        allowMissingColumns=True,
    )
    shortest_paths = first_per_key(
        paths, ["source", "topic"], ["cost", "origin"]
    ).select(
        F.col("source").alias("user_id"),
        F.col("topic").alias("role_name"),
        F.col("cost").cast("int").alias("hops"),
        F.when(F.col("cost") == 0, DIRECT)
        .otherwise(THROUGH_GROUP)
        .alias("assignment_type"),
        F.col("origin").alias("assigned_through"),
    )
    return shortest_paths.join(
        parse_directory_users(latest.pages).select("user_id"), "user_id"
    )


def find_membership_cycles(memberships: DataFrame) -> DataFrame:
    """Find cycles of nested groups, where a member of any group inherits the roles of all."""

    def to_node(column: str) -> Column:
        return F.struct("snapshot_date", F.col(column).alias("group_id"))

    edges = memberships.where(is_group_membership()).select(
        to_node("member_id").alias("source"), to_node("object_id").alias("target")
    )
    return cycles(edges).select(
        "node.*",
        F.col("component.group_id").alias("cycle_id"),
        F.col("component_size").alias("cycle_size"),
    )


def find_users_with_similar_access(
    exports: DirectoryExports, threshold: Fraction = Fraction(4, 5), min_size: int = 4
) -> DataFrame:
    """Find pairs of users in the latest export with nearly identical direct roles and groups."""
    latest = exports.newest()
    access = latest.memberships.where(is_role_entry() | is_group_membership()).select(
        F.col("member_id").alias("owner"), F.col("object_id").alias("token")
    )
    users = parse_directory_users(latest.pages).select(F.col("user_id").alias("owner"))
    pairs = find_similar_owners(
        lookup_join(access, users, ["owner"], "left_semi"), threshold, min_size
    )
    return pairs.toDF("first_user_id", "second_user_id", "shared_count", "similarity")
