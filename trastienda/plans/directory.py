"""Queries for the user directory and its roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.directory import analysis, jobs, listed_users, reviews
from trastienda.directory.exports import (
    EXPORT_ORDER,
    parse_directory_users,
    get_user_roles,
)
from trastienda.directory.history import AccountHistory
from trastienda.directory.matrix import RoleMatrix
from trastienda.plans.wiring import Inputs
from trastienda.workspace import materialize


def audit_listed_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each listed user exists and which roles they hold, and write the matrix."""
    inputs = Inputs(spark, folder)
    tables = inputs["request_lines"], inputs["user_responses"], inputs["memberships"]
    return jobs.run_user_audit(*tables, *inputs.report_run(output)).table()


def role_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the user-by-role matrix as CSV and return it in long format, one row per cell."""
    inputs = Inputs(spark, folder)
    audit, memberships = _build_user_audit(inputs)
    matrix = RoleMatrix.of(materialize(audit), memberships)
    jobs.publish_matrix(matrix, *inputs.report_run(output))
    return matrix.long_form()


def user_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count found users, missing users, failed lookups and distinct roles per user list."""
    inputs = Inputs(spark, folder)
    audit, memberships = _build_user_audit(inputs)
    return listed_users.summarize_statuses(
        inputs["request_lines"], materialize(audit), memberships
    )


def missing_users(spark: SparkSession, folder: str) -> DataFrame:
    """List the requests for users who do not exist, excluding failed lookups."""
    return listed_users.find_missing_users(_load_user_statuses(Inputs(spark, folder)))


def preview_user_status(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Preview the first listed users, each with their role count or lookup status."""
    inputs = Inputs(spark, folder)
    memberships = listed_users.get_current_memberships(inputs["memberships"])
    return listed_users.preview_requests(
        inputs["request_lines"], inputs["user_responses"], memberships, count
    )


def resolve_users_from_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match listed users to the latest export by ID or principal name, without per-user calls."""
    inputs = Inputs(spark, folder)
    lines = inputs["request_lines"]
    pages = inputs["directory_pages"]
    return jobs.run_user_resolution(lines, pages, *inputs.report_run(output)).table()


def suggest_missing_users(
    spark: SparkSession, folder: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match missing users to principal names to distinguish typos from departed users."""
    inputs = Inputs(spark, folder)
    return listed_users.suggest_principals(
        _load_user_statuses(inputs), inputs["directory_pages"], max_edits
    )


def analyze_directory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List every user with their roles, and write the account, department and role reports."""
    inputs = Inputs(spark, folder)
    report = jobs.run_directory_analysis(inputs.exports(), *inputs.report_run(output))
    return report.table().drop(*EXPORT_ORDER)


def role_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """List each user's direct role assignments with full details, in response order."""
    exports = Inputs(spark, folder).exports()
    return analysis.build_role_assignments(
        parse_directory_users(exports.pages), exports.memberships
    )


def role_catalogue_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Identify unassigned catalogue roles and assigned roles missing from the catalogue."""
    return analysis.compute_catalogue_usage(Inputs(spark, folder).exports())


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each export's active and inactive accounts and the roles in use."""
    exports = Inputs(spark, folder).exports()
    users = materialize(parse_directory_users(exports.pages, "account_enabled"))
    return analysis.summarize_accounts(
        exports.pages, users, get_user_roles(users, exports.memberships)
    )


def departments_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each export's departments by user count."""
    pages = Inputs(spark, folder)["directory_pages"]
    return analysis.rank_departments(parse_directory_users(pages, "department"))


def role_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the assignments of each role per export."""
    return analysis.compute_role_distribution(_load_user_roles(Inputs(spark, folder)))


def top_roles(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the most frequently assigned roles in each export."""
    return analysis.top_roles(_load_user_roles(Inputs(spark, folder)), count)


def role_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a report for each assigned role, along with its holders and departments."""
    inputs = Inputs(spark, folder)
    return jobs.run_role_reports(inputs.exports(), *inputs.report_run(output)).table(
        "role_reports"
    )


def role_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct holders of each role, in directory order."""
    return analysis.role_members(
        _load_user_roles(Inputs(spark, folder), "display_name")
    )


def role_department_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the holders of each role in each department."""
    exports = Inputs(spark, folder).exports()
    users = materialize(parse_directory_users(exports.pages, "department"))
    return analysis.count_holders_by_department(
        users, get_user_roles(users, exports.memberships)
    )


def confusable_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct roles whose names collide or are easily confused in name-based reports."""
    return reviews.find_confusable_roles(Inputs(spark, folder)["memberships"])


def role_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the roles granted and revoked between exports."""
    return reviews.detect_role_changes(Inputs(spark, folder)["memberships"])


def merge_directory_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge each export into the account history table."""
    inputs = Inputs(spark, folder)
    history = AccountHistory(spark, inputs.destination(output))
    history.merge_new(inputs["directory_pages"])
    return history.read()


def stale_role_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Find roles still held by disabled accounts or by members no longer in the directory."""
    return reviews.find_stale_role_holders(Inputs(spark, folder).exports())


def unusual_role_holders(
    spark: SparkSession, folder: str, max_percent: float = 5
) -> DataFrame:
    """Flag users who hold a role that is rare in their department."""
    return reviews.find_unusual_role_holders(
        Inputs(spark, folder).exports(), max_percent
    )


def effective_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each user's roles, whether direct or inherited through groups nested to any depth."""
    return reviews.resolve_effective_roles(Inputs(spark, folder).exports())


def group_membership_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cycles in the group membership graph."""
    return reviews.find_membership_cycles(Inputs(spark, folder)["memberships"])


def similar_access_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users with nearly identical roles and groups, a sign of copied permissions."""
    return reviews.find_users_with_similar_access(Inputs(spark, folder).exports())


def _load_user_statuses(inputs: Inputs) -> DataFrame:
    return listed_users.resolve_user_statuses(
        inputs["request_lines"], inputs["user_responses"]
    )


def _build_user_audit(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the audited requests without role names, and the current memberships used."""
    memberships = listed_users.get_current_memberships(inputs["memberships"])
    audit = listed_users.audit_requests(
        inputs["request_lines"], inputs["user_responses"], memberships
    )
    return audit.drop("role_names"), memberships


def _load_user_roles(inputs: Inputs, *user_fields: str) -> DataFrame:
    exports = inputs.exports()
    return get_user_roles(
        parse_directory_users(exports.pages, *user_fields), exports.memberships
    )
