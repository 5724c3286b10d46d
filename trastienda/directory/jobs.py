"""Directory jobs that write report files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.directory import analysis, listed_users
from trastienda.directory.exports import (
    EXPORT_ORDER,
    USER_KEY,
    USER_FIELDS,
    DirectoryExports,
    parse_directory_users,
    get_user_roles,
    unreadable_pages,
)
from trastienda.directory.fetching import (
    DIRECTORY_PACING,
    DirectoryService,
    responses_to_memberships,
    fetch_export,
    fetch_listed_users,
)
from trastienda.directory.matrix import RoleMatrix
from trastienda.sinks.reports import Report, build_tables, publish_report, write_summary
from trastienda.sinks.text_files import CsvLayout, write_csv, write_lines_if_any
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import Pacing
from trastienda.sources.tables import Tables
from trastienda.sources.text_lists import USER_LIST, read_request_lines
from trastienda.workspace import materialize, run_concurrently, write_and_reload

log = logging.getLogger(__name__)

# Maps each user CSV header to its source column, in output order.
USER_CSV_COLUMNS = {
    "User ID": "user_id",
    "Display Name": "display_name",
    "User Principal Name": "user_principal_name",
    "Department": "department",
    "Job Title": "job_title",
    "Account Enabled": "account_enabled",
    "Assigned Roles": "assigned_roles",
    "Role Count": "role_count",
}


def run_user_audit(
    lines: DataFrame,
    responses: DataFrame,
    memberships: DataFrame,
    output: str,
    run_time: datetime,
) -> Report:
    """Audit user lists and publish ``user_audit_<stamp>`` in ``output``.

    The report contains ``rows`` (one per request), the ``matrix`` CSV, per-list ``counts``, an
    overall ``summary``, ``first_requests`` (also logged) and, if any are missing, the ``not_found``
    users.
    """

    def write(folder: str) -> None:
        _write_user_audit(
            lines, responses, listed_users.get_current_memberships(memberships), folder
        )

    return publish_report(lines.sparkSession, output, "user_audit", run_time, write)


def run_user_audit_from_file(
    user_file: str,
    responses: DataFrame,
    memberships: DataFrame,
    output: str,
    run_time: datetime,
) -> Report:
    """Run :func:`run_user_audit` on a single user list file, which must exist."""
    lines = read_request_lines(responses.sparkSession, user_file, USER_LIST)
    return run_user_audit(lines, responses, memberships, output, run_time)


def fetch_and_audit_users(
    spark: SparkSession,
    user_file: str,
    users: Service,
    roles: Service,
    output: str,
    run_time: datetime,
    *,
    max_age: timedelta | None = None,
    retry_faults: bool = False,
    pacing: Pacing = Pacing(),
) -> Report:
    """Fetch each user in a file and their roles, then audit them as :func:`run_user_audit` does.

    Responses are stored in ``<output>/responses`` as they arrive and are reused by later runs.
    ``retry_faults`` retries calls that failed because of a service fault. ``max_age`` retries those
    too, and also refetches responses older than that at ``run_time``. Pass ``DIRECTORY_PACING`` to
    stay within the directory's rate limit. The report also contains the ``memberships`` derived
    from the responses.
    """
    lines = read_request_lines(spark, user_file, USER_LIST)
    refresh = RefreshPolicy(run_time, max_age, retry_faults)

    def write(folder: str) -> None:
        responses = fetch_listed_users(
            lines, users, roles, f"{output}/responses", refresh, pacing
        )
        first_pages = responses.roles.first.read()
        later_pages = responses.roles.later.read()
        memberships = responses_to_memberships(
            first_pages, run_time.date(), roles.paging, later_pages
        )
        memberships = write_and_reload(memberships, f"{folder}/memberships")
        _write_user_audit(lines, responses.users.read(), memberships, folder)

    return publish_report(spark, output, "user_audit", run_time, write)


def publish_matrix(matrix: RoleMatrix, output: str, run_time: datetime) -> Report:
    """Publish ``role_matrix_<stamp>``, which contains only the ``matrix`` CSV."""

    def write(folder: str) -> None:
        matrix.write_csv(f"{folder}/matrix")

    return publish_report(
        matrix.rows.sparkSession, output, "role_matrix", run_time, write
    )


def run_user_resolution(
    lines: DataFrame, pages: DataFrame, output: str, run_time: datetime
) -> Report:
    """Publish ``user_matches_<stamp>`` with each request's match and any ``unmatched`` requests."""

    def write(folder: str) -> None:
        matches = write_and_reload(
            listed_users.resolve_from_export(lines, pages), f"{folder}/rows"
        )
        unmatched = matches.where(F.isnull("user_id"))
        write_lines_if_any(unmatched, "requested", ["seq"], f"{folder}/unmatched")

    return publish_report(lines.sparkSession, output, "user_matches", run_time, write)


def run_directory_analysis(
    exports: DirectoryExports, output: str, run_time: datetime
) -> Report:
    """Analyze full exports and publish ``directory_<stamp>`` in ``output``.

    The report contains the users with their roles (as ``rows``, and as ``csv`` partitioned by
    snapshot), the account, department and role tables, and ``unreadable_pages``.
    """
    write = partial(_write_directory_analysis, exports)
    return publish_report(
        exports.pages.sparkSession, output, "directory", run_time, write
    )


def crawl_and_analyze(
    spark: SparkSession,
    directory: DirectoryService,
    snapshot_date: date,
    output: str,
    run_time: datetime,
    *,
    pacing: Pacing = DIRECTORY_PACING,
) -> Report:
    """Fetch an export from the directory API and analyze it as :func:`run_directory_analysis` does.

    Responses are stored in ``<output>/responses`` as they arrive, and the rate limit is shared with
    user audits that use the same folder. A rerun for the same date resumes from the stored
    responses and retries role calls that hit a service fault. If a page cannot be fetched, the run
    fails and publishes nothing.

    The report can also be read as a folder of tables containing the export's ``directory_pages``
    and ``memberships``. Its ``uncatalogued`` table counts each user's entries for roles that are
    missing from the catalogue.
    """
    store = ResponseStore(spark, f"{output}/responses", pacing)
    refresh = RefreshPolicy(run_time, retry_faults=True)

    def write(folder: str) -> None:
        exports = fetch_export(
            directory, store, snapshot_date, Tables(spark, folder), refresh
        )
        run_concurrently(
            spark,
            lambda: _write_directory_analysis(exports, folder),
            lambda: write_and_reload(
                analysis.count_uncatalogued_entries(exports), f"{folder}/uncatalogued"
            ),
        )

    return publish_report(spark, output, "directory", run_time, write)


def run_role_reports(
    exports: DirectoryExports, output: str, run_time: datetime
) -> Report:
    """Publish ``roles_<stamp>``: ``role_reports``, ``role_members`` and ``role_departments``."""
    spark = exports.pages.sparkSession

    def write(folder: str) -> None:
        users = materialize(
            parse_directory_users(exports.pages, "display_name", "department")
        )
        user_roles = materialize(get_user_roles(users, exports.memberships))
        build_tables(spark, folder, _get_role_table_builders(users, user_roles))

    return publish_report(spark, output, "roles", run_time, write)


def _write_user_audit(
    lines: DataFrame, responses: DataFrame, current_memberships: DataFrame, folder: str
) -> None:
    spark = lines.sparkSession
    audit = write_and_reload(
        listed_users.audit_requests(lines, responses, current_memberships),
        f"{folder}/rows",
    )
    missing_users = listed_users.find_missing_users(audit)
    totals, first_requests, *_ = run_concurrently(
        spark,
        listed_users.compute_overall_counts(audit, current_memberships).first,
        lambda: write_and_reload(
            listed_users.first_requests(audit), f"{folder}/first_requests"
        ).collect(),
        lambda: RoleMatrix.of(audit, current_memberships).write_csv(f"{folder}/matrix"),
        lambda: write_lines_if_any(
            missing_users, "requested", ["seq"], f"{folder}/not_found"
        ),
        lambda: write_and_reload(
            listed_users.summarize_statuses(lines, audit, current_memberships),
            f"{folder}/counts",
        ),
    )
    write_summary(spark, folder, **totals.asDict())
    for request in sorted(first_requests):
        log.info("%s: %s", request.usuario, request.result)


def _write_directory_analysis(exports: DirectoryExports, folder: str) -> None:
    spark = exports.pages.sparkSession
    users = materialize(parse_directory_users(exports.pages, *USER_FIELDS))

    def write_users() -> None:
        rows = write_and_reload(
            analysis.join_users_with_roles(users, exports.memberships), f"{folder}/rows"
        )
        layout = CsvLayout.of(USER_CSV_COLUMNS)
        write_csv(
            rows, layout, EXPORT_ORDER, f"{folder}/csv", folders=["snapshot_date"]
        )

    def write_statistics() -> None:
        user_details = users.select(
            *USER_KEY, *EXPORT_ORDER, "display_name", "department"
        )
        user_roles = materialize(get_user_roles(user_details, exports.memberships))
        table_builders = {
            "accounts": lambda: analysis.summarize_accounts(
                exports.pages, users, user_roles
            ),
            "departments": lambda: analysis.rank_departments(users),
            "role_counts": lambda: analysis.compute_role_distribution(user_roles),
            "top_roles": lambda: analysis.top_roles(user_roles),
            **_get_role_table_builders(users, user_roles),
        }
        build_tables(spark, folder, table_builders)

    malformed_count, *_ = run_concurrently(
        spark,
        lambda: write_and_reload(
            unreadable_pages(exports.pages), f"{folder}/unreadable_pages"
        ).count(),
        write_users,
        write_statistics,
    )
    if malformed_count:
        log.warning("%d pages could not be read", malformed_count)


def _get_role_table_builders(
    users: DataFrame, user_roles: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "role_reports": lambda: analysis.role_reports(user_roles),
        "role_members": lambda: analysis.role_members(user_roles),
        "role_departments": lambda: analysis.count_holders_by_department(
            users, user_roles
        ),
    }
