"""Tests for the jobs that call the directory API. All users and roles are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import (
    DAY,
    read_csv_records,
    day,
    make_df,
    line,
    response,
    values,
)
from tests.support.services import (
    CRASH_RESPONSE,
    START,
    FakeClock,
    CallRecorder,
    make_stub_transport,
    max_calls_in_window,
    make_paginated_responses,
    stop,
)
from trastienda.directory import jobs
from trastienda.directory.exports import DirectoryExports
from trastienda.directory.fetching import (
    DirectoryService,
    responses_to_memberships,
    fetch_listed_users,
)
from trastienda.sources.calling import Paging, Quota
from trastienda.sources.fetch import Service
from trastienda.sources.pacing import FetchStopped, Pacing
from trastienda.sources.tables import Tables

QUOTA = Quota(4)


def role(name):
    return {"id": name.lower(), "displayName": name}


def make_roles_response(*names):
    return 200, json.dumps({"value": list(map(role, names))})


USER_PAGES = [
    [
        {"id": "u1", "department": "IT", "accountEnabled": True},
        None,
        {"displayName": "no ID"},
    ],
    [],
    [
        {"id": "u2", "department": "IT"},
        {"id": "u1", "department": "later"},
        {"id": "u3"},
    ],
]
DIRECTORY_RESPONSES = {
    **make_paginated_responses("/users", USER_PAGES),
    **make_paginated_responses("/roles", [[], [role("Admin")]]),
    "/users/u1/roles": make_roles_response("Admin", "Hidden", "Hidden"),
    "/users/u2/roles": make_roles_response("Admin"),
    "/users/u3/roles": (429, None),
}


@pytest.fixture
def witness(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def crawl(spark, tmp_path, witness):
    def run_crawl(responses, snapshot_date=DAY):
        clock = FakeClock()
        service = DirectoryService(
            witness.watching(make_stub_transport(responses), clock)
        )
        job_args = spark, service, snapshot_date, str(tmp_path), START
        return jobs.crawl_and_analyze(*job_args, pacing=Pacing(QUOTA, clock))

    return run_crawl


@pytest.fixture
def audit(spark, tmp_path, witness):
    def run_audit(hour_offset, usernames, responses, quota=None, **options):
        (tmp_path / "users.txt").write_text("\n".join(usernames))
        clock = FakeClock(START + timedelta(hours=hour_offset))
        transport = witness.watching(make_stub_transport(responses), clock)
        services = Service("/{lookup_key}", transport), Service(
            "/{user_id}/roles", transport
        )
        job_args = (
            spark,
            str(tmp_path / "users.txt"),
            *services,
            str(tmp_path),
            clock.now(),
        )
        return jobs.fetch_and_audit_users(
            *job_args, pacing=Pacing(quota, clock), **options
        ).table()

    return run_audit


def test_lookup_keys_can_be_url_encoded(spark, tmp_path):
    lines_df = make_df(spark, "request_lines", [line(1, " a/ñ@x ", list_kind="users")])
    user_service, role_service = (
        Service(url, make_stub_transport({}))
        for url in ("/users/{lookup_key:encoded}", "/")
    )
    responses = fetch_listed_users(lines_df, user_service, role_service, str(tmp_path))
    assert values(responses.users.read(), "lookup_key", "url") == [
        ("a/ñ@x", "/users/a%2F%C3%B1%40x")
    ]
    assert values(responses.call_log().drop("fetched_at")) == [
        ("user", "a/ñ@x", 1, 404)
    ]


def test_role_response_with_next_cursor_is_marked_incomplete(spark):
    bodies = [
        {"value": [role("Admin")], "@page.next": cursor}
        for cursor in (None, "", "more")
    ]
    responses_df = make_df(
        spark, "user_responses", map(response, range(3), "abc", bodies)
    )
    responses_df = responses_df.withColumnRenamed("lookup_key", "user_id")
    memberships_df = responses_to_memberships(responses_df, DAY, Paging("@page.next"))
    assert values(memberships_df, "member_id", "object_id", "error_text") == [
        ("a", "admin", None),
        ("b", "admin", None),
        ("c", "admin", "only the first page"),
    ]


def test_audit_preserves_role_order_across_pages(audit, like_a_cluster):
    pages = [[role("Zeta"), role("Beta")], [], [role("Alfa")]]
    audit_df = audit(
        0,
        ["ana"],
        {"/ana": (200, '{"id": "u1"}'), **make_paginated_responses("/u1/roles", pages)},
    )
    assert values(audit_df, "role_names", "roles_error") == [
        ("Zeta; Beta; Alfa", False)
    ]


def test_crawl_paginates_roles_and_flags_incomplete_responses(crawl, witness):
    pages = [[role("Admin")], [role("Reader")]]
    role_responses = make_paginated_responses(
        "/users/u1/roles", pages
    ) | make_paginated_responses("/users/u2/roles", pages)
    report = crawl(
        DIRECTORY_RESPONSES
        | role_responses
        | {"/users/u2/roles?cursor=c2": (500, None)}
    )
    assert values(report.table(), "user_id", "assigned_roles", "roles_error") == [
        ("u1", "Admin; Reader", False),
        ("u2", "Admin", True),
        ("u3", "", True),
    ]
    assert max_calls_in_window(witness.times(), QUOTA.period) <= QUOTA.calls


def test_cached_user_and_role_responses_expire_after_max_age(audit, witness):
    def make_responses(name):
        return {"/ana": (200, '{"id": "u1"}'), "/u1/roles": make_roles_response(name)}

    audit(0, ["ana"], make_responses("Admin"))
    audit_df = audit(25, ["ana"], make_responses("Reader"), max_age=timedelta(hours=24))
    assert values(audit_df, "role_names") == ["Reader"]
    assert witness.urls() == ["/ana"] * 2 + ["/u1/roles"] * 2


def test_audit_reuses_most_responses_and_respects_quota_after_crash(audit, witness):
    usernames = [f"{i:02}" for i in range(50)]
    with pytest.raises(PySparkException):
        audit(0, usernames, {"/45": CRASH_RESPONSE}, Quota(60))
    assert values(audit(0, usernames, {}, Quota(60)), "estatus") == ["No existe"] * 50
    assert witness.repeated() <= {f"/{name}" for name in usernames[40:]}
    assert max_calls_in_window(witness.times(), QUOTA.period) <= 50


def test_interrupted_crawl_resumes_and_matches_offline_analysis(
    spark, tmp_path, crawl, witness
):
    stop_urls = ["/users?cursor=c3", "/users/u2/roles"]
    for url in stop_urls:
        with pytest.raises(FetchStopped):
            crawl(DIRECTORY_RESPONSES | {url: stop})
    report = crawl(DIRECTORY_RESPONSES)
    assert witness.repeated() == {*stop_urls, "/users/u3/roles"}
    assert len(witness.times("/users/u3/roles")) == QUOTA.attempts
    assert max_calls_in_window(witness.times(), QUOTA.period) <= QUOTA.calls

    assert values(
        report.table(), "user_id", "page_id", "assigned_roles", "roles_error"
    ) == [
        ("u1", 1, "Admin; Hidden; Hidden", False),
        ("u2", 3, "Admin", False),
        ("u3", 3, "", True),
    ]
    assert values(report.table("uncatalogued")) == [(DAY, "u1", 2)]

    fetched_tables = Tables(spark, report.path)
    assert values(fetched_tables["directory_pages"], "page_id") == [1, 2, 3, 4, 5]
    exports = DirectoryExports(
        fetched_tables["directory_pages"], fetched_tables["memberships"]
    )
    offline_report = jobs.run_directory_analysis(
        exports, str(tmp_path / "other"), START
    )
    for name in (
        "accounts",
        "departments",
        "role_counts",
        "role_reports",
        "role_members",
    ):
        assert values(report.table(name)) == values(offline_report.table(name)) != []
    csv_subdir = f"csv/snapshot_date={DAY}"
    assert read_csv_records(f"{report.path}/{csv_subdir}") == read_csv_records(
        f"{offline_report.path}/{csv_subdir}"
    )


def test_malformed_page_publishes_nothing_and_new_snapshot_date_restarts_crawl(
    tmp_path, crawl, witness
):
    for snapshot_date in (DAY, day(1)):
        with pytest.raises(FetchStopped, match="page 2 of roles"):
            crawl(
                DIRECTORY_RESPONSES | {"/roles?cursor=c2": (200, '{"value": [')},
                snapshot_date,
            )
    assert not list(tmp_path.glob("directory_*"))
    assert len(witness.times("/users")) == 2 and "/users/u1/roles" not in witness.urls()
