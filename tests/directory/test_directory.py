"""Tests for directory reports. All users and pages, including malformed pages, are synthetic."""

import pytest

from tests.support.rows import (
    DAY,
    RUN_TIME,
    RUN_TIMESTAMP,
    to_json_body,
    read_csv_records,
    day,
    make_df,
    line,
    read_part_files,
    response,
    values,
)
from trastienda.directory import jobs, reviews
from trastienda.directory.exports import DirectoryExports
from trastienda.directory.history import AccountHistory
from trastienda.directory.matrix import RoleMatrix
from trastienda.sources.fetch import Service


def pages(spark, *bodies_by_day):
    """Build a ``directory_pages`` DataFrame from one list of pages per day.

    Each page is either a list of user entries or a raw response body.
    """
    rows = [
        (100 * offset + page_index, day(offset), "users", to_json_body(body))
        for offset, bodies in enumerate(bodies_by_day)
        for page_index, page in enumerate(bodies)
        for body in [{"value": page} if isinstance(page, list) else page]
    ]
    return make_df(spark, "directory_pages", rows)


def make_role_membership(member_id, role_name, on=DAY):
    return on, member_id, "directoryRole", f"id of {role_name}", role_name


def make_failed_lookup(member_id, on=DAY):
    return on, member_id, None, None, None, None, "timeout"


def memberships(spark, *entries):
    return make_df(
        spark, "memberships", [(i, *entry) for i, entry in enumerate(entries)]
    )


def test_user_file_audit_writes_role_matrix_and_not_found_list(spark, tmp_path):
    (tmp_path / "users.txt").write_text(
        "# comment\nana\nghost\nbroken\nsilent\n eva \n"
    )
    response_rows = [
        response(1, "ana", {"id": "u1", "userPrincipalName": "ana@x"}),
        response(
            2, "ghost", None, http_status=400, error_text="Request_ResourceNotFound"
        ),
        response(3, "broken", {"userPrincipalName": "no id"}),
        response(4, "eva", {"id": "u2"}),
    ]
    memberships_df = memberships(
        spark,
        *(
            make_role_membership("u1", name)
            for name in ("A B", "A.B", "Usuario", 'x,"`y`"')
        ),
        make_role_membership("u1", "Former", day(-1)),
        make_role_membership("u2", "a b"),
        make_failed_lookup("u2"),
        make_role_membership("u3", "Unlisted"),
    )
    responses_df = make_df(spark, "user_responses", response_rows)
    report = jobs.run_user_audit_from_file(
        str(tmp_path / "users.txt"),
        responses_df,
        memberships_df,
        str(tmp_path),
        RUN_TIME,
    )
    report_dir = tmp_path / f"user_audit_{RUN_TIMESTAMP}"
    assert read_csv_records(report_dir / "matrix") == [
        ["Usuario", "Estatus", "Total_Roles", "A_B", "Usuario", "a_b", 'x,"`y`"'],
        ["ana@x", "Existe", "4", "✓", "✓", "", "✓"],
        ["ghost", "No existe", "0", *["No existe"] * 4],
        ["broken", "Error", "0", *["Error"] * 4],
        ["silent", "Error", "0", *["Error"] * 4],
        ["", "Existe", "1", "", "", "✓", ""],
    ]
    assert read_part_files(report_dir / "not_found") == ["ghost\n"]
    assert values(report.table("counts")) == [(1, 5, 2, 1, 2, 1, 5)]
    assert report.summary() == report.table("counts").drop("list_id").first().asDict()
    assert values(report.table("first_requests"))[:2] == [
        (1, "ana@x", "4 roles"),
        (2, "ghost", "No existe"),
    ]


def test_audit_without_roles_or_missing_users(spark, tmp_path):
    lines_df = make_df(spark, "request_lines", [line(1, "ana", list_kind="users")])
    responses_df = make_df(spark, "user_responses", [response(1, "ana", {"id": "u1"})])
    jobs.run_user_audit(
        lines_df, responses_df, memberships(spark), str(tmp_path), RUN_TIME
    )
    report_dir = tmp_path / f"user_audit_{RUN_TIMESTAMP}"
    assert read_part_files(report_dir / "matrix") == [
        "Usuario,Estatus,Total_Roles,Sin_Roles_Encontrados\n,Existe,0,\n"
    ]
    assert not (report_dir / "not_found").exists()


def test_user_resolution_prefers_id_match_and_lists_unmatched(spark, tmp_path):
    users = [
        {"id": "a", "userPrincipalName": "B"},
        {"id": "b"},
        {"id": "B", "accountEnabled": True},
    ]
    rows = [
        line(seq, text, list_kind="users") for seq, text in enumerate(["b", "nobody"])
    ]
    lines_df = make_df(spark, "request_lines", rows)
    report = jobs.run_user_resolution(
        lines_df, pages(spark, [users]), str(tmp_path), RUN_TIME
    )
    assert values(report.table()) == [
        (0, "b", "id", "B", True),
        (1, "nobody", "none", None, None),
    ]
    assert read_part_files(f"{report.path}/unmatched") == ["nobody\n"]


def test_directory_analysis_writes_user_list_and_reports(spark, tmp_path):
    first_page = [
        {"id": "u2", "displayName": "Ruiz, Eva", "department": "TI"},
        None,
        {"mail": "no id"},
    ]
    overlapping_page = [
        {"id": "u2", "department": "Other"},
        {"id": "u1", "accountEnabled": True},
    ]
    exports = DirectoryExports(
        pages(spark, [first_page, '{"value": [{"id": "cut', overlapping_page]),
        memberships(
            spark,
            make_role_membership("u2", "B"),
            make_role_membership("u2", "A"),
            make_role_membership("u2", "B"),
            make_role_membership("gone", "C"),
        ),
    )
    report = jobs.run_directory_analysis(exports, str(tmp_path), RUN_TIME)
    assert read_part_files(f"{report.path}/csv/snapshot_date={DAY}") == [
        "User ID,Display Name,User Principal Name,Department,Job Title,Account Enabled,"
        "Assigned Roles,Role Count\n"
        'u2,"Ruiz, Eva",,TI,,false,B; A; B,3\n'
        "u1,,,,,true,,0\n"
    ]
    assert values(report.table("accounts")) == [(DAY, 2, 1, 1, 1, 2)]
    assert values(report.table("departments")) == [(DAY, "TI", 1, 1)]
    assert values(report.table("role_counts")) == [(DAY, "A", 1), (DAY, "B", 2)]
    assert values(report.table("role_reports"), "total_assignments") == [1, 1]
    assert values(report.table("unreadable_pages"), "page_id") == [1]


def test_account_history_merges_snapshots_incrementally(spark, tmp_path):
    ana = {"id": "ana"}
    eva = {"id": "eva"}
    eva_updated = {"id": "eva", "department": "TI"}
    snapshots = [[ana, eva]], ["unreadable"], [[eva]], [[ana, eva_updated]]
    for n_snapshots in (1, 4, 4):
        AccountHistory(spark, str(tmp_path)).merge_new(
            pages(spark, *snapshots[:n_snapshots])
        )
    history_df = AccountHistory(spark, str(tmp_path)).read()
    assert values(
        history_df, "user_id", "valid_from", "valid_to", "department", "end_reason"
    ) == [
        ("ana", day(0), day(2), "", "left"),
        ("ana", day(3), None, "", None),
        ("eva", day(0), day(3), "", "changed"),
        ("eva", day(3), None, "TI", None),
    ]


@pytest.mark.parametrize("failed_on", [day(0), day(1)])
def test_failed_lookup_is_not_reported_as_revocation(spark, failed_on):
    memberships_df = memberships(
        spark,
        make_role_membership("u1", "A"),
        make_role_membership("u2", "A"),
        make_role_membership("u2", "B", day(1)),
        make_failed_lookup("u1", failed_on),
    )
    assert values(
        reviews.detect_role_changes(memberships_df),
        "member_id",
        "role_name",
        "change_kind",
    ) == [
        ("u2", "A", "revoked"),
        ("u2", "B", "granted"),
    ]


def test_role_matrix_can_exceed_spreadsheet_column_limit(spark, tmp_path):
    memberships_df = memberships(
        spark, *(make_role_membership("u1", f"r{i:05}") for i in range(16_382))
    )
    lines_df = make_df(spark, "request_lines", [line(1, "ana", list_kind="users")])
    responses_df = make_df(spark, "user_responses", [response(1, "ana", {"id": "u1"})])
    report = jobs.run_user_audit(
        lines_df, responses_df, memberships_df, str(tmp_path), RUN_TIME
    )
    header, record = read_csv_records(f"{report.path}/matrix")
    assert header[-1] == "r16381" and record[2:] == ["16382"] + ["✓"] * 16_382
    assert RoleMatrix.of(report.table(), memberships_df).long_form().count() == 16_382


def test_audit_fetches_from_directory_api_and_reuses_cached_responses(spark, tmp_path):
    bodies = {
        **{
            f"/{name}": to_json_body({"id": name.upper()})
            for name in ("ana", "eva", "ivo")
        },
        "/ANA/roles": to_json_body(
            {"value": [{"id": "1", "displayName": "Z"}, None, {"id": "2"}] * 2}
        ),
        "/EVA/roles": "<html>",
    }

    def run_audit(transport, run_time):
        services = Service("/{lookup_key}", transport), Service(
            "/{user_id}/roles", transport
        )
        user_file = str(tmp_path / "users.txt")
        return jobs.fetch_and_audit_users(
            spark, user_file, *services, str(tmp_path), run_time
        )

    (tmp_path / "users.txt").write_text("ana\neva\nivo\nghost\n")
    first_report = run_audit(
        lambda url: (200 if url in bodies else 404, bodies.get(url)), RUN_TIME
    )
    assert values(
        first_report.table(), "requested", "estatus", "role_names", "roles_error"
    ) == [
        ("ana", "Existe", "Z; Z", False),
        ("eva", "Existe", "", True),
        ("ghost", "No existe", "", False),
        ("ivo", "Existe", "", True),
    ]
    rerun_report = run_audit(lambda url: (500, None), RUN_TIME.replace(hour=9))
    assert values(rerun_report.table()) == values(first_report.table())
