"""Tests that the circuit breaker stops a run when a stub service is down or rejects requests."""

import pytest

from tests.support.rows import make_df, values
from tests.support.services import (
    FakeClock,
    make_stub_transport,
    make_paginated_responses,
)
from trastienda.cli import main
from trastienda.sources.calling import Breaker
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import CommitPolicy, FetchStopped, Pacing
from trastienda.sources.paging import PagedList, PagedService, PageTable

OK = (200, "ok")
DOWN = (503, None)
REFUSED = (401, None)
HEALTHY_SERVICE = Service("{name}", make_stub_transport({}, OK))
refusing = make_stub_transport({}, REFUSED)
failing = make_stub_transport({}, DOWN)


def make_response_store(spark, folder, breaker):
    pacing = Pacing(
        clock=FakeClock(),
        commits=CommitPolicy(min_calls=2, max_calls=2),
        breaker=breaker,
    )
    return ResponseStore(spark, str(folder), pacing)


def test_outage_trips_breaker_and_defers_remaining_keys(spark, tmp_path):
    table = make_response_store(spark, tmp_path, Breaker(max_faults=3)).table(
        "answers", ["name"]
    )
    keys_df = make_df(spark, "name string", zip("abcdefgh"))
    with pytest.raises(FetchStopped, match="the last 4 calls"):
        table.fetch_missing(
            keys_df, Service("{name}", make_stub_transport({"a": OK, "b": OK}, DOWN))
        )
    assert values(table.read(), "name") == list("abcdef")
    assert (
        table.fetch_missing(keys_df, HEALTHY_SERVICE, RefreshPolicy(retry_faults=True))
        == 6
    )


def test_non_fault_response_resets_consecutive_fault_count(spark, tmp_path):
    table = make_response_store(spark, tmp_path, Breaker(max_faults=3)).table(
        "answers", ["name"]
    )
    flaky_service = Service("{name}", make_stub_transport({"d": (404, None)}, DOWN))
    assert (
        table.fetch_missing(make_df(spark, "name string", zip("abcdef")), flaky_service)
        == 6
    )


def test_rejected_request_is_not_stored_and_is_retried_on_restart(spark, tmp_path):
    table = make_response_store(spark, tmp_path, Breaker(refusals=(401,))).table(
        "answers", ["name"]
    )
    keys_df = make_df(spark, "name string", zip("abc"))
    with pytest.raises(FetchStopped, match="HTTP 401"):
        table.fetch_missing(
            keys_df, Service("{name}", make_stub_transport({"a": OK}, REFUSED))
        )
    assert table.fetch_missing(keys_df, HEALTHY_SERVICE) == 2
    assert values(table.history(), "name", "http_status") == [
        (name, 200) for name in "abc"
    ]


def test_pagination_resumes_from_rejected_page(spark, tmp_path):
    store = make_response_store(spark, tmp_path, Breaker(refusals=(401,)))
    pages = make_paginated_responses("/n", [[1], [2]])
    paged_lists = {"numbers": PagedList("/n", "value array<int>")}

    def fetch(rejected_url):
        service = PagedService(
            paged_lists, make_stub_transport(pages | {rejected_url: REFUSED})
        )
        return PageTable(store, "pages", service).fetch()

    with pytest.raises(FetchStopped, match="refuses"):
        fetch("/n?cursor=c2")
    assert values(fetch("/n"), "page_no") == [1, 2]


@pytest.mark.parametrize(
    ("transport", "option", "reason"),
    [
        ("refusing", "--stop-on=401", "HTTP 401"),
        ("failing", "--max-faults=1", "all failed"),
    ],
)
def test_cli_publishes_no_report_when_breaker_trips(
    spark, tmp_path, transport, option, reason
):
    (tmp_path / "people.txt").write_text("ana\n")
    path_args = f"--user-file={tmp_path}/people.txt", f"--output={tmp_path}/reports"
    url_args = "--user-url=/{lookup_key}", "--user-roles-url=/{user_id}/roles"
    with pytest.raises(FetchStopped, match=reason):
        main(
            [
                "fetch-users",
                f"--transport={__name__}:{transport}",
                option,
                *path_args,
                *url_args,
            ]
        )
    assert not list(tmp_path.glob("reports/user_audit_*/_COMPLETE"))


def test_rejects_invalid_max_faults():
    with pytest.raises(ValueError):
        Breaker(max_faults=0)
