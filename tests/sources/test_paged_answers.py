"""Tests for fetching paginated responses per key, using stub services."""

import json
from datetime import timedelta

import pytest

from tests.support.rows import make_df, values
from tests.support.services import (
    START,
    FakeClock,
    CallRecorder,
    make_stub_transport,
    max_calls_in_window,
    make_paginated_responses,
    stop,
)
from trastienda.sources.calling import Paging, Quota
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import FetchStopped, Pacing
from trastienda.sources.paged_answers import PagedResponses, latest_response_pages


@pytest.fixture
def witness(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def fetch(spark, tmp_path, witness):
    """Return a function that runs a fetch at a given hour and returns each page's key, number, entries and truncation flag."""

    def run(
        names, responses, hour=0, quota=None, pagination=Paging(), **refresh_options
    ):
        clock = FakeClock(START + timedelta(hours=hour))
        store = ResponseStore(spark, str(tmp_path / "store"), Pacing(quota, clock))
        table = PagedResponses(store, "answers", ["name"])
        service = Service(
            "/{name}",
            witness.watching(make_stub_transport(responses), clock),
            1,
            pagination,
        )
        keys_df = make_df(spark, "name string", zip(names))
        table.fetch_missing(
            keys_df, service, RefreshPolicy(clock.now(), **refresh_options)
        )
        pages_df = latest_response_pages(
            table.first.read(), table.later.read(), ["name"], pagination
        )
        entries_expr = "get_json_object(body, '$.value') AS entries"
        return values(pages_df.selectExpr("name", "page_no", entries_expr, "is_cut"))

    return run


def page(cursor, cursor_field="next"):
    return 200, json.dumps({"value": [], cursor_field: cursor})


def test_fetches_each_page_once_within_quota_across_restart(fetch, witness):
    page_counts = {f"k{index:02}": 1 + index % 3 for index in range(12)}
    responses = {}
    for name, page_count in page_counts.items():
        responses |= make_paginated_responses(
            f"/{name}", [[page_no] for page_no in range(1, page_count + 1)]
        )
    with pytest.raises(FetchStopped):
        fetch(page_counts, responses | {"/k05?cursor=c2": stop}, quota=Quota(5))
    assert fetch([*page_counts, "k05"], responses, quota=Quota(5)) == [
        (name, page_no, f"[{page_no}]", False)
        for name, page_count in page_counts.items()
        for page_no in range(1, page_count + 1)
    ]
    assert witness.urls() == sorted([*responses, "/k05?cursor=c2"])
    assert max_calls_in_window(witness.times(), Quota().period) <= 5


def test_retry_resumes_from_failed_page_for_requested_keys_only(fetch, witness):
    responses = make_paginated_responses(
        "/a", [[1], [2], [3]]
    ) | make_paginated_responses("/b", [[1], [2]])
    outage_responses = {f"/{name}?cursor=c2": (503, '{"next": "x"}') for name in "ab"}
    fetch("ab", responses | outage_responses)
    witness.forget()
    assert [
        entries for _, _, entries, _ in fetch("a", responses, 1, retry_faults=True)
    ] == [
        *("[1]", "[2]", "[3]"),
        *("[1]", None),
    ]
    assert witness.urls() == ["/a?cursor=c2", "/a?cursor=c3"]


def test_refresh_replaces_all_pages_of_expired_response(fetch):
    fetch("a", make_paginated_responses("/a", [[1], [2], [3]]))
    refreshed_pages = fetch(
        "a", make_paginated_responses("/a", [[4], [5]]), 25, max_age=timedelta(hours=24)
    )
    assert refreshed_pages == [("a", 1, "[4]", False), ("a", 2, "[5]", False)]


def test_cursor_cycle_truncates_only_affected_response(fetch, witness):
    next_links = {"/a": "/a2", "/a2": "/a", "/b": "/b", "/c": ""}
    responses = {url: page(link, "@page.link") for url, link in next_links.items()}
    pages = fetch("abc", responses, pagination=Paging("@page.link", "{cursor}"))
    assert [
        (name, page_no) for name, page_no, _, is_truncated in pages if is_truncated
    ] == [("a", 2), ("b", 1)]
    assert witness.urls() == sorted(next_links)


def test_cursor_url_encoding_matches_list_pagination(fetch, witness):
    cursors = {"a": "x/ñ +*~%7E=", "b": 17}
    fetch(cursors, {f"/{name}": page(cursor) for name, cursor in cursors.items()})
    next_page_urls = [
        Paging().url_of(f"/{name}", str(cursor)) for name, cursor in cursors.items()
    ]
    assert witness.urls() == sorted(["/a", "/b", *next_page_urls])
