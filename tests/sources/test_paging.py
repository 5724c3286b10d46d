import json

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import values
from tests.support.services import (
    CRASH_RESPONSE,
    FakeClock,
    CallRecorder,
    make_stub_transport,
    make_paginated_responses,
    stop,
)
from trastienda.sources.calling import Paging
from trastienda.sources.fetch import ResponseStore
from trastienda.sources.pacing import FetchStopped, Pacing
from trastienda.sources.paging import PagedList, PagedService, PageTable

NUMBERS_SCHEMA = "value array<int>"


@pytest.fixture
def witness(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def fetch(spark, tmp_path, witness):
    """Return a function that fetches the named lists and returns their entries, grouped by page."""

    def run(responses, names="a", **options):
        store = ResponseStore(spark, str(tmp_path / "store"), Pacing(clock=FakeClock()))
        paged_lists = {name: PagedList(f"/{name}", NUMBERS_SCHEMA) for name in names}
        service = PagedService(
            paged_lists, witness.watching(make_stub_transport(responses)), **options
        )
        pages_by_list = {name: [] for name in names}
        for name, page_no, body in values(PageTable(store, "pages", service).fetch()):
            pages_by_list[name].append(json.loads(body)["value"])
            assert page_no == len(pages_by_list[name])
        return pages_by_list

    return run


@pytest.mark.parametrize(
    ("status", "body", "expected"),
    [
        (200, '{"next": "x"}', (True, "x")),
        (200, '{"next": 40}', (True, "40")),
        (204, '{"next": ""}', (True, None)),
        (200, '{"next": {"page": 2}}', (False, None)),
        (200, '{"next": true}', (False, None)),
        (200, '{"next": "x"', (False, None)),
        (200, "[" * 100_000, (False, None)),
        (200, "null", (False, None)),
        (200, None, (False, None)),
        (503, "{}", (False, None)),
        (None, None, (False, None)),
    ],
    ids=lambda value: str(value)[:20],
)
def test_read_validates_page_and_extracts_cursor(status, body, expected):
    assert Paging().read({"http_status": status, "body": body}) == expected


def test_cursor_is_url_encoded_or_used_as_full_url():
    assert Paging().url_of("/a", "x/ñ +") == "/a?cursor=x%2F%C3%B1%20%2B"
    assert Paging("link", "{cursor}").url_of("/a", "/a?skip=2") == "/a?skip=2"


def test_paginates_past_empty_pages_and_keeps_most_pages_after_crash(fetch, witness):
    pages_by_list = {"a": [[n] * (n % 3) for n in range(50)], "b": [[]]}
    responses = make_paginated_responses(
        "/a", pages_by_list["a"]
    ) | make_paginated_responses("/b", pages_by_list["b"])
    with pytest.raises(PySparkException):
        fetch(responses | {"/a?cursor=c45": CRASH_RESPONSE}, "ab")
    assert fetch(responses, "ab") == pages_by_list
    assert witness.repeated() == {f"/a?cursor=c{n}" for n in range(41, 46)}
    assert fetch({}, "ab") == pages_by_list


@pytest.mark.parametrize(
    "bad_answer", [(503, None), (200, '{"value": ["not a number"], "next": "c3"}')]
)
def test_exhausted_retries_fail_run_and_only_failed_page_is_refetched(
    fetch, witness, bad_answer
):
    responses = make_paginated_responses("/a", [[1], [2], [3]])
    with pytest.raises(FetchStopped, match="page 2 of a"):
        fetch(responses | {"/a?cursor=c2": bad_answer})
    assert len(witness.times("/a?cursor=c2")) == 3
    assert fetch(responses) == {"a": [[1], [2], [3]]}
    assert witness.repeated() == {"/a?cursor=c2"}


def test_refetched_page_with_new_cursor_discards_stale_pages(fetch):
    with pytest.raises(FetchStopped):
        fetch(
            make_paginated_responses("/a", [["not a number"], [2], [3], [4]]),
            retry_waits=(),
        )
    assert fetch(make_paginated_responses("/a", [[10], [20]], mark="d")) == {
        "a": [[10], [20]]
    }


def test_cursor_cycle_stops_run(fetch):
    cyclic_responses = make_paginated_responses("/a", [[1], [2], [3]]) | {
        "/a?cursor=c3": (200, '{"next": "c2"}')
    }
    with pytest.raises(FetchStopped, match="circle"):
        fetch(cyclic_responses)


def test_restarts_from_first_page_when_cursor_expires_between_runs(fetch, witness):
    other_responses = make_paginated_responses("/b", [[7]])
    with pytest.raises(FetchStopped):
        fetch(
            other_responses
            | make_paginated_responses("/a", [[1], [2], [3], [4]])
            | {"/a?cursor=c4": stop},
            "ab",
        )
    rerun_responses = (
        other_responses
        | make_paginated_responses("/a", [[10], [20]], mark="d")
        | {"/a?cursor=c4": (410, None)}
    )
    assert fetch(rerun_responses, "ab") == {"a": [[10], [20]], "b": [[7]]}
    assert witness.repeated() == {"/a", "/a?cursor=c4"}


def test_repeatedly_expiring_cursor_fails_run(fetch, witness):
    with pytest.raises(FetchStopped, match="HTTP 410"):
        fetch(
            make_paginated_responses("/a", [[1], [2]]) | {"/a?cursor=c2": (410, None)},
            retry_waits=(),
        )
    assert len(witness.times("/a")) == 2
