"""Tests for rate limiting as observed by the service. All but the real-clock test simulate waits."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support.rows import make_df, values
from tests.support.services import (
    CRASH_RESPONSE,
    START,
    FakeClock,
    CallRecorder,
    make_stub_transport,
    max_calls_in_window,
    stop,
)
from trastienda.sources import calling
from trastienda.sources.calling import (
    HttpResponse,
    Lane,
    Quota,
    call_each,
    make_task_function,
)
from trastienda.sources.fetch import ResponseStore, Service
from trastienda.sources.pacing import CommitPolicy, FetchStopped, Pacing

QUOTA_PERIOD = Quota().period
SINGLE_COMMIT = CommitPolicy(min_calls=1000)


@pytest.fixture
def witness(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def fetch(spark, tmp_path, witness):
    """Return a function that starts a new run on each call, with a reset clock and only persisted state.

    A wait in one thread advances the fake clock for all threads, so exact timings require a single thread.
    """

    def run(
        names, transport, quota, table="answers", commits=SINGLE_COMMIT, max_in_flight=1
    ):
        clock = FakeClock()
        keys_df = make_df(spark, "name string", zip(map(str, names)))
        store = ResponseStore(
            spark, str(tmp_path / "store"), Pacing(quota, clock, commits)
        )
        response_table = store.table(table, ["name"])
        service = Service("{name}", witness.watching(transport, clock), max_in_flight)
        response_table.fetch_missing(keys_df, service)
        return response_table.read()

    return run


def make_throttling_transport(get_throttle_count):
    call_counts = Counter()

    def transport(url):
        call_counts[url] += 1
        return (429 if call_counts[url] <= get_throttle_count(url) else 200), None

    return transport


@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=40),
    st.integers(1, 7),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_lane_respects_slot_limit_for_any_thread_count(
    throttle_counts, n_slots, n_threads
):
    clock = FakeClock()
    call_times = []
    throttling_transport = make_throttling_transport(
        lambda url: throttle_counts[int(url)]
    )

    def transport(url):
        call_times.append(clock.now())
        return throttling_transport(url)

    lane = Lane(transport, clock, Quota(), [datetime.min] * n_slots)
    indices = range(len(throttle_counts))
    requests = ({"url": str(n), "attempt_no": 1, "response_id": 5 * n} for n in indices)
    calls = list(call_each(lane, requests, n_threads))
    assert len({call["response_id"] for call in calls}) == sum(
        min(n + 1, 5) for n in throttle_counts
    )
    assert max_calls_in_window(call_times, QUOTA_PERIOD) <= n_slots


def test_threads_waiting_for_slot_make_no_calls_after_stop():
    lane = Lane(stop, FakeClock(), Quota(), [datetime.min])
    requests = ({"url": "a", "attempt_no": 1, "response_id": n} for n in range(50))
    assert list(call_each(lane, requests, threads=8)) == [] and len(lane.stops) == 1


def test_retried_task_waits_full_quota_period(monkeypatch):
    retry_context = Mock(partitionId=lambda: 0, attemptNumber=lambda: 1)
    monkeypatch.setattr(calling, "TaskContext", Mock(get=lambda: retry_context))
    process_requests = partial(call_each, threads=1)
    schema = pa.schema({"fetched_at": pa.timestamp("us")})
    task = make_task_function(
        process_requests,
        make_stub_transport({}),
        FakeClock(),
        Quota(),
        [[datetime.min]],
        schema,
    )
    (batch,) = task(
        [pa.record_batch({"url": ["a"], "attempt_no": [1], "response_id": [1]})]
    )
    assert batch.to_pylist() == [{"fetched_at": START + QUOTA_PERIOD}]


def test_quota_is_enforced_and_well_utilized_across_tasks_parts_and_retries(
    fetch, witness
):
    transport = make_throttling_transport(
        lambda url: int(url) % 7 if int(url) % 10 == 0 else 0
    )
    responses_df = fetch(
        range(1000), transport, Quota(200), commits=CommitPolicy(), max_in_flight=32
    )
    call_times = witness.times()
    assert len(call_times) == responses_df.count() > 1200
    assert max_calls_in_window(call_times, QUOTA_PERIOD) <= 200
    assert call_times[-1] - START < 1.5 * len(call_times) / 200 * QUOTA_PERIOD


def test_retries_only_throttled_calls_with_exponential_backoff(fetch, witness):
    throttle_once = make_throttling_transport(lambda url: 1)
    transport = make_stub_transport(
        {"busy": (429, None), "brief": throttle_once, "down": (503, None)}
    )
    responses_df = fetch(["busy", "brief", "down"], transport, Quota())
    assert values(responses_df, "name", "attempt_no", "http_status") == [
        ("brief", 1, 429),
        ("brief", 2, 200),
        *(("busy", attempt_no, 429) for attempt_no in range(1, 6)),
        ("down", 1, 503),
    ]
    delays = [
        (later - earlier).seconds for earlier, later in pairwise(witness.times("busy"))
    ]
    assert delays == [1, 2, 4, 8]
    assert fetch(["busy"], transport, Quota()).count() == 8


@pytest.mark.parametrize(
    ("header", "seconds"),
    [
        ("90", 90),
        (2.5, 2.5),
        ("Sun, 01 Jun 2025 00:02:00 GMT", 120),
        ("Sat, 31 May 2025 00:00:00 GMT", 1),
        ("1e999", QUOTA_PERIOD.total_seconds()),
        *((invalid_header, 1) for invalid_header in (None, "", "soon", "nan", "-5")),
    ],
)
def test_retry_honors_retry_after_header(header, seconds):
    transport = make_stub_transport({"a": HttpResponse(429, None, retry_after=header)})
    lane = Lane(transport, FakeClock(), Quota(attempts=2), [datetime.min] * 2)
    first, second = (call["fetched_at"] for call in lane.call("a"))
    assert (second - first).total_seconds() == seconds


def test_retry_after_delays_other_keys_and_later_runs(fetch, witness):
    transport = make_stub_transport(
        {}, otherwise=HttpResponse(503, None, retry_after="90")
    )
    fetch("ab", transport, Quota(), table="users")
    fetch("c", transport, Quota(), table="roles")
    assert [(call_time - START).seconds for call_time in witness.times()] == [
        0,
        90,
        180,
    ]


def test_throttled_key_resumes_at_next_attempt_after_stop(fetch):
    throttle_twice = make_throttling_transport(lambda url: 2)
    with pytest.raises(FetchStopped):
        fetch(
            ["a"],
            lambda url: (429, None) if throttle_twice(url)[0] == 429 else stop(url),
            Quota(),
        )
    responses_df = fetch(["a"], lambda url: (429, None), Quota())
    elapsed_seconds = [
        (call_time - START).seconds for call_time in values(responses_df, "fetched_at")
    ]
    assert values(responses_df, "attempt_no") == [
        1,
        2,
        3,
        4,
        5,
    ] and elapsed_seconds == [0, 1, 3, 7, 15]


def test_quota_is_shared_across_runs_and_tables(fetch, witness):
    fetch(range(7), make_stub_transport({}), Quota(10), table="users")
    fetch(range(7), make_stub_transport({}), Quota(10), table="roles")
    assert (
        witness.times()[:7] == [START] * 7
        and witness.times()[10:] == [START + QUOTA_PERIOD] * 4
    )


def test_call_that_stops_run_counts_toward_quota_from_its_call_time(fetch, witness):
    with pytest.raises(FetchStopped):
        fetch(range(4), make_stub_transport({"2": stop}), Quota(2))
    fetch(range(4), make_stub_transport({}), Quota(2))
    assert [(call_time - START) / QUOTA_PERIOD for call_time in witness.times()] == [
        0,
        0,
        1,
        1,
        2,
    ]


def test_calls_left_unlogged_by_crash_count_toward_quota(fetch, witness):
    with pytest.raises(PySparkException):
        fetch(range(8), make_stub_transport({"7": CRASH_RESPONSE}), Quota(10))
    assert fetch(range(8), make_stub_transport({}), Quota(10)).count() == 8
    assert (
        len(witness.times()) == 16
        and max_calls_in_window(witness.times(), QUOTA_PERIOD) <= 10
    )


def test_quota_is_enforced_with_real_clock(spark, tmp_path, witness):
    quota = Quota(50, timedelta(milliseconds=300))
    store = ResponseStore(
        spark, str(tmp_path / "store"), Pacing(quota, commits=SINGLE_COMMIT)
    )
    keys_df = spark.range(200).selectExpr("string(id) AS name")
    service = Service("{name}", witness.watching(make_stub_transport({})))
    assert store.table("answers", ["name"]).fetch_missing(keys_df, service) == 200
    assert max_calls_in_window(witness.times(), quota.period) <= 50
