import json
import time
from datetime import timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import RUN_TIME, make_df, values
from tests.support.services import (
    CRASH_RESPONSE,
    START,
    FakeClock,
    CallRecorder,
    make_stub_transport,
    stop,
)
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import CommitPolicy, FetchStopped, Pacing, PartSizer

RESPONSE_SCHEMA = (
    "response_id bigint, name string, http_status int, fetched_at timestamp_ntz"
)
HOUR = timedelta(hours=1)


def keys(spark, names):
    return make_df(spark, "name string", zip(names))


def make_response_table(spark, folder, **pacing_options):
    return ResponseStore(spark, str(folder / "store"), Pacing(**pacing_options)).table(
        "answers", ["name"]
    )


def test_failed_call_is_stored_and_can_be_retried(spark, tmp_path):
    def transport(url):
        if url == "/b":
            raise TimeoutError("timeout")
        return (200, "ok") if url == "/a" else (404, None)

    table = make_response_table(spark, tmp_path)
    assert table.fetch_missing(keys(spark, "abca"), Service("/{name}", transport)) == 3
    assert values(table.read(), "name", "http_status", "body", "error_text") == [
        ("a", 200, "ok", None),
        ("b", None, None, "timeout"),
        ("c", 404, None, None),
    ]
    recovered_service = Service("/{name}", lambda url: (200, "later"))
    table.fetch_missing(
        keys(spark, "abc"), recovered_service, RefreshPolicy(retry_faults=True)
    )
    assert values(table.read().where("body = 'later'"), "response_id", "name") == [
        (4, "b")
    ]


def test_restart_fetches_only_missing_keys(spark, tmp_path):
    table = make_response_table(
        spark, tmp_path, commits=CommitPolicy(min_calls=2, max_calls=2)
    )
    keys_df = keys(spark, "abcde")
    with pytest.raises(PySparkException):
        table.fetch_missing(
            keys_df,
            Service(
                "{name}", make_stub_transport({"c": CRASH_RESPONSE}, (200, "first"))
            ),
        )

    healthy_service = Service("{name}", lambda url: (200, "second"))
    assert table.fetch_missing(keys_df, healthy_service) == 3
    assert table.fetch_missing(keys_df, healthy_service) == 0
    expected_bodies = ["first"] * 2 + ["second"] * 3
    assert values(table.read(), "response_id", "body") == list(
        enumerate(expected_bodies, 1)
    )


def test_default_commit_policy_keeps_most_responses_after_crash_on_last_call(
    spark, tmp_path
):
    table = make_response_table(spark, tmp_path)
    keys_df = keys(spark, (f"{n:04}" for n in range(5000)))
    with pytest.raises(PySparkException):
        table.fetch_missing(
            keys_df, Service("{name}", make_stub_transport({"4999": CRASH_RESPONSE}))
        )
    assert table.read().count() >= 4000


def test_stop_raised_by_transport_keeps_all_responses(spark, tmp_path):
    table = make_response_table(spark, tmp_path)
    keys_df = keys(spark, (f"{n:02}" for n in range(40)))
    recorder = CallRecorder(tmp_path)
    with pytest.raises(FetchStopped, match="the token has run out"):
        table.fetch_missing(
            keys_df,
            Service("{name}", recorder.watching(make_stub_transport({"13": stop}))),
        )
    assert values(table.read(), "name") == [
        url for url in recorder.urls() if url != "13"
    ]

    table.fetch_missing(
        keys_df, Service("{name}", recorder.watching(make_stub_transport({})))
    )
    assert recorder.repeated() == {"13"} and table.read().count() == 40


def test_part_size_grows_when_fast_and_shrinks_when_slow():
    start_times = iter([0, 1, 2, 50, 650, 100_000, 100_001])
    sizer = PartSizer(CommitPolicy(), timer=lambda: next(start_times))
    assert [sizer.next(10**9) for _ in range(6)] == [1000, 2000, 4000, 5000, 500, 20]
    assert sizer.next(150) == 30


def test_concurrent_calls_do_not_exceed_max_in_flight(spark, tmp_path):
    def transport(url):
        start_time = time.time()
        time.sleep(0.05)
        return 200, json.dumps([start_time, time.time()])

    table = make_response_table(spark, tmp_path)
    table.fetch_missing(
        keys(spark, map(str, range(40))), Service("{name}", transport, 3)
    )
    intervals = [json.loads(body) for body in values(table.read(), "body")]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 3
    )


def test_max_age_fetches_each_expired_failed_or_missing_key_once(spark, tmp_path):
    at_cutoff = START - HOUR
    before_cutoff = START - HOUR - timedelta(microseconds=1)
    stored_rows = [
        ("limit", 200, at_cutoff),
        ("gone", 404, at_cutoff),
        ("old", 200, before_cutoff),
        ("old fault", 503, before_cutoff),
        ("fault", 200, before_cutoff),
        ("fault", None, at_cutoff),
        ("mended", 429, at_cutoff),
        ("mended", 200, at_cutoff),
        ("unwanted", 200, before_cutoff),
    ]
    table = make_response_table(spark, tmp_path, clock=FakeClock())
    table.append(
        make_df(
            spark,
            RESPONSE_SCHEMA,
            [(10 * n, *row) for n, row in enumerate(stored_rows)],
        )
    )
    expected_states = {
        "limit": "fresh",
        "gone": "fresh",
        "mended": "fresh",
        "fault": "fault",
    }
    expected_states |= {"old": "expired", "old fault": "expired", "new": "missing"}
    keys_df = keys(spark, [*expected_states, "new"])
    recorder = CallRecorder(tmp_path)
    failing_service = Service("{name}", recorder.watching(lambda url: (500, None)))
    start_in_lima = (START - 5 * HOUR).replace(tzinfo=timezone(-5 * HOUR))

    for run_time in (START, start_in_lima):
        table.fetch_missing(keys_df, failing_service, RefreshPolicy(run_time, HOUR))
        assert recorder.urls() == ["fault", "new", "old", "old fault"]
    assert (
        dict(
            RefreshPolicy(START, HOUR).states(keys_df, table.read(), "state").collect()
        )
        == expected_states
    )
    assert (
        table.fetch_missing(
            keys_df, failing_service, RefreshPolicy(RUN_TIME + 1000 * HOUR)
        )
        == 0
    )
    assert len(set(values(table.read(), "response_id"))) == len(stored_rows) + 4


def test_table_with_many_parts_is_read_from_latest_responses(spark, tmp_path):
    table = make_response_table(
        spark, tmp_path, clock=FakeClock(), commits=CommitPolicy(max_parts=2)
    )
    for response_id, status in enumerate([200, 503]):
        table.append(
            make_df(spark, RESPONSE_SCHEMA, [(response_id, "a", status, START - HOUR)])
        )
    keys_df = keys(spark, "a")
    policy = RefreshPolicy(START, retry_faults=True)
    call_counts = [
        table.fetch_missing(keys_df, Service("{name}", make_stub_transport({})), policy)
        for _ in range(2)
    ]
    assert call_counts == [1, 0]
    assert values(table.read(), "response_id", "http_status") == [(1, 503), (2, 404)]
    assert values(policy.states(keys_df, table.read(), "state")) == [("a", "fault")]
    assert values(table.history(), "response_id") == [0, 1, 2]


@pytest.mark.parametrize(
    "settings",
    [
        lambda: RefreshPolicy(max_age=HOUR),
        lambda: RefreshPolicy(START, -HOUR),
        lambda: CommitPolicy(min_calls=0),
        lambda: Service("/", stop, max_in_flight=0),
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        settings()
