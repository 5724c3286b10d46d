import json
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import read_csv_records, make_df, line, tenants, values
from tests.support.services import (
    CRASH_RESPONSE,
    START,
    FakeClock,
    CallRecorder,
    make_stub_transport,
)
from tests.support.sessions import work_done
from trastienda.orders.fetching import ORDER_URL, fetch_order_records
from trastienda.orders.jobs import fetch_and_reconcile, fetch_and_reconcile_lists
from trastienda.orders.lists import accepted_requests
from trastienda.orders.reconciliation import reconcile
from trastienda.sources.fetch import RefreshPolicy, ResponseStore, Service
from trastienda.sources.pacing import Pacing
from trastienda.workspace import write_and_reload


@pytest.fixture
def witness(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def run(spark, tmp_path, witness):
    """Return a function that reconciles order IDs at a given hour against stub services.

    The services respond with ``{}`` for any URL that has no stubbed response.
    """

    def reconcile_at(hour, order_ids, stub_responses, tenant="Casa", **options):
        (tmp_path / "ids.txt").write_text("\n".join(order_ids))
        witness.forget()
        transport = witness.watching(
            make_stub_transport(stub_responses, otherwise=(200, "{}"))
        )
        services = Service("o/{order_id}", transport), Service(
            "p/{order_id}", transport
        )
        now = START + timedelta(hours=hour)
        job_args = (
            tenant,
            str(tmp_path / "ids.txt"),
            tenants(spark),
            *services,
            str(tmp_path),
            now,
        )
        return fetch_and_reconcile(
            *job_args, pacing=Pacing(clock=FakeClock(now)), **options
        )

    return reconcile_at


def get_successful_order_ids(report):
    _, *records = read_csv_records(f"{report.path}/csv/tenant=casa")
    return [record[1] for record in records if record[-2] == "true"]


def test_payments_are_fetched_only_for_orders_that_need_one(spark, tmp_path):
    def get_order_response(url):
        payment = {
            "paymentSystemName": url.removeprefix("https://casa.example/orders/")
        }
        order = {"paymentData": {"transactions": [{"payments": [payment]}]}}
        return 404 if url.endswith("unknown") else 200, json.dumps(order)

    order_ids = ["Visa", "SafetyPay", "unknown", "Visa"]
    lines_df = make_df(
        spark,
        "request_lines",
        [line(seq, order_id) for seq, order_id in enumerate(order_ids)],
    )
    order_service = Service(ORDER_URL, get_order_response)
    payment_service = Service(
        "{lookup_path}", lambda url: (200, json.dumps({"message": url}))
    )
    response_store = ResponseStore(spark, str(tmp_path))
    records = fetch_order_records(
        lines_df, tenants(spark), response_store, order_service, payment_service
    )
    assert values(records.payments, "url") == ["/c1/Visa/detail"]
    report_df = reconcile(accepted_requests(lines_df, records.tenants), records)
    assert values(report_df.where("success"), "seq") == [0, 1, 3]


def test_rerun_from_id_file_retries_only_transient_failures(run, witness):
    order_ids = ["fine", "busy", "gone", "unpaid", "fine"]
    failures = {"o/busy": (503, "{}"), "o/gone": (404, "{}"), "p/unpaid": (429, "{}")}
    assert get_successful_order_ids(run(1, order_ids, failures, retry_faults=True)) == [
        "fine",
        "fine",
    ]
    assert get_successful_order_ids(run(2, order_ids, {}, retry_faults=True)) == [
        "fine",
        "busy",
        "unpaid",
        "fine",
    ]
    assert witness.urls() == ["o/busy", "p/busy", "p/unpaid"]
    with pytest.raises(ValueError, match="unknown tenant"):
        run(3, order_ids, {}, tenant="nadie")
    assert not witness.urls()


def test_rerun_refreshes_status_only_when_cached_response_exceeds_max_age(run, witness):
    def make_stub_responses(status):
        return dict.fromkeys(
            ["o/old", "p/old", "o/young"], (200, json.dumps({"status": status}))
        )

    def get_statuses(report):
        return values(report.table(), "order_id", "order_status", "payment_status")

    run(0, ["old"], make_stub_responses("open"))
    cached_report = run(30, ["old", "young"], make_stub_responses("paid"))
    refreshed_report = run(
        31, ["old", "young"], make_stub_responses("shut"), max_age=timedelta(hours=24)
    )
    assert witness.urls() == ["o/old", "p/old"]
    assert get_statuses(cached_report) == [
        ("old", "open", "open"),
        ("young", "paid", None),
    ]
    assert get_statuses(refreshed_report) == [
        ("old", "shut", "shut"),
        ("young", "paid", None),
    ]
    assert values(refreshed_report.table("answer_states")) == [
        ("casa", "old", "expired", "expired"),
        ("casa", "young", "fresh", "fresh"),
    ]


def test_rerun_after_late_crash_refetches_only_failed_batch(run, witness, tmp_path):
    order_ids = [f"{number:02}" for number in range(50)]
    with pytest.raises(PySparkException):
        run(
            0,
            order_ids,
            {"o/07": (503, None), "p/45": CRASH_RESPONSE},
            retry_faults=True,
        )
    assert not list(tmp_path.glob("orders_*"))
    assert len(get_successful_order_ids(run(0, order_ids, {}, retry_faults=True))) == 49
    payment_urls = [f"p/{order_id}" for order_id in order_ids if order_id != "07"]
    # Compare as sets: a task from the crashed batch may still have been sending requests.
    assert set(witness.urls()) == set(payment_urls[40:])


def reconcile_lines(lines_df, output_dir):
    transport = make_stub_transport({"o/gone": (404, "{}")}, otherwise=(200, "{}"))
    services = Service("o/{order_id}", transport), Service("p/{order_id}", transport)
    response_store = ResponseStore(lines_df.sparkSession, f"{output_dir}/responses")
    job_args = (
        tenants(lines_df.sparkSession),
        *services,
        response_store,
        str(output_dir),
        RefreshPolicy(START),
    )
    return fetch_and_reconcile_lists(lines_df, *job_args)


def get_summary_counts(report):
    return [
        *map(report.summary().get, ["total_orders", "successful", "failed", "rejected"])
    ]


def test_run_scans_input_once_each_for_accepted_and_rejected_lines(spark, tmp_path):
    edge_cases = [
        line(1, "a"),
        line(2, "a"),
        line(3, "gone"),
        line(4, None),
        line(5, "b", tenant=None),
    ]
    blank_lines = [line(seq, " ") for seq in range(6, 5000)]
    lines_df = write_and_reload(
        make_df(spark, "request_lines", edge_cases + blank_lines).coalesce(1),
        str(tmp_path / "lines"),
    )
    with work_done(spark) as metrics:
        report = reconcile_lines(lines_df, tmp_path)
    assert values(report.table(), "seq", "success") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert get_summary_counts(report) == [3, 2, 1, 1]
    assert metrics["rows_read"] < 2.5 * len(blank_lines)


def test_run_without_requests_reports_zero_counts(spark, tmp_path):
    assert get_summary_counts(
        reconcile_lines(make_df(spark, "request_lines", []), tmp_path)
    ) == [0, 0, 0, 0]
