"""Tests for jobs that process only order lists or responses. Malformed bodies are synthetic."""

from tests.support.rows import (
    RUN_TIME,
    make_df,
    line,
    at_minute,
    response,
    tenants,
    values,
)
from trastienda.orders import history, jobs, payments
from trastienda.orders.lists import accepted_requests
from trastienda.orders.state import OrderStateTable


def test_invalid_lines_are_written_with_reasons(spark, tmp_path):
    valid_id = "1234567890123-01"
    rows = [
        line(1, valid_id),
        line(2, f" {valid_id}"),
        line(3, "1-1", tenant="x"),
        line(4, "", tenant="x"),
    ]
    lines_df = make_df(spark, "request_lines", rows)
    report = jobs.run_list_validation(lines_df, tenants(spark), str(tmp_path), RUN_TIME)
    assert values(report.table()) == [(1, 4, 3, 1, 1, 1, False)]
    assert values(report.table("offending_lines"), "seq", "reason") == [
        (2, "repeated"),
        (3, "malformed"),
        (3, "unknown_tenant"),
    ]


def test_malformed_bodies_are_quarantined_once(spark, tmp_path):
    rows = [response(1, "a", "<html>")] * 2 + [
        response(2, "a", "<html>", http_status=502)
    ]
    report = jobs.run_order_parsing(
        make_df(spark, "order_responses", rows), str(tmp_path), RUN_TIME
    )
    assert values(report.table(), "outcome") == ["lookup_error", "unreadable"]
    assert values(report.table("quarantine")) == [(1, "<html>")]


def test_state_merge_handles_failures_late_data_and_replayed_batches(spark, tmp_path):
    batches = [
        [response(5, "a", {"status": "invoiced", "isCompleted": True})],
        [
            response(9, "a", None, http_status=None),
            response(7, "b", "{", http_status=200),
        ],
        [response(10, "a", {"status": "handling"}, fetched_at=at_minute(1))],
    ]
    state = OrderStateTable(spark, str(tmp_path))
    for batch_id, batch in enumerate([*batches, batches[0]]):
        state.merge(str(batch_id), make_df(spark, "order_responses", batch))
    assert values(state.read().drop("tenant")) == [
        ("a", at_minute(1), 9, None, 5, at_minute(5), "invoiced", True),
        ("b", at_minute(7), 7, 200, None, None, None, None),
    ]


def test_status_at_request_includes_polls_with_same_timestamp(spark, like_a_cluster):
    polls = [
        response(1, "a", {"status": "new"}, fetched_at=at_minute(0)),
        response(2, "a", {}, fetched_at=at_minute(0)),
        response(3, "a", {"status": "sent"}),
    ]
    rows = [
        line(seq, "a", received_at=at_minute(minute))
        for seq, minute in enumerate([-1, 0, 3])
    ]
    requests_df = accepted_requests(
        make_df(spark, "request_lines", rows), tenants(spark)
    )
    statuses_df = history.status_at_request(
        requests_df, make_df(spark, "order_responses", polls)
    )
    assert values(statuses_df, "seq", "then_response_id", "status_then", "changed") == [
        (0, None, None, True),
        (1, 2, None, True),
        (2, 3, "sent", False),
    ]


def test_explode_payments_counts_null_elements_in_positions(spark):
    transactions = [None, {}, {"payments": [None, {"id": 7}, {}]}]
    rows = [response(1, "a", {"paymentData": {"transactions": transactions}})]
    result_df = payments.explode_payments(make_df(spark, "order_responses", rows))
    assert values(
        result_df, "transaction_no", "payment_no", "payment_id", "order_payments"
    ) == [
        (3, 2, "7", 2),
        (3, 3, None, 2),
    ]
