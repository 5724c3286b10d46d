"""Order reconciliation tests. All response bodies and URLs, even malformed ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    RUN_TIME,
    RUN_TIMESTAMP,
    assert_same_rows,
    make_df,
    line,
    at_minute,
    read_part_files,
    response,
    tenants,
    values,
)
from trastienda.orders import jobs
from trastienda.orders.lists import accepted_requests
from trastienda.orders.reconciliation import OrderRecords, reconcile
from trastienda.orders.state import StoredReconciliation
from trastienda.orders.summaries import progress, run_summary

CSV_HEADER = (
    "hostname,orderId,creationDate,CancellationDate,cancellationRequestDate,vtexPaymentId,"
    "paymentSystem,paymentSystemName,orderStatus,orderStatusDescription,orderIsCompleted,"
    "paymentDate,paymentStatus,paymentMethod,cardIssuer,cardBrand,purchaseType,trxType,trxStatus,"
    "trxResponse,message,success,errorMessage"
)
APPROVED_PAYMENT = {"status": "APPROVED"}


def order(method="Visa", **fields):
    transactions = [{"payments": [{"paymentSystemName": method}]}]
    return {
        "status": "invoiced",
        "paymentData": {"transactions": transactions},
        **fields,
    }


def make_order_records(spark, order_rows, payment_rows=()):
    response_dfs = make_df(spark, "order_responses", order_rows), make_df(
        spark, "payment_responses", payment_rows
    )
    return OrderRecords(tenants(spark), *response_dfs)


def requests(spark, order_ids):
    lines_df = make_df(
        spark,
        "request_lines",
        [line(seq, order_id) for seq, order_id in enumerate(order_ids)],
    )
    return accepted_requests(lines_df, tenants(spark))


def test_each_failure_type_produces_a_report_row(spark):
    offline_transaction = {"payments": [{"paymentSystemName": "SafetyPay"}]}
    multi_transaction_data = {"transactions": [{"payments": []}, offline_transaction]}
    records = make_order_records(
        spark,
        [
            response(1, "paid", order()),
            response(2, "offline", order("LOTÉRICA")),
            response(3, "no accent", order("Loterica")),
            response(4, "relapsed", order()),
            response(
                5,
                "relapsed",
                None,
                http_status=None,
                error_text="https://secret.example",
            ),
            response(6, "cut", '{"status": "inv'),
            response(7, "null entry", order(cancellationRequests=[None])),
            response(8, "null body", "null"),
            response(9, "no details", order()),
            response(10, "other tenant", order(), tenant="ropa"),
            response(
                11, "second transaction", order(paymentData=multi_transaction_data)
            ),
        ],
        [
            *(
                response(n, key, APPROVED_PAYMENT)
                for n, key in enumerate(["paid", "offline", "relapsed"])
            ),
            response(4, "no details", "null"),
            response(5, "second transaction", APPROVED_PAYMENT, http_status=500),
        ],
    )
    expected = [
        ("paid", "invoiced", "APPROVED", None),
        ("paid", "invoiced", "APPROVED", None),
        ("offline", "invoiced", None, None),
        ("no details", "invoiced", None, None),
        ("no accent", "invoiced", None, "Error Payment API: no response recorded"),
        ("second transaction", "invoiced", None, "Error Payment API: HTTP 500"),
        ("relapsed", None, None, "Error VTEX API: no answer"),
        ("cut", None, None, "Error VTEX API: unreadable body"),
        ("other tenant", None, None, "Error VTEX API: no response recorded"),
        (
            "null entry",
            None,
            None,
            "Error inesperado: null where an entry was expected",
        ),
        ("null body", None, None, "Error inesperado: null where an entry was expected"),
    ]
    report_df = reconcile(requests(spark, [row[0] for row in expected]), records)
    result_df = report_df.select(
        "order_id", "order_status", "payment_status", "error_message"
    )
    assert_same_rows(result_df, expected)


def test_dates_use_tenant_time_zone(spark):
    records = make_order_records(
        spark, [response(1, "a", order(creationDate="2025-01-01T12:00Z"))]
    )
    tenants_df = records.tenants.withColumn("time_zone", F.lit("Asia/Tokyo"))
    report_df = reconcile(
        requests(spark, "a"), OrderRecords(tenants_df, records.orders, records.payments)
    )
    assert values(report_df, "creation_date") == ["2025-01-01 21:00:00.000"]


def test_id_file_produces_exact_csv_report(spark, tmp_path):
    (tmp_path / "ids.txt").write_text(" a \n\n#b\n")
    records = make_order_records(
        spark,
        [response(1, "a", order('Vale, "Regalo"', isCompleted=True, hostname=" h\\ "))],
        [response(1, "a", {**APPROVED_PAYMENT, "message": "two\nlines"})],
    )
    job_args = str(tmp_path / "ids.txt"), records, str(tmp_path), RUN_TIME
    summary = jobs.run_reconciliation_of_file("CASA", *job_args).summary()
    assert read_part_files(
        tmp_path / f"orders_casa_{RUN_TIMESTAMP}" / "csv" / "tenant=casa"
    ) == [
        f"{CSV_HEADER}\n"
        ' h\\ ,a,,,,,,"Vale, ""Regalo""",invoiced,,true,,APPROVED,,,,,,,,"two\nlines",true,\n'
        ",#b,,,,,,,,,null,,,,,,,,,,,false,Error VTEX API: no response recorded\n"
    ]
    assert summary.pop("elapsed_ms") > 0
    assert summary == {"total_orders": 2, "successful": 1, "failed": 1, "rejected": 0}
    with pytest.raises(ValueError, match="unknown tenant"):
        jobs.run_reconciliation_of_file("nadie", *job_args)


def test_requests_from_unknown_tenants_are_reported_as_rejected(spark, tmp_path):
    rows = [
        line(1, "a", tenant="casa "),
        line(2, "b", tenant=None),
        line(3, " ", tenant="x"),
    ]
    lines_df = make_df(spark, "request_lines", rows)
    empty_records = make_order_records(spark, [])
    report = jobs.run_reconciliation(
        lines_df, empty_records, str(tmp_path), RUN_TIME, verify=True
    )
    assert values(report.table("rejected"), "order_id") == ["a", "b"]
    assert values(run_summary(lines_df, report.table())) == [
        (1, 0, 0, 0, 0, 0, 0, 0, 0)
    ]


def test_progress_matches_sequential_scan_of_each_list(spark, like_a_cluster):
    lengths = [*range(1, 40), 99, 100, 101, 333]
    rows = [
        (length, seq * 7, seq % 3 == 0) for length in lengths for seq in range(length)
    ]
    expected = []
    for length in lengths:
        reported_pct = 0
        for i in range(length):
            if 100 * (i + 1) // length >= reported_pct + 10:
                reported_pct = 100 * (i + 1) // length
                success_count = (i + 2) // 3
                expected.append(
                    (
                        length,
                        i + 1,
                        length,
                        reported_pct,
                        success_count,
                        i - success_count,
                    )
                )
    assert [row[3] for row in expected if row[0] == 15] == [13, 26, 40, 53, 66, 80, 93]
    report_df = make_df(spark, "list_id int, seq int, success boolean", rows)
    assert_same_rows(progress(report_df), expected)


def test_retry_reprocesses_only_failed_rows(spark, tmp_path):
    records = make_order_records(
        spark,
        [
            response(1, "early", order("SafetyPay")),
            response(5, "early", order("SafetyPay", status="canceled")),
            response(6, "late", order("SafetyPay")),
        ],
    )
    store = StoredReconciliation(spark, str(tmp_path))
    store.store_first_run(
        requests(spark, ["early", "late", "never"]), records.before(at_minute(5))
    )
    for _ in range(2):
        store.retry_failed(records)
        assert values(
            store.read(), "order_id", "attempt", "order_status", "success"
        ) == [
            ("early", 1, "invoiced", True),
            ("late", 2, "invoiced", True),
            ("never", 2, None, False),
        ]
