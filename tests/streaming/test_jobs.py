"""Test the streaming jobs with late data, duplicates and micro-batch replay after each restart.

All document numbers and corrupt values here are synthetic.
"""

from pathlib import Path

from pyspark.sql import functions as F

from tests.support.rows import (
    DAY,
    NOON,
    day,
    make_df,
    line,
    at_minute,
    make_observation,
    response,
    tenants,
    values,
)
from tests.support.sales import make_key_ring, make_sales_row
from trastienda.orders.reconciliation import OrderRecords
from trastienda.sources.tables import Tables
from trastienda.streaming.audits import AuditAlertStream
from trastienda.streaming.calls import DirectoryQuotaStream, HourlyErrorRateStream
from trastienda.streaming.inputs import read_landing_stream, replay
from trastienda.streaming.orders import (
    OrderPaymentPairStream,
    PaymentMismatchStream,
    ReconciliationStream,
    build_new_call_pairs,
)
from trastienda.streaming.sales import SalesExtractStream

MIDNIGHT = 12 * 60


class StreamingJobHarness:
    """Feeds rows to a streaming job, restarting the job for each delivery."""

    def __init__(self, spark, base_dir: Path, kind, *job_args):
        self._spark = spark
        self._folder = base_dir
        self.job = kind(spark, str(base_dir / "job"), *job_args)

    def deliver(self, *rows_per_input):
        self._lose_last_commit()
        streams = []
        for table, rows in zip(self.job.inputs, rows_per_input, strict=True):
            path = str(self._folder / table)
            make_df(self._spark, table, rows).coalesce(1).write.parquet(
                path, mode="append"
            )
            streams.append(read_landing_stream(self._spark, path, table))
        return self.job.catch_up(*streams)

    def _lose_last_commit(self):
        """Simulate a crash after the job writes its tables but before Spark commits the batch."""
        commits_dir = self._folder / "job" / "checkpoint" / "commits"
        for last_commit in sorted(commits_dir.glob("[0-9]*"))[-1:]:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_reconciles_requests_once_and_rejects_unknown_tenants(spark, tmp_path):
    rows = [response(1, "a", {"status": "invoiced"})]
    responses = make_df(spark, "order_responses", rows), make_df(
        spark, "payment_responses", rows
    )
    records = OrderRecords(tenants(spark), *responses)
    harness = StreamingJobHarness(spark, tmp_path, ReconciliationStream, records)
    harness.deliver([line(5, "a"), line(6, "a", tenant="nadie")])
    report = harness.deliver([line(1, "a"), line(2, "b"), line(3, " ")])
    assert values(report, "seq", "success") == [(1, True), (2, False), (5, True)]
    assert values(harness.job.rejected(), "seq") == [6]


def test_mismatch_is_cleared_only_by_newer_response(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, PaymentMismatchStream, tenants(spark)
    )
    orders = [
        response(5, "a", {"status": "invoiced"}),
        response(6, "b", {"status": "invoiced"}),
    ]
    mismatches = harness.deliver(orders, [response(5, "a", {}), response(6, "b", {})])
    assert values(mismatches, "order_id") == ["a", "b"]
    approved = [
        response(9, "a", {"status": "APPROVED"}),
        response(1, "b", {"status": "APPROVED"}),
    ]
    assert values(harness.deliver(orders, approved)) == [
        ("c1", "b", "invoiced_unpaid", 6, 6, None)
    ]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_late_lookups_are_paired_across_midnight(spark, tmp_path):
    def make_call(response_id, key, offset_minutes):
        return response(
            response_id, key, None, fetched_at=at_minute(MIDNIGHT + offset_minutes)
        )

    harness = StreamingJobHarness(
        spark, tmp_path, OrderPaymentPairStream, tenants(spark)
    )
    columns = ("order_response_id", "payment_response_id", "gap_ms")
    orders = [make_call(1, "a", -4), make_call(2, "alone", 0)]
    assert values(harness.deliver(orders, [make_call(1, "b", 1)]), *columns) == [
        (1, None, None),
        (2, None, None),
    ]
    payments = [
        make_call(n, "a", offset) for n, offset in enumerate([-4.001, -4, 6, 6.001], 2)
    ]
    pairs = harness.deliver(
        [*orders, make_call(3, "b", -1)], [*payments, make_call(1, "b", 1)]
    )
    assert values(pairs, *columns) == [
        (1, 3, 0),
        (1, 4, 600_000),
        (2, None, None),
        (3, 1, 120_000),
    ]


def test_pairs_of_skewed_time_bucket_are_spread_across_tasks(spark, like_a_cluster):
    calls = spark.range(4000).selectExpr(
        "id % 2 = 0 AS is_order",
        "id AS response_id",
        "'casa' AS tenant",
        "'polled' AS order_id",
        "200 AS http_status",
        "id / 100 AS second",
        "id >= 100 AS is_new",
    )
    pairs = build_new_call_pairs(calls, 600)
    per_task = (
        pairs.groupBy(F.spark_partition_id())
        .agg(F.count("gap_ms"), F.count("*"))
        .collect()
    )
    _, pair_counts, row_counts = zip(*per_task)
    assert (
        sum(pair_counts) == 2000 * 2001 // 2 - 50 * 51 // 2
        and sum(row_counts) - sum(pair_counts) == 1950
    )
    assert max(pair_counts) < 0.4 * sum(pair_counts)


def test_hourly_error_rate_includes_late_calls_and_ignores_duplicates(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyErrorRateStream)
    fault = response(1, "a", None, http_status=None, elapsed_ms=30)
    harness.deliver([fault, response(3000, "a", None)], [], [])
    hourly_rates = harness.deliver(
        [fault, response(2, "a", None, http_status=404)], [fault], []
    )
    assert values(hourly_rates) == [
        ("order", NOON, 2, 1, 1, 0.5, 30),
        ("order", at_minute(3000), 1, 0, 0, 0.0, None),
        ("payment", NOON, 1, 0, 1, 1.0, 30),
    ]


def test_each_directory_call_falls_in_ten_sliding_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DirectoryQuotaStream, 4)
    throttled = response(9, "a", None, http_status=429)
    harness.deliver([throttled])
    windows = values(harness.deliver([throttled, response(0, "b", None)]))
    assert [window[0] for window in windows] == [
        at_minute(offset) for offset in range(-9, 10)
    ]
    assert [window[1:] for window in windows[8:11]] == [
        (1, 0, 0.25),
        (2, 1, 0.5),
        (1, 1, 0.25),
    ]


def test_sales_rows_are_deduplicated_regardless_of_ciphertext(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, SalesExtractStream, make_key_ring(spark)
    )
    harness.deliver([make_sales_row("s", customer_document="123")])
    duplicate = make_sales_row("s", customer_document="00000123")
    late = make_sales_row("t", partition_date=day(-400), customer_document=b"damaged")
    assert values(
        harness.deliver([duplicate, late]), "partition_date", "customer_document"
    ) == [
        (day(-400), None),
        (DAY, "00000123"),
    ]


def test_alert_is_emitted_once_after_sign_in_arrives(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AuditAlertStream)
    early = [make_observation(2, "FSA-003"), make_observation(3, "VULN-003")]
    assert harness.deliver(early).count() == 0
    assert values(
        harness.deliver([make_observation(1, "FSA-001")]), "observation_id"
    ) == [2]
    later = [*early, make_observation(4, "FSA-001"), make_observation(5, "FSA-003")]
    assert values(harness.deliver(later), "observation_id") == [2, 5]


def test_replay_streams_all_rows_in_multiple_batches(spark, sample, tmp_path):
    tables = Tables(spark, sample)
    writer = (
        replay(tables, "request_lines")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == tables["request_lines"].count()
