"""Streaming aggregations of calls to the remote services."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.calls.health import union_calls
from trastienda.functions.http import NOT_FOUND, THROTTLED, is_fault
from trastienda.functions.times import epoch_seconds
from trastienda.sinks.merged_tables import MergedTable
from trastienda.streaming.job import StreamJob
from trastienda.streaming.ledger import DeduplicationStore

# The directory service's rate limit: maximum calls in any ten-minute window.
DIRECTORY_QUOTA = 10_000


class CallCountStream(StreamJob):
    """Merges each batch's new calls into a table of counts. Late calls are counted by event time."""

    _period: str
    """Name of the window start column in the counts table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        dedup_key = ["service", "response_id"]
        self._ledger = DeduplicationStore(
            spark, f"{folder}/calls", "call_day", "second", dedup_key
        )
        self._counts = MergedTable(
            spark, f"{folder}/counts", [self._period], self._add_up
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        call_day = F.col("fetched_at").cast("date").alias("call_day")
        call_columns = [
            "service",
            "response_id",
            "http_status",
            "elapsed_ms",
            "fetched_at",
        ]
        epoch_second = epoch_seconds(F.col("fetched_at")).alias("second")
        calls = self._ledger.admit(
            batch.select(*call_columns, call_day, epoch_second), batch_id
        )
        self._counts.merge(batch_id, self._count(calls.new))

    @abstractmethod
    def _count(self, calls: DataFrame) -> DataFrame:
        """Aggregate calls into counts per window."""

    @abstractmethod
    def _add_up(self, counts: DataFrame) -> DataFrame:
        """Combine the partial counts from multiple batches."""


class HourlyErrorRateStream(CallCountStream):
    """Tracks call counts, fault rate and maximum latency per service and clock hour."""

    inputs = ("order_responses", "payment_responses", "user_responses")
    _period = "hour_start"

    def read(self) -> DataFrame:
        counts = self._counts.read()
        fault_rate = (F.col("fault_count") / F.col("call_count")).alias("fault_rate")
        return counts.select(
            *counts.drop("max_elapsed_ms").columns, fault_rate, "max_elapsed_ms"
        )

    def _prepare(
        self, orders: DataFrame, payments: DataFrame, users: DataFrame
    ) -> DataFrame:
        return union_calls(orders, payments, users)

    def _count(self, calls: DataFrame) -> DataFrame:
        status = F.col("http_status")
        return (
            calls.withColumn("hour_start", F.window("fetched_at", "1 hour")["start"])
            .groupBy("service", "hour_start")
            .agg(
                F.count("*").alias("call_count"),
                F.count_if(status == NOT_FOUND).alias("not_found_count"),
                F.count_if(is_fault(status)).alias("fault_count"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("service", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("call_count", "not_found_count", "fault_count")
            ),
            F.max("max_elapsed_ms").alias("max_elapsed_ms"),
        )


class DirectoryQuotaStream(CallCountStream):
    """Tracks directory calls as a fraction of ``quota`` in ten-minute windows sliding every minute."""

    inputs = ("user_responses",)
    _period = "window_start"

    def __init__(
        self, spark: SparkSession, folder: str, quota: int = DIRECTORY_QUOTA
    ) -> None:
        super().__init__(spark, folder)
        self._quota = quota

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "quota_used", F.col("call_count") / self._quota
        )

    def _prepare(self, users: DataFrame) -> DataFrame:
        return users.withColumn("service", F.lit("user"))

    def _count(self, calls: DataFrame) -> DataFrame:
        window = F.window("fetched_at", "10 minutes", "1 minute")
        return (
            calls.withColumn("window_start", window["start"])
            .groupBy("window_start")
            .agg(
                F.count("*").alias("call_count"),
                F.count_if(F.col("http_status") == THROTTLED).alias("throttled_count"),
            )
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("call_count", "throttled_count"))
        return counts.groupBy("window_start").agg(*totals)
