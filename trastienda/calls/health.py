"""Outage detection and latency metrics for the remote services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import TIME_ORDER
from trastienda.functions.http import is_fault
from trastienda.operators.ordering import with_streak_id

TIMEOUT_MS = 30_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def union_calls(orders: DataFrame, payments: DataFrame, users: DataFrame) -> DataFrame:
    """Union the three response tables or streams, dropping bodies. Duplicates are not removed."""

    def normalize_calls(
        responses: DataFrame, service: str, account: Column, key_col: str
    ) -> DataFrame:
        return responses.select(
            F.lit(service).alias("service"),
            account.alias("account"),
            F.col(key_col).alias("call_key"),
            "response_id",
            "http_status",
            "elapsed_ms",
            "fetched_at",
        )

    return (
        normalize_calls(orders, "order", F.col("tenant"), "order_id")
        .union(normalize_calls(payments, "payment", F.col("company_code"), "order_id"))
        .union(normalize_calls(users, "user", F.lit(""), "lookup_key"))
    )


def find_failure_streaks(calls: DataFrame, min_faults: int = 3) -> DataFrame:
    """Find outages, defined as at least ``min_faults`` consecutive faults per service and account."""
    partition_cols = ["service", "account"]
    fault = F.col("fault")
    distinct_calls = calls.select(
        *partition_cols,
        *TIME_ORDER,
        "call_key",
        is_fault(F.col("http_status")).alias("fault"),
    ).distinct()
    return (
        with_streak_id(distinct_calls, partition_cols, TIME_ORDER, continues=fault)
        .groupBy(*partition_cols, "streak")
        .agg(
            F.min(F.struct(*TIME_ORDER)).alias("first"),
            F.max(F.when(fault, F.col("fetched_at"))).alias("ended_at"),
            F.count_if(fault).alias("fault_count"),
            F.count_distinct(F.when(fault, F.col("call_key"))).alias("keys_affected"),
            F.max(F.when(~fault, F.col("fetched_at"))).alias("recovered_at"),
        )
        .where(F.col("fault_count") >= min_faults)
        .select(
            *partition_cols,
            F.col("first.response_id").alias("first_response_id"),
            F.col("first.fetched_at").alias("started_at"),
            "ended_at",
            "fault_count",
            "keys_affected",
            "recovered_at",
        )
    )


def compute_daily_latency(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute median and tail latency per service and day, with relative rank error ``1 / accuracy``."""
    elapsed = F.col("elapsed_ms")
    quantiles = F.percentile_approx(elapsed, list(LATENCY_QUANTILES.values()), accuracy)
    return (
        calls.where(elapsed.isNotNull())
        .select(
            "service",
            "response_id",
            F.col("fetched_at").cast("date").alias("call_day"),
            elapsed,
        )
        .distinct()
        .groupBy("service", "call_day")
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(elapsed >= TIMEOUT_MS).alias("timeout_count"),
            F.max(elapsed).alias("max_ms"),
            *(
                quantiles[index].cast("double").alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
