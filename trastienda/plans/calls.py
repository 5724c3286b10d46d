"""Queries for monitoring the health of remote services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.calls import fields, health
from trastienda.plans.wiring import Inputs
from trastienda.sources.tables import ensure_parallelism


def lookup_failure_streaks(
    spark: SparkSession, folder: str, min_faults: int = 3
) -> DataFrame:
    """Detect outages as streaks of consecutive failed calls."""
    return health.find_failure_streaks(_calls(Inputs(spark, folder)), min_faults)


def approx_lookup_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each service's median and tail latency per day."""
    return health.compute_daily_latency(_calls(Inputs(spark, folder)))


def profile_response_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each service's response fields and types over time to detect schema drift."""
    inputs = Inputs(spark, folder)
    services = ("order", "payment", "user")
    return fields.profile_fields(
        {name: ensure_parallelism(inputs[f"{name}_responses"]) for name in services}
    )


def _calls(inputs: Inputs) -> DataFrame:
    return health.union_calls(
        inputs["order_responses"], inputs["payment_responses"], inputs["user_responses"]
    )
