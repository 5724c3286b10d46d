"""Order history derived from repeated polls of the order service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.calls.responses import TIME_ORDER, filter_valid_responses
from trastienda.functions.times import (
    BUSINESS_ZONE,
    parse_timestamp_in_zone,
    epoch_millis,
    week_start,
)
from trastienda.operators.ordering import OrderedSlices, collapse_to_periods
from trastienda.orders.documents import (
    CANCELED,
    ORDER_BODY_SCHEMA,
    ORDER_KEY,
    cancellation_request_time,
    cancellation_time,
    latest_order_documents,
)
from trastienda.workspace import materialize

_DAY_MS = 24 * 60 * 60 * 1000


def status_history(responses: DataFrame) -> DataFrame:
    """Return the periods each order spent in each status. A recurring status starts a new period."""
    history = collapse_to_periods(
        _status_polls(responses).distinct(), ORDER_KEY, TIME_ORDER, "order_status"
    )
    return history.withColumnRenamed("row_count", "response_count")


def status_at_request(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's order status as of when its list was received, and the latest status.

    This as-of join unions requests and polls into one timeline per order, which avoids joining
    each request to every poll.
    """
    poll = F.struct(*TIME_ORDER, "order_status")
    polls = materialize(_status_polls(responses))
    latest_polls = polls.groupBy(*ORDER_KEY).agg(F.max(poll).alias("last_poll"))
    timeline = (
        requests.select(*ORDER_KEY, "seq", F.col("received_at").alias("fetched_at"))
        .unionByName(polls, allowMissingColumns=True)
        .unionByName(latest_polls, allowMissingColumns=True)
    )
    # Nulls sort first, so the last_poll row starts each order's timeline and polls precede
    # requests with the same timestamp.
    fill_columns = {
        "then": F.when(F.isnotnull("response_id"), poll),
        "now": F.col("last_poll"),
    }
    status_then = F.col("then.order_status")
    status_now = F.col("now.order_status")
    return (
        OrderedSlices.by(timeline, ORDER_KEY, ["fetched_at", "seq", "response_id"])
        .with_preceding(latest=fill_columns)
        .rows.where(F.isnotnull("seq"))
        .select(
            "seq",
            *ORDER_KEY,
            F.col("then.response_id").alias("then_response_id"),
            F.col("then.fetched_at").alias("then_fetched_at"),
            status_then.alias("status_then"),
            status_now.alias("status_now"),
            (~status_then.eqNullSafe(status_now)).alias("changed"),
        )
    )


def cancellation_lead_times(
    responses: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute exact quantiles of the request-to-cancellation lead time per tenant and week."""
    order = F.col("document")
    canceled_orders = latest_order_documents(
        responses,
        status=order["status"],
        asked=cancellation_request_time(order),
        granted=cancellation_time(order),
    ).where(F.col("status") == CANCELED)
    requested_at = F.col("asked")
    canceled_at = F.col("granted")
    lead_time_ms = epoch_millis(
        parse_timestamp_in_zone(canceled_at, "UTC")
    ) - epoch_millis(parse_timestamp_in_zone(requested_at, "UTC"))
    lead_times = canceled_orders.select(
        "tenant",
        week_start(parse_timestamp_in_zone(canceled_at, zone)).alias("week_start"),
        lead_time_ms.alias("wait"),
    ).where(F.col("wait") >= 0)

    group_keys = ["tenant", "week_start"]
    histogram = lead_times.groupBy(*group_keys, "wait").agg(
        F.count("*").alias("orders")
    )
    cumulative_counts = (
        OrderedSlices.by(histogram, group_keys, ["wait"])
        .with_preceding(sums={"shorter": F.col("orders")})
        .with_group_size("order_count", weight=F.col("orders"))
        .rows
    )

    def quantile(percent: int) -> Column:
        is_within_quantile = F.col("shorter") * 100 < F.col("order_count") * percent
        return F.max(F.when(is_within_quantile, F.col("wait")))

    return cumulative_counts.groupBy(*group_keys, "order_count").agg(
        quantile(50).alias("median_ms"),
        quantile(90).alias("p90_ms"),
        F.max("wait").alias("max_ms"),
        F.sum(F.when(F.col("wait") > _DAY_MS, F.col("orders")).otherwise(0)).alias(
            "over_one_day"
        ),
    )


def _status_polls(responses: DataFrame) -> DataFrame:
    return filter_valid_responses(responses, ORDER_BODY_SCHEMA).select(
        *ORDER_KEY, *TIME_ORDER, F.col("document.status").alias("order_status")
    )
