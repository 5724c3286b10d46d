from tests.support.rows import DAY, make_df, at_minute, response, values
from trastienda.calls import health


def calls(spark, orders, users=()):
    return health.union_calls(
        make_df(spark, "order_responses", orders),
        make_df(spark, "payment_responses", []),
        make_df(spark, "user_responses", users),
    )


def test_failure_streaks_end_on_definitive_response_and_ignore_duplicates(
    spark, like_a_cluster
):
    statuses = [500, 500, 404, None, 429, 503, 400, 500, 500, 500]
    rows = [
        response(n, "ab"[n % 2], None, http_status=code)
        for n, code in enumerate(statuses)
    ]
    assert values(health.find_failure_streaks(calls(spark, rows * 2, rows[:2]))) == [
        ("order", "casa", 3, at_minute(3), at_minute(5), 3, 2, at_minute(6)),
        ("order", "casa", 7, at_minute(7), at_minute(9), 3, 2, None),
    ]


def test_latency_ignores_nulls_and_duplicates(spark):
    latencies = [10, 20, 30_000, None]
    rows = [
        response(i, "a", None, elapsed_ms=latency)
        for i, latency in enumerate(latencies)
    ]
    assert values(health.compute_daily_latency(calls(spark, rows + rows[:1] * 9))) == [
        ("order", DAY, 3, 1, 30_000, 20, 30_000, 30_000)
    ]
