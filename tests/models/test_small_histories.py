"""Test the models on small synthetic datasets whose expected results are easy to verify by hand."""

from decimal import Decimal

import pytest

from tests.support.rows import (
    DAY,
    NOON,
    RUN_TIME,
    day,
    make_df,
    at_minute,
    response,
    values,
)
from tests.support.sales import make_key_ring, make_sales_row, make_sales_df
from trastienda.models import (
    cancellation,
    delivery,
    demand,
    recommendations,
    role_bundles,
    segments,
)
from trastienda.sales.keys import Decryptor
from trastienda.workspace import materialize

AN_HOUR, A_DAY = 60, 24 * 60


def test_cancellation_score_ignores_label_and_handles_unseen_values(spark, tmp_path):
    def make_order(status, method, created_at="2025-05-06T10:00Z"):
        transactions = (
            [{"payments": [{"paymentSystemName": method}]}] if method else None
        )
        return {
            "status": status,
            "creationDate": created_at,
            "paymentData": {"transactions": transactions},
        }

    training = [
        make_order(*case, "2025-05-01T10:00Z")
        for case in [("canceled", "x"), ("invoiced", "y")]
    ]
    scored = [
        make_order("canceled", "x"),
        *(make_order("invoiced", name) for name in ("x", "y", "z", None)),
    ]
    unscored = [
        make_order("handling", "x"),
        make_order("canceled", "x", "2025-05-06T10:00"),
    ]
    rows = [
        response(n, str(n), body)
        for n, body in enumerate(scored + unscored + training * 9)
    ]
    responses_df = make_df(spark, "order_responses", rows)
    report = cancellation.run_cancellation_model(
        responses_df, NOON, str(tmp_path), RUN_TIME
    )
    canceled, invoiced, low_risk, unseen, missing = (
        row[-1] for row in values(report.table())
    )
    assert (
        canceled == invoiced > max(unseen, missing) >= min(unseen, missing) > low_risk
    )


def test_deliveries_are_scored_even_without_history(spark, tmp_path):
    def make_delivery_row(code, start, hours):
        timestamps = {
            "sale_date": at_minute(start),
            "delivery_date": at_minute(start + hours * AN_HOUR),
        }
        return make_sales_row(code, delivery_mode="RETIRO", **timestamps)

    rows = [
        make_delivery_row("scored", 0, 1.5),
        make_delivery_row("straddling", -1, 5),
        make_delivery_row("backwards", 500, -1),
    ]
    report = delivery.run_delivery_model(
        make_sales_df(spark, rows), NOON, str(tmp_path), RUN_TIME
    )
    assert values(report.table()) == [
        ("a", "scored", 1.5, pytest.approx(delivery.BASELINE_HOURS))
    ]


def test_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    lines_by_day = {-27: 2, -20: 2, -13: 40, -6: 2, -5: 4, -4: 3, 1: 9}
    rows = [
        make_sales_row(
            str(offset),
            sku_code=str(n),
            department_code="d",
            sale_date=at_minute(offset * A_DAY),
        )
        for offset, line_count in lines_by_day.items()
        for n in range(line_count)
    ]
    rows.append(
        make_sales_row("new", department_code="only later", sale_date=at_minute(A_DAY))
    )
    forecast_df = demand.forecast_demand(make_sales_df(spark, rows * 2), DAY, days=4)
    assert values(forecast_df, "forecast_day", "actual_lines", "forecast_lines") == [
        (day(1), 9, 2.0),
        (day(2), 0, 0.0),
        (day(3), 0, 0.75),
        (day(4), 0, 0.0),
    ]


def test_segmentation_groups_similar_customers_with_constant_and_negative_features(
    spark, tmp_path
):
    schema = (
        "customer string, recency_days int, purchase_count bigint, spend decimal(38,4)"
    )
    rows = [(name, 0, 1, Decimal(spend)) for name, spend in zip("abc", (-5, 0, 900))]
    report = segments.run_segmentation(
        make_df(spark, schema, rows), str(tmp_path), RUN_TIME
    )
    segment_by_customer = dict(values(report.table(), "customer", "segment_no"))
    assert (
        segment_by_customer["a"] == segment_by_customer["b"] != segment_by_customer["c"]
    )
    assert report.summary()["deviations"][:2] == [0, 0]


def test_recommendations_favour_purchased_categories_and_ignore_future_data(spark):
    baskets = {
        "1": ["tea"],
        "2": ["tea", "teapot"],
        **dict.fromkeys("345", ["nail", "nut"]),
    }
    rows = [
        make_sales_row(
            customer, customer_document=customer, sku_code=sku, category_code=sku[0]
        )
        for customer, products in baskets.items()
        for sku in products
    ]
    rows.append(
        make_sales_row(
            "later", customer_document="2", sku_code="new", sale_date=at_minute(1)
        )
    )
    decryptor = Decryptor(make_key_ring(spark))
    purchases_df = recommendations.get_purchased_products(
        make_sales_df(spark, rows), decryptor, at_minute(1)
    )
    history_df = materialize(purchases_df.where("is_past"))
    recommender = recommendations.Recommender(history_df, whole_range_weight=1)
    personalized_df = recommender.personal().where("customer = 'DNI:00000001'")
    assert values(personalized_df, "rank_no", "sku_code") == [
        (1, "teapot"),
        (2, "nail"),
        (3, "nut"),
    ]


def test_learned_bundle_can_differ_from_every_user_role_set(spark):
    role_sets = [["a", "b", extra_role] for extra_role in "xyz"]
    users_df = make_df(spark, "user_id int, roles array<string>", enumerate(role_sets))
    bundles = role_bundles.learn_bundles(users_df, count=1)
    assert values(role_bundles.assign_nearest_bundles(users_df, bundles)) == [
        (user_id, 3, "a; b", 1, 0) for user_id in range(3)
    ]
