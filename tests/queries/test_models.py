"""Test the ML models for correct output rows and values, and for accuracy on held-out data."""

from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from tests.support.rows import assert_same_rows
from tests.support.sales import sum_amounts, group_by_key, plain_sales
from tests.support.sessions import duck_session
from trastienda.plans import models
from trastienda.plans.sql import equivalent_sql
from trastienda.sinks.reports import Report

CUTOFF = datetime(2025, 5, 5)


@pytest.fixture(scope="module")
def dated_purchases(large_sample):
    sales = plain_sales(large_sample, only_documents=True)
    return [sale for sale in sales if sale.is_live("VENTA") and sale["sale_date"]]


def load_single_report(spark, report_dir):
    (path,) = report_dir.iterdir()
    return Report(spark, str(path))


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, large_sample, tmp_path
):
    predictions = models.predict_order_cancellation(
        spark, large_sample, str(tmp_path)
    ).toPandas()
    probabilities = predictions.cancel_probability
    labels = predictions.was_canceled
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert (
        len(predictions) >= 2000
        and not predictions.duplicated(["tenant", "order_id"]).any()
    )
    assert probabilities.between(0, 1).all()
    assert auc >= 0.64
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.04)
    assert load_single_report(spark, tmp_path).summary()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_delivery_model_beats_median_baseline(
    spark, large_sample, dated_purchases, tmp_path
):
    train_hours, test_hours = [], {}
    for sale in dated_purchases:
        sold_at = sale["sale_date"]
        delivered_at = sale["delivery_date"] or datetime.min
        if sale["delivery_mode"] in ("DOMICILIO", "RETIRO") and delivered_at >= sold_at:
            hours = (delivered_at - sold_at) / timedelta(hours=1)
            if delivered_at < CUTOFF:
                train_hours.append(hours)
            elif sold_at >= CUTOFF:
                test_hours[sale["view_name"], sale["internal_code"]] = hours
    predictions = models.predict_delivery_hours(
        spark, large_sample, str(tmp_path)
    ).collect()
    assert {row[:2]: row.actual_hours for row in predictions} == pytest.approx(
        test_hours
    )
    median_hours = median(train_hours)
    mae = fmean(abs(row.actual_hours - row.predicted_hours) for row in predictions)
    assert mae <= 0.7 * fmean(
        abs(hours - median_hours) for hours in test_hours.values()
    )
    assert load_single_report(spark, tmp_path).summary()[
        "model_error_hours"
    ] == pytest.approx(mae)


def test_demand_forecast_beats_mean_baseline(spark, large_sample, dated_purchases):
    counts = Counter(
        (line["view_name"], line["department_code"], sale["sale_date"].date())
        for sale in dated_purchases
        for line in sale.lines
        if line["department_code"] is not None
    )
    train_end = date(2025, 5, 11)
    history_days = (train_end - min(day for *_, day in counts)).days + 1
    totals = Counter(key[:2] for key in counts.elements() if key[2] <= train_end)
    expected_keys = [
        (*key, train_end + timedelta(days=horizon))
        for key in totals
        for horizon in range(1, 8)
    ]

    forecast = models.forecast_department_demand(spark, large_sample).collect()
    assert sorted(row[:4] for row in forecast) == sorted(
        (*key, counts[key]) for key in expected_keys
    )
    error = sum(abs(row.actual_lines - row.forecast_lines) for row in forecast)
    assert error <= 0.8 * sum(
        abs(counts[key] - totals[key[:2]] / history_days) for key in expected_keys
    )


def test_segments_have_low_within_cluster_variance(
    spark, large_sample, dated_purchases
):
    customers = group_by_key(
        (s for s in dated_purchases if s["customer"]), lambda s: s["customer"]
    )
    last_dates = {
        customer: max(s["sale_date"] for s in sales).date()
        for customer, sales in customers.items()
    }
    as_of_date = max(last_dates.values())
    segments_df = models.segment_customers(spark, large_sample)
    assert_same_rows(
        segments_df.drop("segment_no"),
        (
            (
                customer,
                (as_of_date - last_dates[customer]).days,
                len(sales),
                sum(sum_amounts(s.lines) for s in sales),
            )
            for customer, sales in customers.items()
        ),
    )

    segments_pdf = segments_df.toPandas()
    log_spend = np.log1p(segments_pdf.spend.astype(float).clip(lower=0))
    features = np.column_stack(
        [segments_pdf.recency_days, np.log(segments_pdf.purchase_count), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment_no) == set(range(5))
    centroids = np.array(
        [
            features[segments_pdf.segment_no == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment_no).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment_no]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_recommendations_beat_popularity_baseline(
    spark, large_sample, dated_purchases, tmp_path
):
    train_skus, test_skus = {}, {}
    for sale in (
        sale for sale in dated_purchases if sale["customer"] and sale.products
    ):
        split = train_skus if sale["sale_date"] < CUTOFF else test_skus
        split.setdefault((sale["view_name"], sale["customer"]), set()).update(
            sale.products
        )
    buyer_counts = Counter(
        (view, sku) for (view, _), purchased in train_skus.items() for sku in purchased
    )
    by_popularity = group_by_key(
        sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key)),
        lambda key: key[0],
    )

    rows = models.recommend_products(spark, large_sample, str(tmp_path)).collect()
    recommendations = group_by_key(sorted(rows), lambda row: row[:2])
    assert recommendations.keys() == train_skus.keys()
    hits = popular_hits = 0
    for customer, purchased in train_skus.items():
        candidates = [
            sku for _, sku in by_popularity[customer[0]] if sku not in purchased
        ]
        recommended = {row.sku_code for row in recommendations[customer]}
        assert [row.rank_no for row in recommendations[customer]] == list(range(1, 11))
        assert len(recommended.intersection(candidates)) == 10
        hits += not recommended.isdisjoint(test_skus.get(customer, ()))
        popular_hits += not set(candidates[:10]).isdisjoint(test_skus.get(customer, ()))
    assert hits > popular_hits
    summary = load_single_report(spark, tmp_path).summary()
    assert (summary["hits"], summary["popular_hits"]) == (hits, popular_hits)


def test_role_bundles_beat_most_frequent_sets_baseline(spark, large_sample):
    with duck_session(large_sample) as duck:
        members = duck.execute(equivalent_sql("role_members")).fetchall()
    by_date = group_by_key(members, lambda row: row[0])
    by_user = group_by_key(by_date[max(by_date)], lambda row: row[2])
    role_sets = {
        user: frozenset(row[1] for row in rows) for user, rows in by_user.items()
    }
    frequency = Counter(role_sets.values())
    ranked_sets = sorted(
        frequency, key=lambda roles: (-frequency[roles], "; ".join(sorted(roles)))
    )

    rows = models.mine_role_bundles(spark, large_sample).collect()
    bundles = {
        row.bundle_roles: frozenset(row.bundle_roles.split("; ")) for row in rows
    }
    assert sorted(row.user_id for row in rows) == sorted(role_sets)
    assert len(bundles) <= 10 and "" not in bundles
    for row in rows:
        roles, bundle = role_sets[row.user_id], bundles[row.bundle_roles]
        assert row.role_count == len(roles)
        assert (row.extra_roles, row.missing_roles) == (
            len(roles - bundle),
            len(bundle - roles),
        )
        assert len(roles ^ bundle) == min(
            len(roles ^ other) for other in bundles.values()
        )
    baseline_error = sum(
        min(len(roles ^ other) for other in ranked_sets[:10])
        for roles in role_sets.values()
    )
    assert sum(row.extra_roles + row.missing_roles for row in rows) < baseline_error
