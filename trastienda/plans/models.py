"""Queries that train and apply machine learning models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trastienda.models import (
    cancellation,
    delivery,
    demand,
    recommendations,
    role_bundles,
    segments,
)
from trastienda.plans.wiring import DEFAULT_CUTOFF, Inputs
from trastienda.workspace import scratch_scope

DEFAULT_LAST_KNOWN_DAY = date(2025, 5, 11)


def predict_order_cancellation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on orders before the cutoff and predict the cancellation probability of later ones."""
    inputs = Inputs(spark, folder)
    run_args = inputs.report_run(output)
    return cancellation.run_cancellation_model(
        inputs["order_responses"], cutoff, *run_args
    ).table()


def predict_delivery_hours(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on deliveries before the cutoff and predict the duration of later ones."""
    inputs = Inputs(spark, folder)
    run_args = inputs.report_run(output)
    return delivery.run_delivery_model(inputs.sales_rows(), cutoff, *run_args).table()


def forecast_department_demand(
    spark: SparkSession, folder: str, last_known_day: date = DEFAULT_LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast each department's daily count of line items sold for the following week."""
    return demand.forecast_demand(Inputs(spark, folder).sales_rows(), last_known_day)


def segment_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    inputs = Inputs(spark, folder)
    run_args = inputs.report_run(output)
    with scratch_scope(spark):
        rfm_metrics = segments.compute_rfm_metrics(
            inputs.sales_rows(), inputs.decryptor()
        )
        return segments.run_segmentation(rfm_metrics, *run_args).table()


def recommend_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend ten products per customer that they had not purchased as of the cutoff."""
    inputs = Inputs(spark, folder)
    purchases = recommendations.get_purchased_products(
        inputs.sales_rows(), inputs.decryptor(), cutoff
    )
    return recommendations.run_recommendations(
        purchases, *inputs.report_run(output)
    ).table()


def mine_role_bundles(
    spark: SparkSession, folder: str, output: str | None = None, count: int = 10
) -> DataFrame:
    """Mine common role bundles and report each user's distance from the nearest one."""
    inputs = Inputs(spark, folder)
    run_args = inputs.report_run(output)
    return role_bundles.run_bundle_mining(inputs.exports(), *run_args, count).table()
