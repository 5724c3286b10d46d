"""Predict delivery and pick-up lead times."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import seconds_between, timestamp_ntz_literal
from trastienda.models.training import fit_and_reload
from trastienda.sales.books import DEFERRED_DELIVERY_MODES, SALE_KEY, purchases
from trastienda.sinks.reports import Report, publish_report, write_summary
from trastienda.workspace import materialize, write_and_reload

FEATURES = ("delivery_mode", "delivery_type", "origin_store_type")

# Default lead time to predict when there is no training data.
BASELINE_HOURS = 24


def get_delivered_purchases(sales: DataFrame) -> DataFrame:
    """Return purchases with deferred delivery, with their lead time in ``actual_hours``."""
    lead_time_seconds = seconds_between(F.col("sale_date"), F.col("delivery_date"))
    return (
        purchases(sales, *FEATURES, "sale_date", "delivery_date")
        .where(
            F.col("delivery_mode").isin(*DEFERRED_DELIVERY_MODES)
            & (lead_time_seconds >= 0)
        )
        .withColumn("actual_hours", lead_time_seconds.cast("double") / 3600)
    )


def run_delivery_model(
    sales: DataFrame, cutoff: datetime, output: str, run_time: datetime
) -> Report:
    """Train on purchases delivered before ``cutoff`` and score those sold at or after it.

    Each delivery step has a multiplicative effect on lead time, so the regression uses log hours.
    It predicts typical lead times and is robust to a few very late deliveries.

    Publishes ``deliveries_<stamp>`` with the ``model``, the scored ``rows``, and a ``summary``
    comparing the mean absolute error with a baseline that always predicts the training median.
    """
    spark = sales.sparkSession
    actual = F.col("actual_hours")

    def write_report(report_dir: str) -> None:
        delivered = materialize(get_delivered_purchases(sales))
        train_df = delivered.where(
            F.col("delivery_date") < timestamp_ntz_literal(cutoff)
        )
        estimator = LinearRegression(
            regParam=0.001, solver="l-bfgs", maxIter=30, tol=1e-4
        )
        labelled_df = train_df.select(*FEATURES, F.log1p(actual).alias("label"))
        prior = [math.log1p(BASELINE_HOURS)]
        model = fit_and_reload(
            labelled_df, FEATURES, estimator, prior, f"{report_dir}/model"
        )

        predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
            "predicted_hours"
        )
        scored = model.transform(
            delivered.where(F.col("sale_date") >= timestamp_ntz_literal(cutoff))
        )
        scored = write_and_reload(
            scored.select(*SALE_KEY, actual, predicted), f"{report_dir}/rows"
        )
        median = train_df.agg(F.percentile_approx(actual, 0.5)).first()[0]
        metrics = scored.agg(
            F.count("*").alias("scored_purchases"),
            F.avg(F.abs(actual - F.col("predicted_hours"))).alias("model_error_hours"),
            F.avg(F.abs(actual - median)).alias("median_error_hours"),
        )
        write_summary(spark, report_dir, **metrics.first().asDict())

    return publish_report(spark, output, "deliveries", run_time, write_report)
