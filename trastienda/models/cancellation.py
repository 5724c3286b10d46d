"""Predict which new orders will be cancelled."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import normalize_text
from trastienda.functions.times import (
    BUSINESS_ZONE,
    parse_timestamp_in_zone,
    timestamp_ntz_literal,
)
from trastienda.models.training import fit_and_reload
from trastienda.orders.documents import (
    CANCELED,
    INVOICED,
    ORDER_KEY,
    first_payment,
    latest_order_documents,
    payment_count,
)
from trastienda.sinks.reports import Report, publish_report, write_summary
from trastienda.workspace import materialize, write_and_reload

FEATURES = ("tenant", "method", "is_split", "installments", "time_of_day")

# Not part of the order schema, so it is parsed leniently: the feature is optional for the model.
_INSTALLMENTS_PATH = "$.paymentData.transactions[0].payments[0].installments"


def get_finalized_orders(order_responses: DataFrame) -> DataFrame:
    """Return orders in a final status, with ``was_canceled`` and the features known at creation."""
    order = F.col("document")
    orders = latest_order_documents(
        order_responses,
        status=order["status"],
        created=order["creationDate"],
        method=normalize_text(first_payment(order)["paymentSystemName"]),
        is_split=payment_count(order["paymentData"]["transactions"]) > 1,
        installments=F.get_json_object("body", _INSTALLMENTS_PATH),
    )
    local_hour = F.hour(parse_timestamp_in_zone(F.col("created"), BUSINESS_ZONE))
    return (
        orders.where(F.col("status").isin(CANCELED, INVOICED))
        .withColumns(
            {
                "was_canceled": F.col("status") == CANCELED,
                "created_at": parse_timestamp_in_zone(F.col("created"), "UTC"),
                "time_of_day": F.floor(local_hour / 3).cast("string"),
            }
        )
        .where(F.isnotnull("created_at"))
        .select("order_id", "was_canceled", "created_at", *FEATURES)
    )


def run_cancellation_model(
    order_responses: DataFrame, cutoff: datetime, output: str, run_time: datetime
) -> Report:
    """Fit a logistic regression on orders created before ``cutoff`` (UTC) and score the rest.

    Publishes ``cancellations_<stamp>`` with the ``model``, the scored ``rows``, and a ``summary``
    of evaluation metrics.
    """
    spark = order_responses.sparkSession
    is_before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)
    label = F.col("was_canceled").cast("double").alias("label")

    def write_report(report_dir: str) -> None:
        orders = materialize(get_finalized_orders(order_responses))
        estimator = LogisticRegression(
            regParam=0.002, standardization=False, maxIter=30, tol=1e-4
        )
        train_df = orders.where(is_before_cutoff).select(*FEATURES, label)
        model = fit_and_reload(
            train_df, FEATURES, estimator, [0.0, 1.0], f"{report_dir}/model"
        )
        probability = vector_to_array("probability")[1].alias("cancel_probability")
        scored = model.transform(orders.where(~is_before_cutoff))
        predictions = write_and_reload(
            scored.select(*ORDER_KEY, "was_canceled", probability), f"{report_dir}/rows"
        )
        write_summary(
            spark,
            report_dir,
            **_compute_metrics(predictions.select("cancel_probability", label)),
        )

    return publish_report(spark, output, "cancellations", run_time, write_report)


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    metrics = predictions.agg(
        F.count("*").alias("scored_orders"),
        F.avg("label").alias("canceled_share"),
        F.avg("cancel_probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability")
    auc = evaluator.evaluate(predictions) if metrics.scored_orders else None
    return {**metrics.asDict(), "area_under_roc": auc}
