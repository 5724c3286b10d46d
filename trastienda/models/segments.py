"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.sales.books import purchases, total
from trastienda.sales.customers import build_buyer_resolver
from trastienda.sales.keys import Decryptor
from trastienda.sinks.reports import Report, publish_report, write_summary
from trastienda.workspace import materialize, run_concurrently


def compute_rfm_metrics(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Compute ``recency_days``, ``purchase_count`` and ``spend`` per customer from dated purchases."""
    purchases_df = purchases(
        df, "sale_date", amount=True, buyers=build_buyer_resolver(decryptor)
    )
    customers = materialize(
        purchases_df.dropna(subset=["customer", "sale_date"])
        .groupBy("customer")
        .agg(
            F.max("sale_date").cast("date").alias("last_day"),
            F.count("*").alias("purchase_count"),
            total("amount").alias("spend"),
        )
    )
    reference_date = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    recency = F.datediff(reference_date, "last_day").alias("recency_days")
    return customers.select("customer", recency, "purchase_count", "spend")


def run_segmentation(
    rfm_df: DataFrame,
    output_path: str,
    run_time: datetime,
    num_segments: int = 5,
    num_runs: int = 3,
) -> Report:
    """Run k-means on the output of :func:`compute_rfm_metrics`, keeping the best of ``num_runs``.

    Publishes ``segments_<stamp>``: the customers with their ``segment_no`` in ``rows``, and a
    ``summary`` with the feature ``means`` and ``deviations`` and the cluster ``centres``.
    """
    spark = rfm_df.sparkSession

    def write_report(report_dir: str) -> None:
        features = _build_features()
        customer_count, means, stddevs = rfm_df.agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(*map(F.stddev_pop, features)),
        ).first()
        if not customer_count:
            rfm_df.withColumn("segment_no", F.lit(0)).write.parquet(
                f"{report_dir}/rows"
            )
            return
        scaled_features = map(_standardize, features, means, stddevs)
        features_df = rfm_df.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        estimators = (
            KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01)
            for seed in range(num_runs)
        )
        models = run_concurrently(
            spark, *(partial(estimator.fit, features_df) for estimator in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)

        segmented = best_model.setPredictionCol("segment_no").transform(features_df)
        segmented.drop("features").write.parquet(f"{report_dir}/rows")
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
        write_summary(
            spark, report_dir, means=means, deviations=stddevs, centres=centroids
        )

    return publish_report(spark, output_path, "segments", run_time, write_report)


def _build_features() -> list[Column]:
    spend = F.greatest(F.col("spend").cast("double"), F.lit(0.0))
    return [
        F.col("recency_days").cast("double"),
        F.ln("purchase_count"),
        F.log1p(spend),
    ]


def _standardize(feature: Column, mean: float, deviation: float) -> Column:
    return (feature - mean) / deviation if deviation > 1e-9 else F.lit(0.0)
