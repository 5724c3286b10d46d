"""Recommend products that each customer is likely to buy and has not purchased yet.

The model assumes a customer picks a product group (the ``shelf`` column), then a product within it
by popularity. The groups are the categories, weighted by how many of their products the customer
has purchased, and the full catalog, with a small constant weight. Only the top products in each
group are candidates, so the cost scales with the purchase history rather than with the cross join
of customers and products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.functions.times import timestamp_ntz_literal
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import OrderedSlices
from trastienda.operators.picking import top_n_per_key
from trastienda.sales.books import get_sale_products, purchases
from trastienda.sales.customers import build_buyer_resolver
from trastienda.sales.keys import Decryptor
from trastienda.sinks.reports import Report, publish_report, write_summary
from trastienda.workspace import materialize, run_concurrently, write_and_reload

_CUSTOMER_KEY = ["view_name", "customer"]
_CUSTOMER_PRODUCT_KEY = [*_CUSTOMER_KEY, "sku_code"]
_CATEGORY_KEY = ["view_name", "shelf"]
_ALL_CATEGORIES = "*"


def get_purchased_products(
    sales: DataFrame, decryptor: Decryptor, cutoff: datetime
) -> DataFrame:
    """Return the distinct products purchased by each customer.

    Products purchased before ``cutoff`` are flagged ``is_past`` and include their category.
    """
    identified_purchases = purchases(
        sales, "sale_date", buyers=build_buyer_resolver(decryptor)
    ).dropna()
    is_before_cutoff = F.col("sale_date") < timestamp_ntz_literal(cutoff)
    return (
        get_sale_products(identified_purchases, sales, "category_code")
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.bool_or(is_before_cutoff).alias("is_past"),
            F.min(F.when(is_before_cutoff, F.col("category_code"))).alias(
                "category_code"
            ),
        )
    )


class Recommender:
    """Per-view recommender built on a materialized ``history`` of distinct customer-product pairs.

    The full catalog has the same weight as a category from which the customer has purchased
    ``whole_range_weight`` products.
    """

    def __init__(
        self, history: DataFrame, count: int = 10, whole_range_weight: float = 3
    ) -> None:
        self._history = history
        self._count = count
        self._whole_range_weight = whole_range_weight
        product_groups = F.array(
            F.lit(_ALL_CATEGORIES), F.concat(F.lit("category "), "category_code")
        )
        self._shelved = history.withColumn(
            "shelf", F.explode(F.array_compact(product_groups))
        )
        buyer_counts = self._shelved.groupBy(*_CATEGORY_KEY, "sku_code").agg(
            F.count("*").alias("buyers")
        )
        catalog_totals = history.groupBy("view_name").agg(
            F.count("*").alias("range_buyers")
        )
        self._products = materialize(
            OrderedSlices.by(
                buyer_counts, _CATEGORY_KEY, [F.desc("buyers"), "sku_code"]
            )
            .with_row_number("place")
            .with_group_size("shelf_buyers", weight=F.col("buyers"))
            .rows.join(catalog_totals, "view_name")
        )

    def personal(self) -> DataFrame:
        """Return each customer's top-scoring unpurchased products, ranked by ``rank_no``."""
        return self._best_of(self._shelved)

    def most_popular(self) -> DataFrame:
        """Return the baseline: each customer's unpurchased products with the most buyers."""
        return self._best_of(self._shelved.where(F.col("shelf") == _ALL_CATEGORIES))

    def _best_of(self, history_by_group: DataFrame) -> DataFrame:
        n_purchased = F.col("owned")
        category_weight = F.when(
            F.col("shelf") != _ALL_CATEGORIES, n_purchased / F.col("shelf_buyers")
        )
        catalog_weight = self._whole_range_weight / F.col("range_buyers")
        # Over-fetch so enough candidates remain even if the customer owns a group's top products.
        candidate_ranks = (
            history_by_group.groupBy(*_CUSTOMER_KEY, "shelf")
            .agg(F.count("*").alias("owned"))
            .withColumn(
                "place", F.explode(F.sequence(F.lit(1), n_purchased + self._count))
            )
        )
        score = (
            F.col("buyers") * (catalog_weight + fill_null(category_weight, 0))
        ).alias("score")
        candidates = (
            lookup_join(
                candidate_ranks, self._products, [*_CATEGORY_KEY, "place"], "inner"
            )
            .select(*_CUSTOMER_PRODUCT_KEY, score, F.lit(False).alias("is_owned"))
            .union(
                self._history.select(*_CUSTOMER_PRODUCT_KEY, F.lit(None), F.lit(True))
            )
            .groupBy(*_CUSTOMER_PRODUCT_KEY)
            .agg(F.max("score").alias("score"), F.bool_or("is_owned").alias("is_owned"))
            .where(~F.col("is_owned"))
        )
        order_by = [F.desc("score"), "sku_code"]
        top_products = top_n_per_key(
            candidates, _CUSTOMER_KEY, order_by, self._count, "rank_no"
        )
        return top_products.select(*_CUSTOMER_KEY, "rank_no", "sku_code")


def run_recommendations(
    purchased_products: DataFrame, output: str, run_time: datetime, count: int = 10
) -> Report:
    """Train on the ``is_past`` rows of :func:`get_purchased_products` and evaluate on the rest.

    Publishes ``recommendations_<stamp>`` with the ``rows`` and a ``summary`` of how many customers
    later purchased a recommended product, compared with the popularity baseline.
    """
    spark = purchased_products.sparkSession

    def write_report(report_dir: str) -> None:
        purchased_df = materialize(purchased_products)
        recommender = Recommender(purchased_df.where("is_past"), count)
        test_df = purchased_df.where(~F.col("is_past"))

        def count_hits(recommendations: DataFrame) -> int:
            return (
                test_df.join(recommendations, _CUSTOMER_PRODUCT_KEY)
                .select(*_CUSTOMER_KEY)
                .distinct()
                .count()
            )

        personal_hits, popular_hits, n_test_customers = run_concurrently(
            spark,
            lambda: count_hits(
                write_and_reload(recommender.personal(), f"{report_dir}/rows")
            ),
            lambda: count_hits(recommender.most_popular()),
            test_df.select(*_CUSTOMER_KEY).distinct().count,
        )
        write_summary(
            spark,
            report_dir,
            testable_customers=n_test_customers,
            hits=personal_hits,
            popular_hits=popular_hits,
        )

    return publish_report(spark, output, "recommendations", run_time, write_report)
