"""Exact co-occurrence counts for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join, tiled_join
from trastienda.operators.picking import top_n_per_key
from trastienda.workspace import materialize

_BASKET_KEY = ["scope", "basket"]
_ITEM_KEY = ["scope", "item"]


def find_frequent_pairs(items: DataFrame, min_count: int) -> DataFrame:
    """Find the item pairs that co-occur in at least ``min_count`` baskets within a scope.

    ``items`` is a materialized table of distinct ``scope``, ``basket`` and ``item``. The result has
    ``scope``, ``first_item`` < ``second_item``, ``pair_count``, ``first_count``, ``second_count``.

    Three optimizations keep large baskets cheap without losing any pair. Infrequent items are
    pruned first. The ``min_count - 1`` largest baskets are excluded from candidate generation,
    because a frequent pair must also occur in another basket; their counts are added afterwards.
    Any other large basket is split into tiles, whose pairs are counted in the task that emits them.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    basket_sizes = items.groupBy(*_BASKET_KEY).count()
    largest_baskets = top_n_per_key(
        basket_sizes, ["scope"], [F.desc("count"), "basket"], min_count - 1, "size_rank"
    )
    items_with_rank = lookup_join(
        items, materialize(largest_baskets.drop("count")), _BASKET_KEY
    )
    frequent_items = materialize(
        items_with_rank.groupBy(*_ITEM_KEY)
        .agg(
            F.count("*").alias("count"), F.collect_list("size_rank").alias("in_largest")
        )
        .where(F.col("count") >= min_count)
    )
    candidate_items = items_with_rank.where(F.isnull("size_rank")).select(
        *_BASKET_KEY, "item"
    )
    candidate_items = materialize(
        lookup_join(candidate_items, frequent_items, _ITEM_KEY, "left_semi")
    )

    pairs = (
        tiled_join(
            _prefix_columns(candidate_items, "first"),
            _prefix_columns(candidate_items, "second"),
            _BASKET_KEY,
        )
        .where(F.col("first_item") < F.col("second_item"))
        .groupBy("scope", "first_item", "second_item")
        .count()
    )
    for prefix in ("first", "second"):
        pairs = lookup_join(
            pairs, _prefix_columns(frequent_items, prefix), ["scope", f"{prefix}_item"]
        )
    count_in_largest = F.size(
        F.array_intersect("first_in_largest", "second_in_largest")
    )
    return (
        pairs.withColumn("pair_count", F.col("count") + count_in_largest)
        .where(F.col("pair_count") >= min_count)
        .select(
            "scope",
            "first_item",
            "second_item",
            "pair_count",
            "first_count",
            "second_count",
        )
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(
        *(name if name in _BASKET_KEY else f"{prefix}_{name}" for name in df.columns)
    )
