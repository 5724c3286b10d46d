"""Comparison of consecutive table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_date_pairs(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Map each date in ``column`` to its pairs of consecutive snapshot dates, grouped by ``keys``.

    A pair is an ``earlier_date`` and the next ``later_date``; ``is_later`` indicates which of the
    two the date is. Joining to this table lets a single aggregation compare both snapshots of
    every pair. The array collected per group is bounded by the number of calendar days.
    """
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(column)).alias("dates"))
        .select(*keys, "dates", F.posexplode("dates").alias("place", "later_date"))
        .where(F.col("place") > 0)
        .select(
            *keys,
            F.get("dates", F.col("place") - 1).alias("earlier_date"),
            "later_date",
        )
        .withColumn(column, F.explode(F.array("earlier_date", "later_date")))
        .withColumn("is_later", F.col(column) == F.col("later_date"))
    )
