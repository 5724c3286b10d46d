"""Deduplication and top-N selection per key.

Each task reduces its rows before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.ordering import numbered


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key by ``order_by``, with their rank in ``rank_column``."""
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n < int(pushdown_threshold):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        ranked = df.withColumn(rank_column, rank)
    else:
        ranked = numbered(df, keys, order_by, rank_column)
    return ranked.where(F.col(rank_column) <= n).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
