"""Run a set of queries against every row of a table and keep the top-k hits per query.

The table is never shuffled. Queries are broadcast in size-limited blocks, each task computes a
local top-k per query, and only those hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.ordering import OrderedSlices
from trastienda.operators.picking import top_n_per_key
from trastienda.workspace import (
    materialize_with_aggregate,
    read_parquet_paths,
    materialize_with_cleanup,
    new_scratch_path,
)

_TASKS_PER_MERGE = 1024


@dataclass(frozen=True)
class QueryBlockLimits:
    """Limits a block to ``max_queries`` queries and, excluding its last query, ``max_bytes``."""

    max_queries: int
    max_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.max_queries <= self.max_bytes:
            raise ValueError("max_queries must be from 1 to max_bytes")


def search_in_blocks(
    queries_df: DataFrame,
    query_bytes: Column,
    limits: QueryBlockLimits,
    search_fn: Callable[[pa.Table], DataFrame],
) -> DataFrame:
    """Split the queries into blocks, run ``search_fn`` on each and return the combined results.

    ``query_bytes`` is the size of each query. Each block's result is materialised and its shuffle
    data released before the next block starts. Empty input is processed as one empty block.
    """
    spark = queries_df.sparkSession
    min_query_bytes = -(-limits.max_bytes // limits.max_queries)
    weight = F.greatest(query_bytes, F.lit(min_query_bytes)).alias("weight")
    weighted_df = queries_df.select(F.struct("*").alias("query"), weight)
    weighted_df, total_bytes = materialize_with_aggregate(
        weighted_df.withColumn("number", F.monotonically_increasing_id()),
        F.sum("weight"),
    )
    if (total_bytes or 0) <= limits.max_bytes:
        assigned_df, block_ids = weighted_df.withColumn("block", F.lit(0)), [0]
    else:
        ordered_slices = OrderedSlices.by(weighted_df, [], ["number"]).with_preceding(
            {"before": F.col("weight")}
        )
        assigned_df = ordered_slices.rows.withColumn(
            "block", F.floor(F.col("before") / limits.max_bytes)
        )
        assigned_df, block_ids = materialize_with_aggregate(
            assigned_df, F.collect_set("block")
        )

    paths = [new_scratch_path(spark, "block") for _ in block_ids]
    for block_id, path in zip(block_ids, paths):
        block = (
            assigned_df.where(F.col("block") == block_id).select("query.*").toArrow()
        )
        schema = materialize_with_cleanup(spark, partial(search_fn, block), path).schema
    return read_parquet_paths(spark, paths, schema)


def top_hits_per_query(
    hits_df: DataFrame, query_cols: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``, by descending ``score`` then ID.

    Hits are merged in two stages so that no task receives a query's hits from every upstream task.
    """
    order_by = [F.desc("score"), F.asc_nulls_last(id_col)]
    batched_df = hits_df.withColumn(
        "batch", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    merged_df = top_n_per_key(
        batched_df, [*query_cols, "batch"], order_by, k, "rank"
    ).drop("batch", "rank")
    return top_n_per_key(merged_df, query_cols, order_by, k, "rank")
