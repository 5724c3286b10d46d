"""Deduplicate rows across micro-batches, no matter how late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.sinks.merged_tables import AppendOnlyTable
from trastienda.workspace import materialize, materialize_with_aggregate


class DeduplicatedBatch(NamedTuple):
    """A batch's materialized ``new`` rows and the ``earlier`` rows within its lookup range."""

    new: DataFrame
    earlier: DataFrame

    def marked(self) -> DataFrame:
        """Return the union of the new and earlier rows, with an ``is_new`` flag."""
        new_rows = self.new.withColumn("is_new", F.lit(True))
        return new_rows.unionByName(self.earlier.withColumn("is_new", F.lit(False)))


class DeduplicationStore:
    """A stream's distinct rows so far, partitioned by ``shard_column`` and sorted by ``sort_column``.

    Without a watermark, ``dropDuplicates`` and stream-stream joins would keep every row in executor
    state indefinitely. This store keeps the history in files instead, and a batch reads only its
    own range of sort values in the shards it touches. Rows with the same ``dedup_key`` must have
    the same sort value and the same shard, which must be a date or an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard_column: str,
        sort_column: str,
        dedup_key: Sequence[str],
    ) -> None:
        self._table = AppendOnlyTable(spark, path, F.col(shard_column), sort_column)
        self._shard = shard_column
        self._position = sort_column
        self._identity = list(dedup_key)

    def admit(
        self,
        batch: DataFrame,
        batch_id: int,
        kept: Sequence[str] = ("*",),
        around: Callable[[Any], Iterable[Any]] = lambda shard: [shard],
        reach: int = 0,
    ) -> DeduplicatedBatch:
        """Deduplicate a batch against the history and persist the ``kept`` columns of its new rows.

        ``around`` maps each of the batch's shards to the shards to search for earlier rows, and
        ``reach`` extends the batch's range of sort values in both directions. Replaying a batch
        returns the same new rows.
        """
        batch_stats = F.struct(
            F.collect_set(self._shard), F.min(self._position), F.max(self._position)
        )
        rows, (shards, low, high) = materialize_with_aggregate(
            batch.distinct(), batch_stats
        )
        new_rows = rows
        earlier_rows = rows.select(*kept).limit(0)
        if shards and self._table.exists():
            bounds = (low - reach, high + reach) if reach else (low, high)
            earlier_rows = (
                self._table.read(
                    neighbor for shard in shards for neighbor in around(shard)
                )
                .where(
                    F.col(self._position).between(*bounds)
                    & (F.col("batch_id") < batch_id)
                )
                .drop("batch_id")
            )
            # Semi-join the earlier rows against the batch first to avoid shuffling the history.
            duplicates = earlier_rows.join(rows, self._identity, "left_semi")
            new_rows = materialize(
                rows.join(duplicates, self._identity, "left_anti").select(*rows.columns)
            )
        self._table.merge(
            batch_id, new_rows.select(*kept, F.lit(batch_id).alias("batch_id"))
        )
        return DeduplicatedBatch(new_rows, earlier_rows)
