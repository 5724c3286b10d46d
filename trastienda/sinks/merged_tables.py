"""Incrementally merged tables, where the cost of a merge is roughly proportional to the batch size.

A table is split into buckets, each made up of a few Parquet *parts*. A batch adds one part to each
bucket it touches, and compacts into that part the bucket's newest parts that are not much larger
(size-tiered compaction). Both the parts per bucket and the rewrites per row are thus logarithmic.

A small version manifest, written last, lists the parts in use, so an interrupted job leaves the
table unchanged. A writer deletes its own files once the last two versions no longer reference them;
files from earlier runs are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.filesystem import COMPLETION_MARKER, Folder, ScratchFolder
from trastienda.workspace import (
    materialize,
    read_parquet_paths,
    scratch_scope,
    get_shuffle_partitions,
)

_VERSION_FILE = "version.json"
_BUCKET_COLUMN = "table_bucket"
# Skew threshold: a key with at most this many rows is never worth splitting across tasks.
_LARGE_KEY_ROWS = 1000

Parts = dict[str, int]
"""Maps the relative path of each part in a bucket to its row count, oldest first."""


@dataclass(frozen=True)
class _Version:
    schema: dict
    hash_buckets: int
    number: int = 0
    buckets: dict[str, Parts] = field(default_factory=dict)
    batch_names: list[str] = field(default_factory=list)
    last_batch_id: int = -1

    def has(self, batch: str | int) -> bool:
        return (
            batch in self.batch_names
            if isinstance(batch, str)
            else batch <= self.last_batch_id
        )

    def after(self, batch: str | int, updated_buckets: dict[str, Parts]) -> _Version:
        with_batch = (
            replace(self, batch_names=[*self.batch_names, batch])
            if isinstance(batch, str)
            else replace(self, last_batch_id=batch)
        )
        return replace(
            with_batch, number=self.number + 1, buckets=self.buckets | updated_buckets
        )

    def paths(self) -> set[str]:
        return {path for parts in self.buckets.values() for path in parts}


class _BucketedTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, sorted_by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._sorted_by = sorted_by
        self._own_data: list[ScratchFolder] = []
        self._own_versions: list[ScratchFolder] = []

    def merge(self, batch: str | int, changes_df: DataFrame) -> None:
        """Merge a batch atomically and idempotently.

        The batch is skipped if its name was already merged, or if it is a streaming batch ID no
        greater than the last one merged.
        """
        old_version = self._version() or _Version(
            changes_df.schema.jsonValue(), get_shuffle_partitions(self._spark)
        )
        if old_version.has(batch):
            return
        data_folder = ScratchFolder(self._root / "data", "batch")
        try:
            with scratch_scope(self._spark):
                new_version = old_version.after(
                    batch,
                    self._write(old_version, materialize(changes_df), data_folder),
                )
        except BaseException:
            data_folder.remove()
            raise
        version_folder = ScratchFolder(
            self._root / "versions", f"{new_version.number:012d}"
        )
        version_folder.write_text(_VERSION_FILE, json.dumps(asdict(new_version)))
        version_folder.write_text(COMPLETION_MARKER, "")
        self._own_data.append(data_folder)
        self._own_versions.append(version_folder)
        self._remove_superseded(in_use=old_version.paths() | new_version.paths())

    def paths(self) -> list[str]:
        """Return the folders in use. Others under ``data`` can be deleted while no job is running."""
        return [
            f"{self._root.path}/data/{path}" for path in sorted(self._current().paths())
        ]

    @abstractmethod
    def _bucket(self, version: _Version) -> Column:
        """Return the expression that assigns each row to a bucket (an integer or a date)."""

    @abstractmethod
    def _settled(self, df: DataFrame) -> DataFrame:
        """Resolve ``df``, which must hold all parts of its buckets, into the final table rows."""

    def _dealt(
        self, full_df: DataFrame, delta_df: DataFrame, bucket: Column
    ) -> DataFrame:
        """Resolve the full buckets in ``full_df``, union ``delta_df`` and rebalance by bucket."""
        df = self._settled(full_df).unionByName(delta_df)
        return df.withColumn(_BUCKET_COLUMN, bucket).hint("rebalance", _BUCKET_COLUMN)

    def _write(
        self, version: _Version, changes_df: DataFrame, data_folder: ScratchFolder
    ) -> dict[str, Parts]:
        """Write a new part for each affected bucket and return those buckets' updated parts."""
        bucket = self._bucket(version).cast("string")
        live_parts, parts_to_compact = {}, {}
        for name, n_rows in changes_df.groupBy(bucket).count().collect():
            live_parts[name], parts_to_compact[name] = (
                dict(version.buckets.get(name, {})),
                {},
            )
            while live_parts[name] and [*live_parts[name].values()][-1] <= 2 * n_rows:
                path, part_rows = live_parts[name].popitem()
                parts_to_compact[name][path] = part_rows
                n_rows += part_rows

        def read_compaction_input(bucket_names: list[str]) -> DataFrame:
            existing_df = self._rows(
                version, (parts_to_compact[name] for name in bucket_names)
            )
            return existing_df.unionByName(changes_df.where(bucket.isin(bucket_names)))

        full_df = read_compaction_input(
            [name for name in live_parts if not live_parts[name]]
        )
        bucketed_df = self._dealt(
            full_df,
            read_compaction_input([name for name in live_parts if live_parts[name]]),
            bucket,
        )
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self._sorted_by)
        sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet(
            data_folder.path, mode="append"
        )

        written_df = read_parquet_paths(
            self._spark, [data_folder.path], bucketed_df.schema
        )
        for name, n_rows in written_df.groupBy(_BUCKET_COLUMN).count().collect():
            live_parts[name][f"{data_folder.name}/{_BUCKET_COLUMN}={name}"] = n_rows
        return live_parts

    def _remove_superseded(self, in_use: set[str]) -> None:
        self._own_data = [
            folder
            for folder in self._own_data
            if folder.prune(lambda part, name=folder.name: f"{name}/{part}" in in_use)
        ]
        while len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()

    def _version(self) -> _Version | None:
        versions_folder = self._root / "versions"
        for folder in (
            versions_folder / name for name in reversed(versions_folder.names())
        ):
            if folder.is_complete():
                return _Version(**json.loads(folder.read_text(_VERSION_FILE)))
        return None

    def _current(self) -> _Version:
        if version := self._version():
            return version
        raise FileNotFoundError(f"nothing has been merged into {self._root.path}")

    def _rows(self, version: _Version, buckets: Iterable[Parts]) -> DataFrame:
        paths = [
            f"{self._root.path}/data/{path}" for parts in buckets for path in parts
        ]
        return read_parquet_paths(
            self._spark, paths, StructType.fromJson(version.schema)
        )


class MergedTable(_BucketedTable):
    """A merge-on-read table that is updated by merging batches of changes.

    ``resolve`` reduces any union of stored rows and changes to the final table rows. It applies
    inserts, updates and deletes, comparing only rows with the same ``key``. Keys are hashed into
    buckets, and the bucket count is the shuffle partition count of the session that creates the
    table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, sorted_by=key)
        self._key = key
        self._resolve = resolve

    def read(self) -> DataFrame:
        """Read the latest committed version. Single-part buckets are already resolved."""
        version = self._current()
        resolved_df = self._rows(
            version, (p for p in version.buckets.values() if len(p) == 1)
        )
        unresolved_df = self._rows(
            version, (p for p in version.buckets.values() if len(p) > 1)
        )
        return resolved_df.unionByName(self._resolved(unresolved_df))

    def _resolved(self, unresolved_df: DataFrame) -> DataFrame:
        return self._resolve(unresolved_df)

    def _bucket(self, version: _Version) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(version.hash_buckets))

    def _settled(self, df: DataFrame) -> DataFrame:
        return self._resolve(df)


class WideMergedTable(MergedTable):
    """A :class:`MergedTable` for wide rows that resolves and buckets them in a single shuffle.

    ``resolve_in_place`` is equivalent to ``resolve``, but may only use windows whose partition
    columns start with the columns passed to it. This puts each key in a single task, so skewed keys
    that are too large for one task still go through ``resolve``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        resolve_in_place: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        super().__init__(spark, path, key, resolve)
        self._resolve_in_place = resolve_in_place

    def _resolved(self, unresolved_df: DataFrame) -> DataFrame:
        regular_df, skewed_df = self._by_key_size(unresolved_df)
        return self._resolve_in_place(regular_df, self._key).unionByName(
            self._resolve(skewed_df)
        )

    def _dealt(
        self, full_df: DataFrame, delta_df: DataFrame, bucket: Column
    ) -> DataFrame:
        """Range-partition so that large buckets span tasks and each task gets only a few buckets."""
        regular_df, skewed_df = self._by_key_size(full_df)
        partition_columns = [_BUCKET_COLUMN, *self._key]
        partitioned_df = regular_df.withColumn(
            _BUCKET_COLUMN, bucket
        ).repartitionByRange(*partition_columns)
        resolved_df = self._resolve_in_place(partitioned_df, partition_columns)
        return resolved_df.unionByName(super()._dealt(skewed_df, delta_df, bucket))

    def _by_key_size(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with skewed keys.

        At most one key per shuffle partition is broadcast, regardless of input size. This is enough
        to cover every key with more rows than an average partition.
        """
        key = list(self._key)
        skewed_keys_df = F.broadcast(
            df.groupBy(*key)
            .agg(F.count("*").alias("_rows"))
            .where(F.col("_rows") > _LARGE_KEY_ROWS)
            .orderBy(F.desc("_rows"), *key)
            .limit(get_shuffle_partitions(self._spark))
        )
        return df.join(skewed_keys_df, key, "left_anti"), df.join(
            skewed_keys_df, key, "left_semi"
        )


class AppendOnlyTable(_BucketedTable):
    """An append-only table partitioned on ``partition_by``, a non-null date or integer expression.

    Files are sorted by the ``sorted_by`` column, so range scans on it can skip most of them.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column, sorted_by: str
    ) -> None:
        super().__init__(spark, path, [sorted_by])
        self._divided_by = partition_by

    def exists(self) -> bool:
        return self._version() is not None

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or only the given ``partitions`` without listing any others."""
        version = self._current()
        names = (
            version.buckets.keys()
            if partitions is None
            else version.buckets.keys() & map(str, partitions)
        )
        return self._rows(version, (version.buckets[name] for name in names))

    def _bucket(self, version: _Version) -> Column:
        return self._divided_by

    def _settled(self, df: DataFrame) -> DataFrame:
        return df
