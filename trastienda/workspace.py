"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.filesystem import Folder

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trastienda-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    A DataFrame built inside the block must be written or collected before the block exits.
    """
    with Folder(spark, _get_scratch_root(spark)).temporary("scope") as folder:
        token = _scratch_scope.set(folder.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables and shuffle files.

    The result is written to ``path``, which must not exist yet, or by default to the shared directory.
    """
    path = path or new_scratch_path(spark, "result")
    with scratch_scope(spark), session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return write_and_reload(compute(), path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet paths with a known schema into one DataFrame, which is empty if there are no paths."""
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_row = F.lit(None).cast(struct_type.toNullable()).alias("row")
    return spark.range(0).select(null_row).select("row.*").where(F.lit(False))


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return read_parquet_paths(rows.sparkSession, [path], rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage.

    Writes Parquet instead of calling ``checkpoint()`` so that downstream queries benefit from column
    pruning and accurate size statistics for join planning.
    """
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """:func:`materialize` the rows and compute a small ``aggregate`` over them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def materialize_counting(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """:func:`materialize` the rows and count them (only those matching ``where``, if given) in one pass."""
    return materialize_with_aggregate(
        rows, F.count_if(F.lit(True) if where is None else where)
    )


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """:func:`materialize` the rows as two DataFrames: those matching ``condition``, and the rest."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "step")
    flagged = rows.withColumn("_meets", F.when(condition, 1).otherwise(0))
    # Allow more concurrent writers than output partitions, or each task sorts by the partition column.
    with session_setting(spark, _MAX_CONCURRENT_WRITERS_KEY, "3"):
        flagged.write.partitionBy("_meets").parquet(path)
    materialized = read_parquet_paths(spark, [path], flagged.schema)
    is_match = F.col("_meets") == 1
    return materialized.where(is_match).drop("_meets"), materialized.where(
        ~is_match
    ).drop("_meets")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_scratch_root(spark: SparkSession) -> str:
    app_dir = f"trastienda-{spark.sparkContext.applicationId}"
    return _scratch_scope.get() or f"{get_shared_dir(spark).rstrip('/')}/{app_dir}"
