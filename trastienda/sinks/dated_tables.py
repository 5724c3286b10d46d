"""Date-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trastienda.filesystem import Folder
from trastienda.workspace import read_parquet_paths


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with its columns in ``schema`` order; empty if it does not exist yet."""
    struct_type = StructType.fromDDL(schema)
    paths = [path] if Folder(spark, path).exists() else []
    return read_parquet_paths(spark, paths, struct_type).select(*struct_type.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Iterable[object],
) -> DataFrame:
    """Read the given date or numeric partitions of ``column``, without listing other partitions."""
    partitions = {f"{column}={value}" for value in values}.intersection(
        Folder(spark, path).names()
    )
    paths = [f"{path}/{name}" for name in partitions]
    return read_parquet_paths(spark, paths, schema, basePath=path).select(*schema.names)


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Dynamically overwrite the partitions in ``rows``, committing only after all are written."""
    writer = rows.write.partitionBy(*columns).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")


def replace_dates(
    rows: DataFrame, path: str, column: str, dates: Collection[date]
) -> None:
    """Overwrite the partitions for ``dates`` with ``rows``, truncating those that now have no rows.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    existing_partitions = set(Folder(rows.sparkSession, path).names())
    if len(dates) > 1:
        rows = rows.hint("rebalance", column)
    observation = Observation()
    replace_partitions(
        rows.observe(observation, F.collect_set(column).alias("dates")), path, [column]
    )
    for day in set(dates).difference(observation.get["dates"]):
        if f"{column}={day}" in existing_partitions:
            rows.drop(column).limit(0).write.parquet(
                f"{path}/{column}={day}", mode="overwrite"
            )
