"""Read input tables from a folder of Parquet data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trastienda.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a (partitioned) directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a plain scan, if needed, for expensive per-row work such as decryption.

    A scan with too few partitions to use half the cores is repartitioned across all of them.
    Larger scans are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores / 2 else df
