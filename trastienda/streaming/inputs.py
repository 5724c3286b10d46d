"""Read input tables as streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.filesystem import Folder
from trastienda.sources.schemas import SCHEMAS
from trastienda.sources.tables import Tables
from trastienda.workspace import new_scratch_path

MAX_FILES_PER_BATCH = 10_000
_MAX_BYTES_PER_FILE = 256 << 20


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the fixed schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay(tables: Tables, table: str, batches: int = 3) -> DataFrame:
    """Replay a whole table as a stream of at least ``batches`` micro-batches, to backfill a job.

    A table with too few files is first range-partitioned by its first column, which reflects
    arrival order. A very large table takes more micro-batches.
    """
    spark = tables.spark
    folder = Folder(tables.spark, tables.path(table))
    path = folder.path
    files_per_batch = folder.file_count() // (batches + 1)
    if not files_per_batch:
        path = new_scratch_path(spark, table)
        files_per_batch = folder.size() // _MAX_BYTES_PER_FILE + 1
        df = tables[table]
        df.repartitionByRange(batches * files_per_batch, df.columns[0]).write.parquet(
            path
        )
    return read_landing_stream(
        spark, path, table, min(files_per_batch, MAX_FILES_PER_BATCH)
    )
