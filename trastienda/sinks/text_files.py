"""Text and CSV writers. Large outputs span multiple files whose names sort in row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trastienda.functions.text import csv_field, fill_null, string_array_literal

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class CsvLayout:
    """CSV column headers (duplicates allowed) and each row's ``fields`` as a string array."""

    headings: list[str]
    fields: Column

    @classmethod
    def of(cls, columns: Mapping[str, Column | str]) -> CsvLayout:
        """Build a layout from a mapping of headers to columns."""
        values = (
            F.col(value) if isinstance(value, str) else value
            for value in columns.values()
        )
        return cls(list(columns), F.array(*(value.cast("string") for value in values)))


def csv_record(fields: Column) -> Column:
    """Format a string array as one CSV record, without a line terminator."""
    return F.array_join(F.transform(fields, csv_field), ",")


def write_lines(
    df: DataFrame, line: Column | str, order_by: Sequence[str], path: str
) -> None:
    """Write one line of UTF-8 text per row, sorted by ``order_by``."""
    df.orderBy(*order_by).select(line).write.text(path)


def write_lines_if_any(
    df: DataFrame, line: Column | str, order_by: Sequence[str], path: str
) -> None:
    """Like :func:`write_lines`, but create no output if ``df`` is empty."""
    if not df.isEmpty():
        write_lines(df, line, order_by, path)


def write_csv(
    df: DataFrame,
    layout: CsvLayout,
    order_by: Sequence[str],
    path: str,
    folders: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV sorted by ``order_by``, with LF line endings and a header in every file.

    The output is partitioned by the ``folders`` columns. Records are written as text because
    Spark's CSV writer quotes more fields than the reports allow and rejects duplicate headers.
    ``df`` is evaluated more than once and should be materialized first.
    """
    # Each output partition and each task starts a new file. A placeholder row, sorted first,
    # marks the start of an output partition.
    single_row_df = df.sparkSession.range(1, numPartitions=1).select()
    markers_df = df.select(*folders).distinct() if folders else single_row_df
    sorted_df = (
        df.withColumn("_is_record", F.lit(True))
        .unionByName(markers_df, allowMissingColumns=True)
        .orderBy(*folders, *order_by, "_is_record")
    )
    is_task_start = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
    header = F.when(
        is_task_start | F.isnull("_is_record"),
        csv_record(string_array_literal(layout.headings)),
    )
    record = F.when(F.col("_is_record"), csv_record(layout.fields))
    lines_df = sorted_df.select(
        *folders, F.concat_ws("\n", header, record).alias("line")
    )
    lines_df.write.partitionBy(*folders).option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_csv` as string columns. ``headers`` must be unique."""
    return (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in headers])
        )
        .options(header=True, multiLine=True, lineSep="\n", recursiveFileLookup=True)
        .options(escape='"', charToEscapeQuoteEscaping='"')
        .csv(path)
    )


def verify_csv(df: DataFrame, layout: CsvLayout, path: str) -> None:
    """Read ``path`` with Spark's CSV parser; raise if its count or checksum differs from ``df``."""

    def compute_checksums(source_df: DataFrame, fields: Column, sign: int) -> DataFrame:
        values = F.transform(fields, lambda value: fill_null(value, ""))
        checksum = F.xxhash64(values).cast("decimal(20,0)") * sign
        return source_df.select(
            F.lit(sign).alias("records"), checksum.alias("checksum")
        )

    reloaded_df = read_csv(df.sparkSession, path, layout.headings)
    expected_df = compute_checksums(df, layout.fields, 1)
    actual_df = compute_checksums(reloaded_df, F.array("*"), -1)
    if any(
        expected_df.union(actual_df).agg(F.sum("records"), F.sum("checksum")).first()
    ):
        raise OSError(f"the CSV files in {path} do not read back to the values written")
