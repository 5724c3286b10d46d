"""Helpers for building small input tables and inspecting results."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.sources.schemas import SCHEMAS

DAY = date(2025, 5, 5)
NOON = datetime(2025, 5, 5, 12)
RUN_TIME = datetime(2025, 6, 1, 8, 30, 15)
RUN_TIMESTAMP = "20250601_083015"


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at_minute(offset: float) -> datetime:
    return NOON + timedelta(minutes=offset)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Build an Arrow table from rows, given a DDL schema or the name of an input table.

    Columns omitted from a mapping are null.
    """
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def tenants(spark: SparkSession) -> DataFrame:
    rows = [
        ("casa", "c1", "https://casa.example"),
        ("ropa", "c2", "https://ropa.example"),
    ]
    return make_df(spark, "tenant_settings", rows)


def line(seq: int, text: str, **columns: Any) -> dict[str, Any]:
    defaults = {
        "list_id": 1,
        "list_kind": "orders",
        "tenant": "casa",
        "received_at": NOON,
    }
    return {"seq": seq, "line_text": text, **defaults, **columns}


def response(response_id: int, key: str, body: Any, **columns: Any) -> dict[str, Any]:
    """Build an HTTP 200 row that is valid for all three response tables.

    ``fetched_at`` defaults to ``response_id`` minutes after ``NOON``.
    """
    return {
        "response_id": response_id,
        "tenant": "casa",
        "company_code": "c1",
        "order_id": key,
        "lookup_key": key,
        "http_status": 200,
        "body": to_json_body(body),
        "fetched_at": at_minute(response_id),
        **columns,
    }


def make_observation(
    observation_id: int, test_id: str, **columns: Any
) -> dict[str, Any]:
    """Build an observation row whose check succeeds by default."""
    return {
        "observation_id": observation_id,
        "run_id": 1,
        "bucket_name": "b",
        "test_id": test_id,
        "has_token": True,
        "http_status": 200,
        "has_payload": True,
        "observed_at": at_minute(observation_id),
        **columns,
    }


def to_json_body(body: Any) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the rows as sorted tuples, or as scalars if a single column is requested."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def normalize(value: Any) -> Any:
        if isinstance(value, list):
            return tuple(value)
        return f"{value:.9g}" if isinstance(value, float) else value

    def count_rows(rows: Iterable[Iterable[Any]]) -> Counter:
        return Counter(tuple(map(normalize, row)) for row in rows)

    actual_counts = count_rows(actual.collect())
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def read_part_files(output_dir: str | Path) -> list[str]:
    """Return the text of each part file, sorted by file name."""
    return [
        file.read_bytes().decode() for file in sorted(Path(output_dir).glob("part-*"))
    ]


def read_csv_records(output_dir: str | Path) -> list[list[str]]:
    """Return the header followed by all records. Every part file must have the same header."""
    files = [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_files(output_dir)
    ]
    assert all(records[0] == files[0][0] for records in files)
    return [files[0][0], *(record for records in files for record in records[1:])]
