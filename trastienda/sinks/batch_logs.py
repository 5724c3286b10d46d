"""Append-only batch logs, stored as one subfolder per committed batch."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trastienda.filesystem import Folder
from trastienda.workspace import read_parquet_paths


@dataclass(frozen=True)
class Batch:
    """The name and path of a committed batch."""

    name: str
    path: str


class BatchLog:
    """A log with one numbered subfolder per batch, for a single writer and a few large batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        entries = self._folder.names()
        if entries and not (self._folder / entries[-1]).is_complete():
            entries.pop()
        return [
            Batch(name.partition("-")[2], f"{self._folder.path}/{name}")
            for name in entries
        ]

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet ``table`` from all committed batches; empty if there are none."""
        paths = [f"{batch.path}/{table}" for batch in self.batches()]
        return read_parquet_paths(self._folder.spark, paths, schema)

    def add(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Write the next batch with ``write_fn``, unless one with this name is already committed."""
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_', '.' and '-': {name!r}"
            )
        committed = self.batches()
        if all(batch.name != name for batch in committed):
            entries = self._folder.names()
            for uncommitted in entries[len(committed) :]:
                self._folder.set_aside(uncommitted)
            sequence_number = (
                int(entries[len(committed) - 1].partition("-")[0]) + 1
                if committed
                else 0
            )
            self._folder.publish(f"{sequence_number:09d}-{name}", write_fn)
