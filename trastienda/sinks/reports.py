"""Reports published atomically as timestamped folders."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.workspace import run_concurrently, scratch_scope

log = logging.getLogger(__name__)

STAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Report:
    """A published report."""

    spark: SparkSession
    path: str

    def table(self, name: str = "rows") -> DataFrame:
        """Read one of the report's Parquet tables; ``rows`` is the main one."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def summary(self) -> dict[str, Any]:
        """Return the metrics recorded by :func:`write_summary`."""
        return self.spark.read.json(f"{self.path}/summary").first().asDict()


def publish_report(
    spark: SparkSession,
    output: str,
    name: str,
    run_time: datetime,
    write_fn: Callable[[str], object],
) -> Report:
    """Publish the files written by ``write_fn`` to ``<output>/<name>_<timestamp>``.

    ``run_time`` identifies the run, which makes retries idempotent: retrying an interrupted run
    writes the report, while repeating a completed run leaves its report unchanged.
    """
    output_folder = Folder(spark, output)
    report_name = f"{name}_{run_time:{STAMP_FORMAT}}"
    if (output_folder / report_name).is_complete():
        log.warning(
            "%s is already complete and is kept; a new report needs a new time",
            report_name,
        )
    else:
        log.info(
            "writing %s; to go on after a stop, give the run time %s",
            report_name,
            run_time,
        )
    with scratch_scope(spark):
        return Report(spark, output_folder.publish(report_name, write_fn))


def publish_table(df: DataFrame, name: str, output: str, run_time: datetime) -> Report:
    """Publish ``df`` as a report with a single ``rows`` table."""

    def write(folder: str) -> None:
        df.write.parquet(f"{folder}/rows")

    return publish_report(df.sparkSession, output, name, run_time, write)


def build_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build independent tables concurrently and write each to ``<folder>/<name>``."""

    def write_table(name: str) -> None:
        builders[name]().write.parquet(f"{folder}/{name}")

    run_concurrently(spark, *(partial(write_table, name) for name in builders))


def write_summary(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log a run's metrics and write them as a single JSON line to ``<folder>/summary``."""
    log.info(", ".join(f"{name}={value}" for name, value in metrics.items()))
    columns = (F.lit(value).alias(name) for name, value in metrics.items())
    spark.range(0, 1, 1, 1).select(*columns).write.json(
        f"{folder}/summary", ignoreNullFields=False
    )
