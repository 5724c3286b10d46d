"""Data retention: copies of the sales views with inactive customers' PII erased.

A row is *recent* if it was loaded on or after the cutoff date, and a customer is *active* if they
have a recent row in any view. A sale is retained if any of its rows is recent or has an active
customer. Every other sale is *erased*: its five protected columns are set to null in all its loads.
Accounting data is unaffected: no rows are dropped, no other columns change, and retained
ciphertexts are copied byte for byte.
"""

from __future__ import annotations

import json
import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import COMPLETION_MARKER, Folder
from trastienda.functions.text import fill_null
from trastienda.operators.batches import group_dates_by_row_count
from trastienda.operators.joins import lookup_join
from trastienda.sales.backfill import ROWS_PER_STEP
from trastienda.sales.books import LOAD_KEY, SALE_KEY
from trastienda.sales.customers import TOKEN_KEY, customers_by_load
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import PROFILES, PROTECTED_COLUMNS, ViewProfile, read_views
from trastienda.sinks.dated_tables import read_table
from trastienda.sinks.reports import STAMP_FORMAT
from trastienda.sources.schemas import SCHEMAS
from trastienda.sources.tables import Tables
from trastienda.workspace import (
    materialize,
    read_parquet_paths,
    run_concurrently,
    scratch_scope,
)

log = logging.getLogger(__name__)

_VERSION_PREFIX = "retained_since_"
_LOAD_SCHEMA = "view_name string, internal_code string, partition_date date"


def find_loads_to_erase(
    df: DataFrame, key_ring: KeyRing, recent_from: date
) -> DataFrame:
    """Return all loads of the sales to erase. Customers are matched by token, never plaintext."""
    token = key_ring.pseudonym(F.col("customer"), *TOKEN_KEY).alias("token")
    loads_df = materialize(
        customers_by_load(df, Decryptor(key_ring)).select(*LOAD_KEY, token)
    )
    is_recent = F.col("partition_date") >= recent_from
    active_tokens_df = loads_df.where(is_recent).select("token").distinct()
    active_loads_df = lookup_join(
        loads_df.where(~is_recent), active_tokens_df, ["token"], "left_semi"
    )
    retained_df = (
        loads_df.where(is_recent)
        .unionByName(active_loads_df)
        .select(*SALE_KEY)
        .distinct()
    )
    return lookup_join(
        loads_df.select(*LOAD_KEY).distinct(), retained_df, SALE_KEY, "left_anti"
    )


class RetainedViews:
    """Copies of both views with the retention policy applied, stored as tables under ``output``.

    Values are erased before the write, so they never reach the output files. The erasure plan is
    computed and persisted first. Rows are then copied a few dates at a time in atomic steps, so a
    rerun with the same ``run_time`` neither loses nor duplicates rows.
    """

    def __init__(
        self, spark: SparkSession, output: str, recent_from: date, run_time: datetime
    ) -> None:
        self._spark = spark
        self._recent_from = recent_from
        self._output = Folder(spark, output)
        self._folder = (
            self._output
            / f"{_VERSION_PREFIX}{recent_from:%Y%m%d}_{run_time:{STAMP_FORMAT}}"
        )
        self.tables = Tables(spark, self._folder.path)

    def write(
        self, df: DataFrame, key_ring: KeyRing, rows_per_step: int = ROWS_PER_STEP
    ) -> None:
        """Copy the unioned views. Writes nothing unless each required code has exactly one key."""
        with scratch_scope(self._spark):
            if not (self._folder / "plan").is_complete():
                erased_loads_df = find_loads_to_erase(df, key_ring, self._recent_from)
                steps = group_dates_by_row_count(df, "partition_date", rows_per_step)
                self._folder.publish(
                    "plan", partial(self._write_plan, erased_loads_df, steps)
                )
        for dates in json.loads((self._folder / "plan").read_text("steps.json")):
            copy_view = partial(
                self._copy_step, df, list(map(date.fromisoformat, dates))
            )
            run_concurrently(
                self._spark, *(partial(copy_view, view) for view in PROFILES.values())
            )
        self._folder.write_text(COMPLETION_MARKER, "")
        for path in self.other_editions():
            log.warning(
                "%s may hold values that are erased now, and must be removed", path
            )

    def read(self) -> DataFrame:
        """Return the unioned copies, still encrypted, with an ``erased`` flag for each row's sale."""
        spark, table_path = self._spark, self.tables.path
        return self._marked(
            read_views(lambda name: read_table(spark, table_path(name), SCHEMAS[name]))
        )

    def other_editions(self) -> list[str]:
        """Return the paths of other runs' copies in ``output``. Only their owner may delete them."""
        versions = (
            name for name in self._output.names() if name.startswith(_VERSION_PREFIX)
        )
        paths = ((self._output / name).path for name in versions)
        return [path for path in paths if path != self._folder.path]

    def _write_plan(
        self, erased_loads_df: DataFrame, steps: list[list[date]], staging_path: str
    ) -> None:
        erased_loads_df.sortWithinPartitions("partition_date").write.parquet(
            f"{staging_path}/erased_loads"
        )
        Folder(self._spark, staging_path).write_text(
            "steps.json", json.dumps(steps, default=str)
        )

    def _copy_step(self, df: DataFrame, dates: list[date], view: ViewProfile) -> None:
        in_step = (F.col("view_name") == view.name) & F.col("partition_date").isin(
            dates
        )
        masked_columns = {
            name: F.when(~F.col("erased"), F.col(name)) for name in PROTECTED_COLUMNS
        }
        masked_df = (
            self._marked(df.where(in_step), in_step)
            .withColumns(masked_columns)
            .select(*view.columns)
        )

        def write(staging_path: str) -> None:
            writer = masked_df.hint("rebalance", "partition_date").write.partitionBy(
                "partition_date"
            )
            writer.parquet(staging_path, mode="append")

        Folder(self._spark, self.tables.path(view.table)).publish(
            f"step={dates[0]}", write
        )

    def _marked(self, df: DataFrame, load_filter: Column | None = None) -> DataFrame:
        """Add the ``erased`` flag. Recent rows are always retained, so they bypass the join."""
        loads_df = read_parquet_paths(
            self._spark, [f"{self._folder.path}/plan/erased_loads"], _LOAD_SCHEMA
        )
        loads_df = (
            loads_df if load_filter is None else loads_df.where(load_filter)
        ).withColumn("erased", F.lit(True))
        is_recent = F.col("partition_date") >= self._recent_from
        return (
            lookup_join(df.where(~is_recent), loads_df, LOAD_KEY)
            .unionByName(df.where(is_recent), allowMissingColumns=True)
            .withColumn("erased", fill_null("erased", False))
        )
