"""Persisted account history (SCD Type 2) tracking joiners, movers, leavers and disabled users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.directory.exports import parse_directory_users
from trastienda.filesystem import Folder
from trastienda.operators.batches import collect_distinct_dates
from trastienda.sinks.batch_logs import Batch, BatchLog
from trastienda.workspace import materialize, read_parquet_paths

TRACKED_COLUMNS = ("user_principal_name", "department", "job_title", "account_enabled")

_HISTORY_SCHEMA = (
    "user_id string, valid_from date, valid_to date, user_principal_name string,"
    " department string, job_title string, account_enabled boolean, end_reason string"
)


class AccountHistory:
    """SCD Type 2 table with one row per user and period of unchanged tracked columns.

    Each merge writes the rows it closed and the rows currently open. Previously closed rows are
    never rewritten, so the cost of a merge depends on the size of one export, not of the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._log = BatchLog(spark, path)

    def merge_new(self, pages: DataFrame) -> None:
        """Merge snapshots newer than the last one merged, oldest first, skipping any with no users."""
        batches = self._log.batches()
        if batches:
            pages = pages.where(
                F.col("snapshot_date") > date.fromisoformat(batches[-1].name)
            )
        users = materialize(parse_directory_users(pages, *TRACKED_COLUMNS).fillna(""))
        for snapshot_date in collect_distinct_dates(users, "snapshot_date"):
            self._merge(
                snapshot_date, users.where(F.col("snapshot_date") == snapshot_date)
            )

    def read(self) -> DataFrame:
        """Return the history as of the last completed merge."""
        batches = self._log.batches()
        return self._rows(batches, "closed").union(self._rows(batches[-1:], "open"))

    def _merge(self, snapshot_date: date, users: DataFrame) -> None:
        tracked_values = F.struct(*TRACKED_COLUMNS)
        open_rows = self._rows(self._log.batches()[-1:], "open")
        joined = open_rows.select(
            "user_id", "valid_from", tracked_values.alias("old")
        ).join(users.select("user_id", tracked_values.alias("new")), "user_id", "full")
        old, new = F.col("old"), F.col("new")
        is_unchanged = old.eqNullSafe(new)
        states = F.array(
            F.when(old.isNotNull() & ~is_unchanged, "closed"),
            F.when(new.isNotNull(), "open"),
        )
        is_closed = F.col("state") == "closed"
        rows = joined.withColumn("state", F.explode(F.array_compact(states))).select(
            "user_id",
            F.when(is_closed | is_unchanged, F.col("valid_from"))
            .otherwise(snapshot_date)
            .alias("valid_from"),
            F.when(is_closed, snapshot_date).alias("valid_to"),
            *(
                F.when(is_closed, old).otherwise(new)[name].alias(name)
                for name in TRACKED_COLUMNS
            ),
            F.when(is_closed & new.isNull(), "left")
            .when(is_closed, "changed")
            .alias("end_reason"),
            "state",
        )
        writer = rows.write.partitionBy("state")
        self._log.add(
            snapshot_date.isoformat(), lambda folder: writer.parquet(f"{folder}/rows")
        )

    def _rows(self, batches: list[Batch], state: str) -> DataFrame:
        paths = (f"{batch.path}/rows/state={state}" for batch in batches)
        existing_paths = [path for path in paths if Folder(self._spark, path).exists()]
        return read_parquet_paths(self._spark, existing_paths, _HISTORY_SCHEMA)
