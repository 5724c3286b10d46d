"""Decryption backfill and key rotation jobs over the full history of the sales views."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.naming import alias_columns
from trastienda.functions.text import fill_null
from trastienda.operators.batches import (
    group_dates_by_row_count,
    collect_distinct_dates,
)
from trastienda.sales.books import line_amount, total
from trastienda.sales.decryption import (
    has_decryption_failure,
    replace_with_plaintext,
    with_plaintext,
)
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import (
    PROFILES,
    PROTECTED_COLUMNS,
    EncryptionConfig,
    read_views,
)
from trastienda.sinks.batch_logs import BatchLog
from trastienda.sinks.dated_tables import read_table, replace_dates
from trastienda.sources.schemas import SCHEMAS
from trastienda.sources.tables import Tables
from trastienda.workspace import (
    materialize,
    materialize_split,
    run_concurrently,
    scratch_scope,
)

ROWS_PER_STEP = 1_000_000_000
NEXT_PROTECTION = EncryptionConfig("next")

_VIEW_DATE_KEY = ["view_name", "partition_date"]
_STACKED_SCHEMA = f"view_name string, {SCHEMAS['sales_view_a']}"
_PROGRESS_SCHEMA = "view_name string, partition_date date, input_rows bigint, quarantined_rows bigint, step int"


class HistoryRewriteJob(ABC):
    """Base class for jobs that rewrite the unioned views into ``output`` in batches of dates.

    Rows that fail decryption are written unchanged to ``quarantine``, with their ``failed_columns``.
    Each step overwrites its date partitions in every table before it is recorded in ``progress``,
    so a restart skips completed dates, and retrying an incomplete step is idempotent.
    """

    def __init__(self, spark: SparkSession, keys: KeyRing, output: str) -> None:
        self._spark = spark
        self._keys = keys
        self._output = output
        self._log = BatchLog(spark, f"{output}/progress")

    def run(
        self,
        rows: DataFrame,
        first: date | None = None,
        last: date | None = None,
        reprocess: bool = False,
        rows_per_step: int = ROWS_PER_STEP,
    ) -> None:
        """Process dates from ``first`` to ``last``, skipping completed ones unless ``reprocess``."""
        decryptor = Decryptor(self._keys)
        date_col = F.col("partition_date")
        completed_dates = (
            []
            if reprocess
            else collect_distinct_dates(self.progress(), "partition_date")
        )
        pending_df = rows.where(
            date_col.between(first or date_col, last or date_col)
            & ~date_col.isin(completed_dates)
        )
        with scratch_scope(self._spark):
            row_counts_df = materialize(
                pending_df.groupBy(*_VIEW_DATE_KEY).agg(
                    F.count("*").alias("input_rows")
                )
            )
            for dates in group_dates_by_row_count(
                row_counts_df, "partition_date", rows_per_step, F.col("input_rows")
            ):
                decrypted_df = with_plaintext(
                    rows.where(date_col.isin(dates)), decryptor
                )
                with scratch_scope(self._spark):
                    failed_df, valid_df = materialize_split(
                        self._convert(decrypted_df), has_decryption_failure()
                    )
                    self._write_step(
                        valid_df,
                        failed_df,
                        row_counts_df.where(date_col.isin(dates)),
                        dates,
                    )

    def progress(self) -> DataFrame:
        """Return ``input_rows`` and ``quarantined_rows`` for each view and completed date."""
        steps_df = self._log.read("counts", _PROGRESS_SCHEMA)
        last_step = F.max("step").over(Window.partitionBy("partition_date"))
        latest_df = steps_df.withColumn("is_last", F.col("step") == last_step).where(
            "is_last"
        )
        return latest_df.drop("step", "is_last")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, still encrypted."""
        schema = f"{_STACKED_SCHEMA}, failed_columns string"
        return read_table(self._spark, f"{self._output}/quarantine", schema)

    @abstractmethod
    def _convert(self, decrypted_df: DataFrame) -> DataFrame:
        """Transform decrypted rows into the form that is materialized for a step's writes."""

    @abstractmethod
    def _tables(self, valid_df: DataFrame) -> dict[str, DataFrame]:
        """Build the output tables from the valid converted rows, keyed by path."""

    def _write_step(
        self,
        valid_df: DataFrame,
        failed_df: DataFrame,
        row_counts_df: DataFrame,
        dates: list[date],
    ) -> None:
        tables = self._tables(valid_df)
        tables[f"{self._output}/quarantine"] = failed_df.drop("plain")
        overwrite_partitions = partial(
            replace_dates, column="partition_date", dates=dates
        )
        run_concurrently(
            self._spark,
            *(partial(overwrite_partitions, df, path) for path, df in tables.items()),
        )

        step = len(self._log.batches())
        combined_df = row_counts_df.unionByName(
            failed_df.select(*_VIEW_DATE_KEY, "failed_columns"),
            allowMissingColumns=True,
        )
        progress_df = combined_df.groupBy(*_VIEW_DATE_KEY).agg(
            F.sum("input_rows").alias("input_rows"),
            F.count_if(has_decryption_failure()).alias("quarantined_rows"),
            F.lit(step).alias("step"),
        )
        self._log.add(
            f"step-{step}", lambda folder: progress_df.write.parquet(f"{folder}/counts")
        )


class Backfill(HistoryRewriteJob):
    """Decrypts both views into a single deduplicated ``sales`` table."""

    def read(self) -> DataFrame:
        """Return the decrypted rows for all dates written so far."""
        schema = _STACKED_SCHEMA.replace(" binary", " string")
        return read_table(self._spark, f"{self._output}/sales", schema)

    def summary(self) -> DataFrame:
        """Return input counts alongside output table metrics for each view and date."""
        metrics = {
            "written_rows": F.count("*"),
            "distinct_documents": F.count_distinct("customer_document"),
            "amount": total(line_amount()),
        }
        metrics_df = self.read().groupBy(*_VIEW_DATE_KEY).agg(*alias_columns(metrics))
        joined_df = self.progress().join(metrics_df, _VIEW_DATE_KEY, "left")
        return joined_df.withColumns({name: fill_null(name, 0) for name in metrics})

    def _convert(self, decrypted_df: DataFrame) -> DataFrame:
        return decrypted_df.withColumns(
            {
                name: F.when(has_decryption_failure(), F.col(name))
                for name in PROTECTED_COLUMNS
            }
        )

    def _tables(self, valid_df: DataFrame) -> dict[str, DataFrame]:
        return {f"{self._output}/sales": replace_with_plaintext(valid_df).distinct()}


class KeyRotation(HistoryRewriteJob):
    """Copies both views, re-encrypting their customer columns with the ``new`` encryption config.

    Each value is decrypted and re-encrypted within one task, so no plaintext is shuffled or stored.
    The tables written to ``<output>/rotated`` are a drop-in replacement for the old views.
    """

    def __init__(
        self,
        spark: SparkSession,
        keys: KeyRing,
        output: str,
        new: EncryptionConfig = NEXT_PROTECTION,
    ) -> None:
        super().__init__(spark, keys, output)
        self._new = new
        self.new_decryptor = Decryptor(keys, dict.fromkeys(PROFILES, new))

    def read(self) -> DataFrame:
        """Return the union of the rotated views, still encrypted."""
        return read_views(
            lambda name: read_table(self._spark, self._path(name), SCHEMAS[name])
        )

    def _convert(self, decrypted_df: DataFrame) -> DataFrame:
        ciphertexts = {
            name: F.when(has_decryption_failure(), F.col(name)).otherwise(
                self._keys.encrypt(F.col(f"plain.{name}"), name, self._new)
            )
            for name in PROTECTED_COLUMNS
        }
        return decrypted_df.withColumns(ciphertexts).drop("plain")

    def _tables(self, valid_df: DataFrame) -> dict[str, DataFrame]:
        return {
            self._path(profile.table): valid_df.where(
                F.col("view_name") == name
            ).select(*profile.columns)
            for name, profile in PROFILES.items()
        }

    def _path(self, table: str) -> str:
        return Tables(self._spark, f"{self._output}/rotated").path(table)
