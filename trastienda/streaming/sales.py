"""Decrypt and deduplicate sales loads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.digest import DIGEST_COLUMNS, row_digest
from trastienda.sales.extract import decrypt_view
from trastienda.sales.keys import KeyRing
from trastienda.sales.views import get_profile
from trastienda.sinks.dated_tables import read_table, replace_partitions
from trastienda.sources.schemas import SCHEMAS
from trastienda.sources.tables import ensure_parallelism
from trastienda.streaming.job import StreamJob
from trastienda.streaming.ledger import DeduplicationStore

_RECORD_KEY_COLUMNS = ("partition_date", "internal_code")


class SalesExtractStream(StreamJob):
    """Appends each distinct decrypted row of a view to the ``extract`` table exactly once.

    Duplicates are detected even if their ciphertext differs. Values that cannot be decrypted become
    null, so one corrupt row cannot block the stream.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: KeyRing, profile: str = "a"
    ) -> None:
        super().__init__(spark, folder)
        self._keys = keys
        self._profile = get_profile(profile)
        self._path = f"{folder}/extract"
        self._ledger = DeduplicationStore(
            spark, f"{folder}/seen", *_RECORD_KEY_COLUMNS, DIGEST_COLUMNS
        )
        self.inputs = (self._profile.table,)
        keys.require_all(self._profile.protection)

    def read(self) -> DataFrame:
        schema = SCHEMAS[self._profile.table].replace(" binary", " string")
        return read_table(self._spark, self._path, schema)

    def _prepare(self, view: DataFrame) -> DataFrame:
        return view

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        decrypted = decrypt_view(
            ensure_parallelism(batch), self._keys, self._profile, strict=False
        )
        hashed = decrypted.withColumns(row_digest(decrypted.columns))
        new_rows = self._ledger.admit(
            hashed, batch_id, kept=[*_RECORD_KEY_COLUMNS, *DIGEST_COLUMNS]
        ).new
        output = new_rows.select(*decrypted.columns, F.lit(batch_id).alias("batch_id"))
        partition_columns = ["partition_date", "batch_id"]
        replace_partitions(
            output.hint("rebalance", "partition_date"), self._path, partition_columns
        )
