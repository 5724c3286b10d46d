"""Shared inputs and defaults for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from trastienda.directory.exports import DirectoryExports
from trastienda.orders.lists import accepted_requests
from trastienda.orders.reconciliation import OrderRecords
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import PROFILES, read_views, union_views
from trastienda.sources.tables import Tables, ensure_parallelism
from trastienda.workspace import new_scratch_path

# Default extract date, and default cutoff timestamp separating past from future.
DEFAULT_DAY = date(2025, 5, 5)
DEFAULT_CUTOFF = datetime(2025, 5, 5)


class Inputs(Tables):
    """A directory of tables, with accessors that build the inputs the library's functions expect."""

    def order_records(self) -> OrderRecords:
        return OrderRecords(
            self["tenant_settings"], self["order_responses"], self["payment_responses"]
        )

    def order_requests(self) -> DataFrame:
        """Return the order requests of known tenants."""
        return accepted_requests(self["request_lines"], self["tenant_settings"])

    def sales_rows(self) -> DataFrame:
        """Return the union of the sales views."""
        return read_views(lambda name: self[name])

    def sales_rows_to_decrypt(self) -> DataFrame:
        """Return the union of the sales views, partitioned to use all cores even for small inputs."""
        return read_views(lambda name: ensure_parallelism(self[name]))

    def warehouse_rows(self) -> DataFrame:
        """Return the union of the warehouse exports, partitioned like :meth:`sales_rows_to_decrypt`."""
        return union_views(
            {
                name: ensure_parallelism(self[f"warehouse_sales_{name}"])
                for name in PROFILES
            }
        )

    def keysets(self) -> DataFrame:
        """Return the warehouse keysets, renamed to match the key table schema."""
        return self["warehouse_keysets"].withColumnRenamed("keyset_bytes", "key_bytes")

    def keys(self) -> KeyRing:
        return KeyRing(self["column_keys"])

    def decryptor(self) -> Decryptor:
        return Decryptor(self.keys())

    def exports(self) -> DirectoryExports:
        return DirectoryExports(self["directory_pages"], self["memberships"])

    def destination(self, output: str | None) -> str:
        """Return ``output`` if given, otherwise a new scratch path."""
        return output or new_scratch_path(self.spark, "output")

    def report_run(self, output: str | None) -> tuple[str, datetime]:
        """Return the output directory and the current time for a report run."""
        return self.destination(output), datetime.now()
