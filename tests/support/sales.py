"""Sales test helpers: small encrypted views and a pure-Python reference for the sample views."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import cache
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.aes_gcm import aes_gcm_encrypt, unseal
from tests.support.rows import DAY, NOON, make_df
from trastienda.sales.keys import KeyRing
from trastienda.sales.views import union_views
from trastienda.sources.schemas import SALES_COLUMNS

ENCRYPTED_COLUMNS = [name for name, dtype in SALES_COLUMNS.items() if dtype == "binary"]
KEY_CODES = {
    "a": ["C_ID", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE"],
    "b": ["C_DOCUMENT", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE"],
    "next": ["C_ID", "C_NAME", "C_LAST_NAME", "C_EMAIL", "C_TELEPHONE", "C_TOKEN"],
}
Row = dict[str, Any]


def make_test_key(key_set: str, code: str) -> bytes:
    """Derive a deterministic test-only key. These keys protect no real data."""
    return hashlib.sha256(f"{key_set}/{code}".encode()).digest()


def make_key_rows() -> list[tuple[str, str, bytes]]:
    return [
        (name, code, make_test_key(name, code))
        for name in KEY_CODES
        for code in KEY_CODES[name]
    ]


def make_key_ring(spark: SparkSession) -> KeyRing:
    return KeyRing(make_df(spark, "column_keys", make_key_rows()))


def make_sales_row(code: str, view_name: str = "a", **columns: Any) -> Row:
    """Build a sale line item. Customer columns given as text are encrypted; bytes are kept as is."""
    row = {
        "view_name": view_name,
        "internal_code": code,
        "partition_date": DAY,
        "sale_date": NOON,
        "transaction_type": "VENTA",
        "customer_document_type": "DNI",
        "sale_store_code": "s1",
        "sku_code": "p1",
        "quantity": Decimal(1),
        "price": Decimal(10),
        **columns,
    }
    for name, key_code in zip(ENCRYPTED_COLUMNS, KEY_CODES[view_name]):
        if isinstance(row.get(name), str):
            key = make_test_key(view_name, key_code)
            row[name] = aes_gcm_encrypt(
                key, code if view_name == "a" else "1", row[name].encode()
            )
    return row


def make_sales_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    by_view = group_by_key(rows, lambda row: row["view_name"])
    return union_views(
        {name: make_df(spark, f"sales_view_{name}", by_view[name]) for name in "ab"}
    )


def group_by_key(
    items: Iterable[Any], key: Callable[[Any], Hashable]
) -> dict[Any, list[Any]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def min_non_null(candidates: Iterable[Any]) -> Any:
    return min((value for value in candidates if value is not None), default=None)


def trim_text(text: str) -> str:
    return text.strip("".join(map(chr, range(33))))


def sum_amounts(rows: Iterable[Row]) -> Decimal:
    priced_rows = (
        row for row in rows if row["quantity"] is not None and row["price"] is not None
    )
    return sum((row["quantity"] * row["price"] for row in priced_rows), Decimal(0))


@dataclass
class Sale:
    """The rows of a sale's latest load.

    Indexing by column returns the sale-level value: the minimum non-null value across the rows.
    """

    rows: list[Row]

    def __getitem__(self, column: str) -> Any:
        return min_non_null(row[column] for row in self.rows)

    @property
    def lines(self) -> list[Row]:
        dedup_columns = [
            name for name in SALES_COLUMNS if name not in ENCRYPTED_COLUMNS
        ]
        return list(
            {
                tuple(row[name] for name in dedup_columns): row for row in self.rows
            }.values()
        )

    @property
    def products(self) -> set[str]:
        return {row["sku_code"] for row in self.rows} - {None}

    def is_live(self, transaction_type: str | None = None) -> bool:
        return self["current_state"] != "ANULADO" and transaction_type in (
            None,
            self["transaction_type"],
        )


@cache
def sample_keys(folder: str) -> dict[tuple[str, str], bytes]:
    rows = pq.read_table(f"{folder}/column_keys.parquet").to_pylist()
    return {(row["key_set"], row["code"]): row["key_bytes"] for row in rows}


@cache
def plain_rows(folder: str, only_documents: bool = False) -> list[Row]:
    """Return all rows of both views, decrypted and with DNI numbers zero-padded.

    Each row also gets ``raw`` (the unmodified plaintexts), ``verdicts`` (the decryption status of
    each value) and the normalized ``customer``, ``email`` and ``phone``.
    """
    null_overrides = dict.fromkeys(ENCRYPTED_COLUMNS[1:] if only_documents else [])
    return [
        _decrypt_row(
            {"view_name": name, "source_system": None, **row, **null_overrides},
            sample_keys(folder),
        )
        for name in "ab"
        for row in pq.read_table(f"{folder}/sales_view_{name}.parquet").to_pylist()
    ]


@cache
def plain_sales(folder: str, only_documents: bool = False) -> list[Sale]:
    all_rows = plain_rows(folder, only_documents)
    rows_by_sale = group_by_key(
        all_rows, lambda row: (row["view_name"], row["internal_code"])
    )
    loads = (
        group_by_key(rows, lambda row: row["partition_date"])
        for rows in rows_by_sale.values()
    )
    return [Sale(by_date[max(by_date)]) for by_date in loads]


def _decrypt_row(row: Row, keys: dict[tuple[str, str], bytes]) -> Row:
    view_name, row["verdicts"] = row["view_name"], {}
    aad = row["internal_code"] if view_name == "a" else "1"
    for name, code in zip(ENCRYPTED_COLUMNS, KEY_CODES[view_name]):
        row["verdicts"][name], row[name] = _judged(
            keys[view_name, code], aad, row[name]
        )
    row["raw"] = [row[name] for name in ENCRYPTED_COLUMNS]
    document = row["customer_document"]
    document_type = row["customer_document_type"]
    if document_type == "DNI" and document is not None and len(document) < 8:
        row["customer_document"] = trim_text(document).rjust(8, "0")
    is_identified = document_type is not None and trim_text(document or "")
    row["customer"] = (
        f"{document_type}:{trim_text(row['customer_document'])}"
        if is_identified
        else None
    )
    for contact in ("email", "phone"):
        row[contact] = trim_text(row[f"customer_{contact}"] or "").lower() or None
    return row


def _judged(key: bytes, aad: str, ciphertext: bytes | None) -> tuple[str, str | None]:
    if ciphertext is None:
        return "null", None
    plaintext = unseal(key, aad, ciphertext)
    try:
        return ("failed", None) if plaintext is None else ("good", plaintext.decode())
    except UnicodeDecodeError:
        return "not_text", None
