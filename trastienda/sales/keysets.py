"""Decryption of rows exported directly from a warehouse that encrypts with Tink keysets.

In that warehouse, a column key is a serialized *keyset*: a protobuf message with several AES-GCM
keys, so that values written before a key rotation stay readable. A ciphertext starts with a 5-byte
prefix that identifies its key, unless the key is "raw". :class:`KeysetRing` supports both forms and
is a drop-in replacement for :class:`KeyRing` in every sales job, so exports need no conversion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions import crypto
from trastienda.functions.text import translate_codes
from trastienda.sales.decryption import decrypt_rows
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import EncryptionConfig

# Tink wire format: protobuf field numbers, the supported key type, key statuses, and the
# ciphertext version byte for each output prefix type (TINK, LEGACY, RAW, CRUNCHY).
_KEYSET_PRIMARY_ID, _KEYSET_KEY = 1, 2
_KEY_DATA = 1
_KEY_STATUS = 2
_KEY_ID = 3
_KEY_OUTPUT = 4
_DATA_TYPE, _DATA_VALUE = 1, 2
_AES_GCM_SECRET_FIELD = 3
_AES_GCM_KEY_TYPE = b"type.googleapis.com/google.crypto.tink.AesGcmKey"
ENABLED = "enabled"
_STATUS_NAMES = {1: ENABLED, 2: "disabled", 3: "destroyed"}
_VERSION_BYTE_BY_PREFIX_TYPE = {1: b"\x01", 2: b"\x00", 3: b"", 4: b"\x00"}
_PREFIX_BYTES = 5


@dataclass(frozen=True, repr=False)
class KeysetKey:
    """A key in a keyset, with its ciphertext prefix (empty for raw keys).

    ``secret`` is only set for enabled AES-GCM keys.
    """

    key_id: int
    status: str
    is_primary: bool
    prefix: bytes
    secret: bytes | None


def list_keys(keyset: bytes) -> list[KeysetKey]:
    """Return all keys in a serialized keyset, regardless of status."""
    try:
        return list(_keys(keyset))
    except (KeyError, TypeError, OverflowError):
        raise ValueError("not a serialized keyset") from None


def parse_keyset(keyset: bytes) -> list[KeysetKey]:
    """Return the enabled AES-GCM keys in a serialized keyset, primary key first."""
    usable_keys = (key for key in list_keys(keyset) if key.secret)
    keys = sorted(usable_keys, key=lambda key: not key.is_primary)
    if not keys or not keys[0].is_primary:
        raise ValueError("the keyset's primary key is not an enabled AES-GCM key")
    return keys


class KeysetRing(KeyRing):
    """A key ring whose column keys are serialized Tink keysets."""

    def __init__(self, keys_df: DataFrame) -> None:
        super().__init__(keys_df)
        self._parsed: dict[EncryptionConfig, dict[str, list[KeysetKey]]] = {}

    def decrypt(self, column: str, config: EncryptionConfig) -> Column:
        """Decrypt with the key matching the ciphertext prefix, falling back to each raw key."""
        keys = self._keyset(column, config)
        candidates = attempts(self._keys.sparkSession, column, keys, config)
        return F.coalesce(*(plaintext for _, plaintext in candidates))

    def encrypt(
        self, plaintext: Column, column: str, config: EncryptionConfig
    ) -> Column:
        """Encrypt with the keyset's primary key."""
        primary_key = self._keyset(column, config)[0]
        secret = _secrets_subquery(self._keys.sparkSession, [primary_key])[0]
        ciphertext = crypto.encrypt(plaintext, secret, config.associated_data)
        return F.concat(F.lit(primary_key.prefix), ciphertext)

    def _keyset(self, column: str, config: EncryptionConfig) -> list[KeysetKey]:
        if config not in self._parsed:
            self.require_all(config)
            rows = self._rows(config.key_set, config.codes.values()).collect()
            self._parsed[config] = {
                row.code: parse_keyset(row.key_bytes) for row in rows
            }
        return self._parsed[config][config.codes[column]]


def key_id_from_prefix(column: str, keys: Sequence[KeysetKey]) -> Column:
    """Return the ID of the key in ``keys`` that matches the ciphertext prefix, or null."""
    return _lookup_by_prefix(column, keys, [key.key_id for key in keys]).cast("bigint")


def attempts(
    spark: SparkSession,
    column: str,
    keys: Sequence[KeysetKey],
    config: EncryptionConfig,
) -> list[tuple[Column, Column]]:
    """Return (key ID, plaintext bytes) for each candidate key; plaintext is null on failure."""
    secrets = _secrets_subquery(spark, keys)
    aad = config.associated_data
    matched_secret = F.get(
        secrets, _lookup_by_prefix(column, keys, range(len(keys))).cast("int")
    )
    payload = F.substr(column, F.lit(_PREFIX_BYTES + 1))
    return [
        (
            key_id_from_prefix(column, keys),
            crypto.decrypt(payload, matched_secret, aad),
        ),
        *(
            (F.lit(key.key_id), crypto.decrypt(F.col(column), secrets[index], aad))
            for index, key in enumerate(keys)
            if not key.prefix
        ),
    ]


def decrypt_exports(
    df: DataFrame, keysets_df: DataFrame, strict: bool = True
) -> DataFrame:
    """Decrypt the unioned exports with their keyset table and deduplicate the result."""
    decrypted_df = decrypt_rows(df, Decryptor(KeysetRing(keysets_df)), strict)
    return decrypted_df.select(
        "view_name", *decrypted_df.drop("view_name").columns
    ).distinct()


def _lookup_by_prefix(
    column: str, keys: Sequence[KeysetKey], values: Iterable[int]
) -> Column:
    mapping = {
        key.prefix.hex().upper(): value
        for key, value in zip(keys, values)
        if key.prefix
    }
    return translate_codes(
        F.hex(F.substring(column, 1, _PREFIX_BYTES)), mapping or {"": None}
    )


def _secrets_subquery(spark: SparkSession, keys: Sequence[KeysetKey]) -> Column:
    """Return the secrets as an array in a scalar subquery, to keep them out of the query plan."""
    secrets = pa.array([[key.secret for key in keys]], pa.list_(pa.binary()))
    return spark.createDataFrame(pa.table({"secrets": secrets})).scalar()


def _keys(keyset: bytes) -> Iterator[KeysetKey]:
    fields = list(_iter_protobuf_fields(keyset))
    primary_id = dict(fields).get(_KEYSET_PRIMARY_ID, 0)
    for key in (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _KEYSET_KEY
    ):
        key_data = dict(_iter_protobuf_fields(key.get(_KEY_DATA, b"")))
        key_id = key.get(_KEY_ID, 0)
        status = _STATUS_NAMES[key[_KEY_STATUS]]
        version_byte = _VERSION_BYTE_BY_PREFIX_TYPE[key[_KEY_OUTPUT]]
        is_usable = status == ENABLED and key_data[_DATA_TYPE] == _AES_GCM_KEY_TYPE
        secret = (
            dict(_iter_protobuf_fields(key_data[_DATA_VALUE]))[_AES_GCM_SECRET_FIELD]
            if is_usable
            else None
        )
        prefix = version_byte and version_byte + key_id.to_bytes(4, "big")
        yield KeysetKey(key_id, status, key_id == primary_id, prefix, secret)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for a protobuf message of varint and length-delimited fields."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else (byte & 0x7F) | read_varint(next(stream)) << 7

    try:
        for first_byte in stream:
            field_number, wire_type = divmod(read_varint(first_byte), 8)
            if wire_type not in (0, 2):
                raise ValueError("not a serialized keyset")
            value = read_varint(next(stream))
            yield field_number, (
                value if wire_type == 0 else bytes([next(stream) for _ in range(value)])
            )
    except StopIteration:
        raise ValueError("the keyset is cut short") from None
