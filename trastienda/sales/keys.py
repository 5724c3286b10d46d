"""Access to the encryption key table.

Keys are passed to executors as scalar subqueries, never as literals, so they do not appear in
query plans, logs or error messages.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions import crypto
from trastienda.sales.views import PROFILES, EncryptionConfig


class KeyRing:
    """Cryptographic operations backed by a table of ``key_set``, ``code`` and ``key_bytes``."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df
        self._checked: set[tuple[str, str]] = set()

    def require(self, key_set: str, codes: Collection[str]) -> None:
        """Raise unless each code has exactly one key, so that no rows are dropped or duplicated."""
        if all((key_set, code) in self._checked for code in codes):
            return
        counts = dict(self._rows(key_set, codes).groupBy("code").count().collect())
        errors = [
            f"{code} has {counts.get(code, 0)}"
            for code in codes
            if counts.get(code) != 1
        ]
        if errors:
            raise ValueError(
                f"key set {key_set!r} needs one key per code: {', '.join(errors)}"
            )
        self._checked.update((key_set, code) for code in codes)

    def require_all(self, config: EncryptionConfig) -> None:
        """Validate the keys of all five protected columns with :meth:`require`."""
        self.require(config.key_set, config.codes.values())

    def decrypt(self, column: str, config: EncryptionConfig) -> Column:
        """Decrypt a protected column to bytes, returning null where authentication fails."""
        key = self._column_key(column, config)
        return crypto.decrypt(F.col(column), key, config.associated_data)

    def encrypt(
        self, plaintext: Column, column: str, config: EncryptionConfig
    ) -> Column:
        """Encrypt ``plaintext`` for storage in the protected ``column``."""
        key = self._column_key(column, config)
        return crypto.encrypt(plaintext, key, config.associated_data)

    def pseudonym(self, text: Column, key_set: str, code: str) -> Column:
        """Return the HMAC-SHA256 of ``text``, a deterministic token that requires the key to compute."""
        self.require(key_set, [code])
        pads_df = self._rows(key_set, [code]).select(
            crypto.hmac_pads(F.col("key_bytes"))
        )
        return crypto.hmac_sha256(text, pads_df.scalar())

    def _column_key(self, column: str, config: EncryptionConfig) -> Column:
        self.require_all(config)
        return self._key(config.key_set, config.codes[column], [*config.codes.values()])

    def _key(self, key_set: str, code: str, all_codes: Sequence[str]) -> Column:
        """Return the key for ``code`` from a subquery shared by ``all_codes``, which Spark runs once."""
        key_exprs = (
            F.max(F.when(F.col("code") == key_code, F.col("key_bytes")))
            for key_code in all_codes
        )
        # Coalesce to one partition to avoid a shuffle, which would write the keys to disk.
        key_array_df = (
            self._rows(key_set, all_codes).coalesce(1).agg(F.array(*key_exprs))
        )
        return key_array_df.scalar()[all_codes.index(code)]

    def _rows(self, key_set: str, codes: Collection[str]) -> DataFrame:
        is_requested = (F.col("key_set") == key_set) & F.col("code").isin(*codes)
        return self._keys.where(is_requested & F.isnotnull("key_bytes"))


class Decryptor:
    """Decrypts unioned views, selecting each row's encryption config by its ``view_name``."""

    def __init__(
        self, keys: KeyRing, configs: Mapping[str, EncryptionConfig] | None = None
    ) -> None:
        self._keys = keys
        self._protections = configs or {
            name: profile.protection for name, profile in PROFILES.items()
        }
        for config in self._protections.values():
            keys.require_all(config)

    def plain_bytes(self, column: str) -> Column:
        """Decrypt ``column`` to bytes, returning null if the value is null or fails authentication."""
        view_name = F.col("view_name")
        plaintext = F.raise_error(
            F.concat(F.lit("no keys are set for the sales view "), view_name)
        )
        for name, config in self._protections.items():
            plaintext = F.when(
                view_name == name, self._keys.decrypt(column, config)
            ).otherwise(plaintext)
        return plaintext

    def text(self, column: str) -> Column:
        """Decrypt ``column`` to a string.

        Returns null if the value is null, fails authentication or is not valid UTF-8.
        """
        return crypto.try_decode_utf8(self.plain_bytes(column))
