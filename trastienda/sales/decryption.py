"""Decrypt sales rows and detect decryption failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.crypto import NONCE_BYTES, TAG_BYTES
from trastienda.functions.text import trim
from trastienda.operators.projection import compute_once
from trastienda.sales.keys import Decryptor
from trastienda.sales.views import PROTECTED_COLUMNS

# Document type and number of digits of the national ID.
NATIONAL_ID_TYPE = "DNI"
NATIONAL_ID_LENGTH = 8


def pad_document(document: Column, document_type: Column) -> Column:
    """Left-pad short national IDs with zeros. Other documents are unchanged."""
    is_short = (document_type == NATIONAL_ID_TYPE) & (
        F.length(document) < NATIONAL_ID_LENGTH
    )
    return F.when(is_short, F.lpad(trim(document), NATIONAL_ID_LENGTH, "0")).otherwise(
        document
    )


def with_plaintext(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Add a ``plain`` struct of decrypted columns and a comma-separated ``failed_columns`` list."""
    plaintext = F.struct(
        *(decryptor.text(name).alias(name) for name in PROTECTED_COLUMNS)
    )
    failures = (
        F.when(F.isnotnull(name) & F.isnull(f"plain.{name}"), name)
        for name in PROTECTED_COLUMNS
    )
    return compute_once(df, plain=plaintext).withColumn(
        "failed_columns", F.concat_ws(",", *failures)
    )


def has_decryption_failure() -> Column:
    """Return a predicate matching :func:`with_plaintext` rows in which a value failed decryption."""
    return F.col("failed_columns") != ""


def replace_with_plaintext(decrypted_df: DataFrame) -> DataFrame:
    """Replace the encrypted columns with their plaintext and pad the customer document."""
    plaintexts = {name: F.col(f"plain.{name}") for name in PROTECTED_COLUMNS}
    plaintexts["customer_document"] = pad_document(
        plaintexts["customer_document"], F.col("customer_document_type")
    )
    return decrypted_df.withColumns(plaintexts).drop("plain", "failed_columns")


def decrypt_rows(df: DataFrame, decryptor: Decryptor, strict: bool = True) -> DataFrame:
    """Decrypt the customer columns to strings.

    A value that cannot be decrypted fails the job if ``strict``, and otherwise becomes null.
    Encryption is non-deterministic, so rows can only be deduplicated after this step.
    """
    decrypted_df = with_plaintext(df, decryptor)
    if strict:
        error_message = F.format_string(
            "cannot decrypt %s of %s", "failed_columns", "internal_code"
        )
        decrypted_df = decrypted_df.where(
            F.assert_true(~has_decryption_failure(), error_message).isNull()
        )
    return replace_with_plaintext(decrypted_df)


def audit_decryption(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    """Count null, failed, non-UTF-8 and valid values by view, date and column.

    Values are counted in the task that decrypts them, so no plaintext is shuffled or stored.
    """
    utf8_flags = {
        f"{name}_is_text": F.is_valid_utf8(decryptor.plain_bytes(name).cast("string"))
        for name in PROTECTED_COLUMNS
    }

    def count_outcomes(name: str) -> Column:
        non_null_count = F.count(name)
        authenticated_count = F.count(f"{name}_is_text")
        valid_count = F.count_if(f"{name}_is_text")
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - non_null_count).alias("null_values"),
            (non_null_count - authenticated_count).alias("failed_values"),
            (authenticated_count - valid_count).alias("not_text_values"),
            valid_count.alias("good_values"),
        )

    return (
        compute_once(df, **utf8_flags)
        .groupBy("view_name", "partition_date")
        .agg(F.array(*map(count_outcomes, PROTECTED_COLUMNS)).alias("tallies"))
        .select("view_name", "partition_date", F.inline("tallies"))
    )


def audit_nonces(df: DataFrame) -> DataFrame:
    """Count distinct and reused nonces per view and column, and therefore per key.

    Encrypting different values with the same key and nonce leaks plaintext and allows tag forgery.
    Duplicates of the same ciphertext are harmless and count once. This check requires no keys.
    """
    ciphertext = F.col("sealed")
    is_reused = F.col("ciphertexts") > 1
    return (
        df.unpivot("view_name", list(PROTECTED_COLUMNS), "column_name", "sealed")
        .where(F.length(ciphertext) >= NONCE_BYTES + TAG_BYTES)
        .groupBy("view_name", "column_name", F.substring(ciphertext, 1, NONCE_BYTES))
        .agg(F.count_distinct(ciphertext).alias("ciphertexts"))
        .groupBy("view_name", "column_name")
        .agg(
            F.count("*").alias("nonce_count"),
            F.count_if(is_reused).alias("reused_nonces"),
            F.sum(F.when(is_reused, F.col("ciphertexts")).otherwise(0)).alias(
                "exposed_values"
            ),
        )
    )
