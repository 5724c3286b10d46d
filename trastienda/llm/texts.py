"""Text cleaning and deduplication keys shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def hash_text(column: Column | str) -> Column:
    """Return a 128-bit hash of :func:`clean_text`, so duplicate texts are processed only once."""
    return F.unhex(F.substring(F.sha2(clean_text(column), 256), 1, 32))


def with_text_key(documents_df: DataFrame) -> DataFrame:
    """Add the text hash as ``key``, nesting the input columns in ``row`` to avoid name clashes."""
    return documents_df.select(
        hash_text("text").alias("key"), F.struct("*").alias("row")
    )
