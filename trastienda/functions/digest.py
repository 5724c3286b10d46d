"""Compact hash digests of wide rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_high", "digest_low")


def row_digest(columns: Iterable[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns``, split over two columns, for row equality checks.

    The probability of any collision among 10^12 distinct rows is about 10^-15.
    """
    # Spark's hash functions skip nulls, so a bitmask of the null columns is hashed as well.
    quoted_names = [f"`{name}`" for name in columns]
    null_bits = [
        f"if({name} IS NULL, {1 << i % 63}L, 0L)" for i, name in enumerate(quoted_names)
    ]
    null_masks = [
        " + ".join(null_bits[start : start + 63])
        for start in range(0, len(null_bits), 63)
    ]
    hash_args = ", ".join(quoted_names + null_masks)
    return {name: F.expr(f"xxhash64('{name}', {hash_args})") for name in DIGEST_COLUMNS}
