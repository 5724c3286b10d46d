"""Sales view profiles: the table, columns and encryption settings of each view."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.sources.schemas import SALES_COLUMNS

# Maps each encrypted column to its key code.
KEY_CODES = {
    "customer_document": "C_ID",
    "customer_name": "C_NAME",
    "customer_last_name": "C_LAST_NAME",
    "customer_email": "C_EMAIL",
    "customer_phone": "C_TELEPHONE",
}
PROTECTED_COLUMNS = tuple(KEY_CODES)
UNENCRYPTED_COLUMNS = tuple(name for name in SALES_COLUMNS if name not in KEY_CODES)


@dataclass(frozen=True)
class EncryptionConfig:
    """Encryption settings for the customer columns.

    The associated data (AAD) is the row's ``internal_code``, unless ``associated_text`` is set.
    """

    key_set: str
    document_code: str = KEY_CODES["customer_document"]
    associated_text: str | None = None

    @property
    def codes(self) -> dict[str, str]:
        """The key code for each protected column."""
        return {**KEY_CODES, "customer_document": self.document_code}

    @property
    def associated_data(self) -> Column:
        static_aad = self.associated_text
        return F.col("internal_code") if static_aad is None else F.lit(static_aad)


@dataclass(frozen=True)
class ViewProfile:
    """A sales view's table name, columns (in extract order) and encryption settings."""

    name: str
    table: str
    columns: tuple[str, ...]
    protection: EncryptionConfig


PROFILES = {
    "a": ViewProfile("a", "sales_view_a", tuple(SALES_COLUMNS), EncryptionConfig("a")),
    "b": ViewProfile(
        "b",
        "sales_view_b",
        tuple(name for name in SALES_COLUMNS if name != "source_system"),
        EncryptionConfig("b", document_code="C_DOCUMENT", associated_text="1"),
    ),
}


def get_profile(name: str) -> ViewProfile:
    """Return the profile with the given name, or raise ``ValueError`` if it is unknown."""
    if name not in PROFILES:
        raise ValueError(
            f"unknown sales profile {name!r}; known are {', '.join(PROFILES)}"
        )
    return PROFILES[name]


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union views keyed by profile name into one DataFrame with a ``view_name`` column."""
    tagged_dfs = (df.withColumn("view_name", F.lit(name)) for name, df in views.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def read_views(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Read and union the views of all profiles."""
    return union_views(
        {name: read_table(profile.table) for name, profile in PROFILES.items()}
    )
