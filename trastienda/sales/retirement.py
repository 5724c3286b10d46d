"""Key usage report: which warehouse encryption keys the exported sales still depend on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.sales.keysets import (
    ENABLED,
    KeysetKey,
    attempts,
    list_keys,
    key_id_from_prefix,
)
from trastienda.sales.views import PROFILES, ViewProfile

_KEY_ID_COLUMNS = ["key_set", "code", "key_id"]
_KEY_LISTING_SCHEMA = (
    "key_set string, code string, key_id bigint, key_status string, is_primary boolean"
)

Keysets = dict[tuple[str, str], list[KeysetKey]]


def key_usage(df: DataFrame, keysets_df: DataFrame) -> DataFrame:
    """Return one row per key in each keyset, with its usage across the unioned exports in ``df``.

    ``opened_values`` counts the values that the key decrypts, and ``last_used_on`` is their latest
    load date. ``locked_values`` counts the values whose prefix matches a key that is no longer
    enabled and that no other key decrypts. A key is ``retirable`` if it is enabled, is not the
    primary key and decrypts no values.

    Values are counted in the task that decrypts them, so plaintext is never shuffled or stored.
    """
    keysets = {
        (row.key_set, row.code): list_keys(row.key_bytes)
        for row in keysets_df.collect()
    }
    key_rows = [
        (*name, k.key_id, k.status, k.is_primary)
        for name in keysets
        for k in keysets[name]
    ]
    outcomes_df = reduce(
        DataFrame.union, (_outcomes(df, view, keysets) for view in PROFILES.values())
    )

    is_decrypted = F.size("opened_by") > 0
    key_ids = F.when(is_decrypted, F.col("opened_by")).otherwise(F.array("closed_key"))
    usage_df = (
        outcomes_df.withColumn("key_id", F.explode(key_ids))
        .groupBy(*_KEY_ID_COLUMNS)
        .agg(
            F.count_if(is_decrypted).alias("opened_values"),
            F.max(F.when(is_decrypted, F.col("partition_date"))).alias("last_used_on"),
            F.count_if(~is_decrypted).alias("locked_values"),
        )
    )
    is_enabled_non_primary = (F.col("key_status") == ENABLED) & ~F.col("is_primary")
    return (
        df.sparkSession.createDataFrame(key_rows, _KEY_LISTING_SCHEMA)
        .join(usage_df, _KEY_ID_COLUMNS, "left")
        .withColumns(
            {name: fill_null(name, 0) for name in ("opened_values", "locked_values")}
        )
        .withColumn("retirable", is_enabled_non_primary & (F.col("opened_values") == 0))
    )


def _outcomes(df: DataFrame, profile: ViewProfile, keysets: Keysets) -> DataFrame:
    """Return the decryption outcome of each protected value in one view.

    ``opened_by`` lists the IDs of the keys that decrypt the value. ``closed_key`` is the ID of the
    disabled or destroyed key that matches its prefix, if any.
    """
    config = profile.protection

    def build_outcome(column: str, code: str) -> Column:
        keys = keysets.get((config.key_set, code), [])
        candidates = attempts(
            df.sparkSession, column, [k for k in keys if k.secret], config
        )
        key_ids = F.array(
            *(F.when(plaintext.isNotNull(), key_id) for key_id, plaintext in candidates)
        )
        return F.struct(
            F.lit(config.key_set).alias("key_set"),
            F.lit(code).alias("code"),
            F.array_compact(key_ids).alias("opened_by"),
            key_id_from_prefix(
                column, [key for key in keys if key.status != ENABLED]
            ).alias("closed_key"),
        )

    outcomes = F.array(
        *(build_outcome(column, code) for column, code in config.codes.items())
    )
    return df.where(F.col("view_name") == profile.name).select(
        "partition_date", F.inline(outcomes)
    )
