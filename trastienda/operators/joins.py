"""Skew-tolerant joins that distribute hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import fill_null
from trastienda.workspace import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
_BYTES_PER_HASH_ENTRY = 48
_MAX_SALTS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions of ``df``. It splits only when both sides come directly from a shuffle and no
    later step relies on the join's partitioning, which does not hold next to an aggregation on the
    same keys. Adding a hash of the keys as an extra join key gives the join its own shuffles.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` without broadcasting, for when both sides grow with the input.

    Spark decides to broadcast based on compressed size, and rows of repeated IDs are many times
    larger once collected on the driver. A sort-merge join stays on the executors and can spill, and
    AQE still splits its skewed partitions.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join`, explicitly salting the hot keys of ``df``.

    AQE detects skew by byte size, and narrow rows that repeat one key compress too well to trigger
    it. Instead, one extra bounded-memory pass over ``df``, which should be cheap to read, finds every
    key larger than an average partition. Lookup rows for those keys are replicated to every salt.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    key_hash = F.hash(*keys).alias("route")
    (hot_key_hashes,) = (
        df.select(key_hash).freqItems(["route"], support=1 / num_salts).first()
    )
    salts_per_key = F.when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), salts_per_key))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def build_prefilter(
    keys_df: DataFrame, column: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-shuffle filter that drops rows whose string ``column`` is not in ``keys_df``.

    The size of the keys is estimated first. If they are too large to broadcast the filter is a
    no-op, so use it only before a join that discards the unmatched rows anyway.
    """
    key_values = keys_df.select(column)
    estimated_bytes = (
        key_values.agg(F.sum(F.octet_length(column) + _BYTES_PER_HASH_ENTRY)).first()[0]
        or 0
    )
    if estimated_bytes > limit_bytes:
        return lambda df: df
    return lambda df: df.join(F.broadcast(key_values), column, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Run an inner join for keys that have many rows on *both* sides.

    Such a key has a small input and a large output, so splitting by input size does not help.
    Its left rows are hashed into tiles of about ``tile_rows``, and its right rows are replicated
    to every tile. ``left`` is read more than once and should be materialized.
    """
    hot_keys = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .where(F.col("_tiles") > 1)
    )
    num_tiles = fill_null("_tiles", 1)
    tiled = lookup_join(left, hot_keys, keys).withColumn(
        "_tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated = lookup_join(right, hot_keys, keys).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
    )
    join_keys = [*keys, "_tile"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tiled, replicated = (
        side.drop("_tiles").repartition(num_partitions, *join_keys)
        for side in (tiled, replicated)
    )
    return tiled.join(replicated, join_keys).drop("_tile")
