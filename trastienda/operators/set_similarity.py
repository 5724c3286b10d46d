"""Exact Jaccard self-join by prefix filtering (Bayardo, Ma and Srikant, 2007).

With tokens sorted by ascending frequency, two similar sets must share a token within a short
prefix. Small sets often have no rare tokens, so they must share several prefix tokens (Wang, Li
and Feng, 2012). Only these candidate pairs are compared, and identical sets are deduplicated
first, so a very frequent token or set does not cause a quadratic search.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join, tiled_join
from trastienda.workspace import materialize

_SMALL_SET_SIZE = 16
_SMALL_SET_SIGNATURE_DEPTH = 4


def find_similar_owners(
    owner_tokens: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose token sets have a Jaccard similarity >= ``threshold``.

    ``owner_tokens`` has the columns ``owner`` and ``token``. Owners with fewer than ``min_size``
    tokens are excluded. The result has ``first_owner`` < ``second_owner``, ``shared_count`` and
    ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    owner_sets = materialize(
        _build_token_sets(materialize(owner_tokens.distinct()), threshold, min_size)
    )
    sets = materialize(
        owner_sets.groupBy("set_id", "tokens").agg(F.count("*").alias("owners"))
    )
    self_pairs = sets.where(F.col("owners") > 1).select(
        "set_id", "set_id", F.size("tokens"), F.lit(1.0)
    )
    pairs = _find_similar_sets(sets, threshold, min_size).union(self_pairs)

    for side in ("short", "long"):
        owners = owner_sets.select("set_id", "owner").toDF(
            f"{side}_id", f"{side}_owner"
        )
        pairs = tiled_join(owners, pairs, [f"{side}_id"])
    owner_columns = ("short_owner", "long_owner")
    return pairs.where("short_id != long_id OR short_owner < long_owner").select(
        F.least(*owner_columns).alias("first_owner"),
        F.greatest(*owner_columns).alias("second_owner"),
        "shared_count",
        "similarity",
    )


def _build_token_sets(
    owner_tokens: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Collect ``tokens`` by ascending frequency for each owner that passes the size filters."""
    size = F.col("size")
    sizes = (
        owner_tokens.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .where(size >= min_size)
    )
    owners = sizes.where(~size.isin(_find_unmatchable_sizes(sizes, threshold))).select(
        "owner"
    )
    token_counts = owner_tokens.groupBy("token").count()
    return (
        lookup_join(
            lookup_join(owner_tokens, owners, ["owner"], "left_semi"),
            token_counts,
            ["token"],
            "inner",
        )
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
        .withColumn("set_id", F.unhex(F.sha2(F.to_json("tokens"), 256)))
    )


def _find_unmatchable_sizes(sizes: DataFrame, threshold: Fraction) -> list[int]:
    """Return the set sizes that are too far from any other set's size to meet ``threshold``.

    Excluding them avoids aggregating a single huge set into an array. ``n`` rows have fewer than
    ``sqrt(2n)`` distinct sizes, which bounds the data collected to the driver.
    """
    owner_counts = dict(sizes.groupBy("size").count().collect())
    compatible_pairs = (
        pair
        for pair in pairwise(sorted(owner_counts))
        if pair[0] >= threshold * pair[1]
    )
    matchable_sizes = set(chain.from_iterable(compatible_pairs))
    return [
        size
        for size, count in owner_counts.items()
        if count == 1 and size not in matchable_sizes
    ]


def _find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return pairs of distinct sets that meet ``threshold``.

    The result has ``short_id``, ``long_id``, ``shared_count`` and ``similarity``.
    """
    size = F.size("tokens")
    small_set_depth = min(
        _SMALL_SET_SIGNATURE_DEPTH, math.ceil(threshold * max(min_size, 1))
    )

    def signature_depth(shorter_size: Column) -> Column:
        return F.when(shorter_size <= _SMALL_SET_SIZE, small_set_depth).otherwise(1)

    # Minimum overlap required with a longer (or equal-sized) set, and with a shorter (or equal) one.
    min_overlap_longer = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    min_overlap_shorter = _ceil_fraction(size, threshold)
    short_signatures = _build_signatures(
        sets, "short", size - min_overlap_longer, F.array(signature_depth(size))
    )
    depths = F.array_distinct(
        F.array(signature_depth(min_overlap_shorter), signature_depth(size))
    )
    long_signatures = _build_signatures(
        sets, "long", size - min_overlap_shorter, depths
    )
    candidates = (
        tiled_join(short_signatures, long_signatures, ["signature"])
        .where("(short_size, short_id) < (long_size, long_id)")
        .where(F.col("short_size") >= _ceil_fraction(F.col("long_size"), threshold))
        .select("short_id", "long_id")
        .distinct()
    )
    for side in ("short", "long"):
        tokens = sets.select("set_id", "tokens").toDF(f"{side}_id", side)
        candidates = lookup_join(candidates, tokens, [f"{side}_id"], "inner")
    overlap = F.size(F.array_intersect("short", "long"))
    union_size = F.size("short") + F.size("long") - overlap
    return candidates.where(overlap >= _ceil_fraction(union_size, threshold)).select(
        "short_id",
        "long_id",
        overlap.alias("shared_count"),
        (overlap / union_size).alias("similarity"),
    )


def _build_signatures(
    sets: DataFrame, side: str, max_skips: Column, depths: Column
) -> DataFrame:
    """Hash each combination of ``depth`` tokens from a set's first ``depth + max_skips`` tokens."""
    combinations_sql = """
        aggregate(sequence(0, depth - 1), array(CAST(array() AS array<int>)), (picks, turn) ->
            flatten(transform(picks, places -> transform(
                sequence(coalesce(array_max(places) + 1, 0), turn + skips),
                place -> array_append(places, place)))))
    """
    return (
        sets.select(
            "*", max_skips.cast("int").alias("skips"), F.explode(depths).alias("depth")
        )
        .withColumn("places", F.explode(F.expr(combinations_sql)))
        .select(
            F.expr("xxhash64(transform(places, place -> tokens[place]))").alias(
                "signature"
            ),
            F.col("set_id").alias(f"{side}_id"),
            F.size("tokens").alias(f"{side}_size"),
        )
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``ceil(size * fraction)``, multiplying before dividing to keep integer results exact."""
    return F.ceil(size.cast("bigint") * fraction.numerator / fraction.denominator)
