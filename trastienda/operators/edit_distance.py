"""Fuzzy matching by edit distance, without a cross join of texts and words.

If a word is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and shift
it by a bounded offset (Li, Deng, Wang and Feng, Pass-Join, 2011). A text therefore only needs to be
compared with words that share such a segment. Some segments, such as an email domain, are shared by
nearly every string. The remainders after removing that segment are still within ``k`` edits, so an
oversized bucket is split recursively on those remainders until it is small. No match is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join
from trastienda.workspace import materialize, materialize_counting


def find_nearest_words(
    texts: DataFrame, words: DataFrame, max_edits: int, pairs_per_bucket: int = 10_000
) -> DataFrame:
    """Return the nearest ``word`` and its ``distance`` for each ``text``, within ``max_edits``.

    Texts without a match are omitted. Ties go to the lexicographically smallest word.
    """
    is_word = F.col("is_word")
    is_oversized = F.col("crowded")
    entries = materialize(
        texts.select("text", F.lit(False).alias("is_word"))
        .union(words.select("word", F.lit(True)))
        .distinct()
        .withColumns({"rest": F.col("text"), "bucket": F.lit(0).cast("bigint")})
    )
    pair_count = F.count_if(is_word).cast("double") * F.count_if(~is_word)
    is_splittable = F.min(F.when(is_word, F.length("rest"))) > max_edits
    finalized_dfs, pending = [], True
    while pending:
        entries = _refine_buckets(entries, max_edits)
        buckets = (
            entries.groupBy("bucket")
            .agg(
                pair_count.alias("pairs"),
                ((pair_count > pairs_per_bucket) & is_splittable).alias("crowded"),
            )
            .where(F.col("pairs") > 0)
            .drop("pairs")
        )
        entries, pending = materialize_counting(
            lookup_join(entries, buckets, ["bucket"], "inner"), is_oversized
        )
        finalized_dfs.append(entries.where(~is_oversized))
        entries = entries.where(is_oversized)

    bucketed = reduce(DataFrame.union, finalized_dfs)
    candidates = bucketed.where(is_word).select("bucket", F.col("text").alias("word"))
    distance = F.levenshtein("text", "word", max_edits)
    return (
        bucketed.where(~is_word)
        .join(candidates, "bucket")
        .where(distance >= 0)
        .groupBy("text")
        .agg(F.min(F.struct(distance.alias("distance"), "word")).alias("nearest"))
        .select("text", "nearest.*")
    )


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment that it could share with a match."""
    segments = range(max_edits + 1)
    # ``extra`` is the text's length minus the word's; ``shift`` is how far the segment has moved.
    text_splits = [
        (segment, shift, shift + suffix_length_diff)
        for segment in segments
        for shift in range(-segment, segment + 1)
        for suffix_length_diff in range(segment - max_edits, max_edits - segment + 1)
    ]
    word_splits = [(segment, 0, 0) for segment in segments]
    splits = F.when(F.col("is_word"), _splits_literal(word_splits)).otherwise(
        _splits_literal(text_splits)
    )

    word_length = F.length("rest") - F.col("extra")
    segment = F.col("piece")
    start = (word_length * segment / len(segments)).cast("int") + F.col("shift")
    stop = (word_length * (segment + 1) / len(segments)).cast("int") + F.col("shift")
    segment_text = F.substr("rest", start + 1, stop - start)
    return (
        entries.select("text", "is_word", "rest", "bucket", F.inline(splits))
        .where((word_length >= 0) & (start >= 0) & (stop <= F.length("rest")))
        .select(
            "text",
            "is_word",
            F.concat(F.left("rest", start), F.substr("rest", stop + 1)).alias("rest"),
            F.xxhash64("bucket", word_length, segment, segment_text).alias("bucket"),
        )
    )


def _splits_literal(splits: list[tuple[int, int, int]]) -> Column:
    return F.expr(f"array({', '.join(map(str, splits))})").cast(
        "array<struct<piece: int, shift: int, extra: int>>"
    )
