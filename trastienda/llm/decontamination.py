"""Detect benchmark contamination in documents by approximate matching with a pigeonhole filter.

An item that may differ by ``k`` edits is split into ``k + 1`` pieces. At least one piece is left
unedited, so every match contains an exact occurrence of a piece. Pieces are looked up by hash, and
the text around each hit is verified with Myers' (1999) bit-parallel edit distance.

Thousands of items can share a piece such as "which of the following". An edit breaks at most two
word bigrams, so verification is skipped if the text lacks more than ``2k`` of the item's bigrams.

An edit inserts, deletes or replaces a word. Words are lower-cased runs of letters and digits in any
script, so case, punctuation and whitespace are ignored. In scripts written without spaces, each
character is a word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf, to_lower_utf8_bytes
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from trastienda.llm.texts import with_text_key, clean_text
from trastienda.llm.words import PUNCTUATION_SPLIT_TABLE, rolling_hashes, word_hashes
from trastienda.operators.joins import lookup_join
from trastienda.workspace import materialize

# ASCII separators are handled during word hashing, which is much faster than a regex.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching of benchmark items.

    A passage matches an item if their edit distance is at most ``error_percent`` of the item's word
    count, rounded down, so by default an item of under five words must match exactly. Items are
    broadcast in shards of about ``shard_bytes``, with one pass over the documents per shard.
    """

    error_percent: int = 20
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, one per benchmark item found in its text.

    A match has the ``item_id``, the minimum edit ``distance`` and the exclusive ``end_word`` of
    the first passage at that distance. Texts and items are never truncated; those that are null or
    have no words match nothing. Duplicate documents are preserved, duplicate items count once, and
    IDs may be null. Other columns are ignored. Empty ``documents`` produce empty output, and an
    empty ``benchmark`` produces no matches.
    """
    rows = _with_matches(documents.select("doc_id", "text"), benchmark, config)
    return rows.select(
        "row.doc_id", F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    rows = _with_matches(documents, benchmark, config)
    return rows.where(F.size("matches") == 0).select("row.*")


def best_match(item: Sequence[int], passage: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to a span of ``passage``, and that span's end.

    Ties go to the earliest end. One column of the distance matrix is stored as two bit vectors,
    its positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, word in enumerate(passage, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add ``matches`` to the keyed rows. A single-shard benchmark avoids shuffling documents."""
    rows = with_text_key(documents)
    text = clean_text("row.text")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), clean_text("text").alias("text")
    )
    items = items.distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(n_bytes / config.shard_bytes)
    if n_shards == 1:
        return rows.withColumn("matches", _find_matches(text, items, config))

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        match = F.explode(_find_matches(text, shard_items, config)).alias("match")
        return materialize(rows.select("key", match))

    all_matches = reduce(DataFrame.union, map(search_shard, range(n_shards)))
    matches_by_key = all_matches.groupBy("key").agg(
        F.collect_set("match").alias("matches")
    )
    return lookup_join(rows, matches_by_key, ["key"]).withColumn(
        "matches", F.coalesce("matches", F.array())
    )


def _find_matches(text: Column, items: DataFrame, config: MatchConfig) -> Column:
    shard = items.toArrow()
    words = _hash_words(shard["text"])
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        (shard["item_id"].to_pylist(), *words)
    )

    def build_matcher() -> Callable[[pa.Array], list[list[tuple]]]:
        item_ids, *item_words = broadcast_items.value
        index = PieceIndex(RaggedArray(*item_words), config)

        def search(texts: pa.Array) -> list[list[tuple]]:
            matches_by_row = [[] for _ in range(len(texts))]
            for row, item, *match in index.matches(_hash_words(texts)):
                matches_by_row[row].append((item_ids[item], *match))
            return matches_by_row

        return search

    return_type = "array<struct<item_id: bigint, distance: bigint, end_word: bigint>>"
    return make_arrow_udf(return_type, build_matcher)(text)


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    spaced = pc.replace_substring_regex(
        texts, f"{_NON_ASCII_SEPARATOR_PATTERN}|({_UNSPACED_SCRIPT_PATTERN})", r" \1 "
    )
    return word_hashes(to_lower_utf8_bytes(spaced), PUNCTUATION_SPLIT_TABLE)


class PieceIndex:
    """An inverted index from piece hashes to the benchmark items that contain them."""

    def __init__(self, items: RaggedArray, config: MatchConfig) -> None:
        self._items = items
        self._pairs = rolling_hashes(items.values, 2)
        self._lengths = items.lengths
        self._budgets = self._lengths * config.error_percent // 100
        n_pieces = np.where(self._lengths > 0, self._budgets + 1, 0)
        item_indices = np.repeat(np.arange(items.n_lists), n_pieces)
        widths = (self._lengths // (self._budgets + 1))[item_indices]
        piece_offsets = concat_ranges(0, n_pieces) * widths

        self._by_width = {}
        for width in np.unique(widths).tolist():
            pieces = np.column_stack([item_indices, piece_offsets])[widths == width]
            hashes = rolling_hashes(items.values, width)[
                items.offsets[pieces[:, 0]] + pieces[:, 1]
            ]
            distinct, inverse = np.unique(hashes, return_inverse=True)
            by_hash = RaggedArray.from_owners(pieces, inverse, len(distinct))
            self._by_width[width] = pd.Index(distinct), by_hash

    def matches(self, texts: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index, edit distance and end position of each match."""
        for text, item, starts in self._likely_starts(texts):
            words = texts.at(text)
            item_words = self._items.at(item).tolist()
            max_edits = int(self._budgets[item])
            candidates = []
            for start, end in _merge_overlapping_windows(
                starts, max_edits, len(item_words) + max_edits
            ):
                distance, length = best_match(item_words, words[start:end].tolist())
                candidates.append((distance, start + length))
                if not distance:
                    break
            if min(candidates)[0] <= max_edits:
                yield text, item, *min(candidates)

    def _likely_starts(
        self, texts: RaggedArray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield a text index, an item index and the start implied by each hit, assuming no edits.

        Hits are paired with one item at a time, so memory use is not O(hits * items).
        """
        for text, positions, pieces in self._hits(texts):
            item_indices, piece_offsets = pieces.values.T
            items, inverse = np.unique(item_indices, return_inverse=True)
            by_item = RaggedArray.from_owners(
                np.column_stack([pieces.owners, piece_offsets]), inverse, len(items)
            )
            for candidate in np.flatnonzero(self._may_occur(items, texts.at(text))):
                item_pieces, item_piece_offsets = by_item.at(candidate).T
                hit_positions = positions.take(item_pieces)
                yield text, int(
                    items[candidate]
                ), hit_positions.values - item_piece_offsets[hit_positions.owners]

    def _hits(
        self, texts: RaggedArray
    ) -> Iterator[tuple[int, RaggedArray, RaggedArray]]:
        """Yield exact piece hits, grouped by piece width and text.

        Each result has the text index and, for every matched piece, its positions in the text and
        its ``(item, offset)`` occurrences in the items.
        """
        for width, (hashes, pieces) in self._by_width.items():
            hash_indices = hashes.get_indexer(rolling_hashes(texts.values, width))
            hits = np.flatnonzero(hash_indices >= 0)
            by_text = RaggedArray(hits, np.searchsorted(hits, texts.offsets))
            for text in np.flatnonzero(by_text.lengths).tolist():
                text_hits = by_text.at(text)
                matched, inverse = np.unique(
                    hash_indices[text_hits], return_inverse=True
                )
                positions = RaggedArray.from_owners(
                    text_hits - texts.offsets[text], inverse, len(matched)
                )
                yield text, positions, pieces.take(matched)

    def _may_occur(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a mask of the items for which the text lacks at most two bigrams per allowed edit."""
        n_bigrams = self._lengths[items] - 1
        bigrams = pd.Index(
            self._pairs[concat_ranges(self._items.offsets[items], n_bigrams)]
        )
        is_missing = RaggedArray(
            ~bigrams.isin(rolling_hashes(words, 2)), lengths_to_offsets(n_bigrams)
        )
        return is_missing.sums() <= 2 * self._budgets[items]


def _merge_overlapping_windows(
    starts: np.ndarray, before: int, after: int
) -> list[list[int]]:
    """Return the windows around ``starts``, merging overlaps so that no word is verified twice."""
    windows: list[list[int]] = []
    for start in np.unique(starts).tolist():
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([max(start - before, 0), start + after])
    return windows
