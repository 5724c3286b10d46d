"""Exact BM25 search using hashed max-sketches, based on Bruch et al. (2023).

A term's *impact* in a document is the term-frequency factor applied to the term's weight. Each
document's impacts are hashed into a fixed-size sketch, where every cell stores the maximum impact
of the terms that map to it. A cell never underestimates an impact, so looking up a query's terms
gives an upper bound on the score, and one matrix product computes the bounds for a whole batch of
queries and documents. Candidates are then rescored exactly, in descending order of bound, until no
remaining bound reaches the query's threshold: the lowest score in its current top-k.

Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import Columns, map_text_partitions, to_utf8_bytes
from trastienda.llm.ragged import RaggedArray, concat_ranges, mark_run_starts
from trastienda.llm.searching import (
    QueryBlockLimits,
    top_hits_per_query,
    search_in_blocks,
)
from trastienda.llm.texts import clean_text
from trastienda.llm.words import PUNCTUATION_SPLIT_TABLE, word_hashes

_BOUNDS_PER_STEP = 1 << 21
_LOOKUPS_PER_STEP = 1 << 20
# Indices of the two corpus totals, stored after the per-term document frequencies in the counts.
_N_DOCUMENTS, _N_TERMS = -2, -1


@dataclass(frozen=True)
class Bm25Config:
    """BM25 parameters (``k1_tenths``, ``b_percent``) and the number of ``hits`` per query.

    Let ``N`` be the number of documents with at least one term, ``L`` their total term count and
    ``df`` a term's document frequency. The term's weight is
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. In a document of ``n`` terms where its frequency is
    ``tf``, its impact is ``10**9 tf // (1000 tf + k1_tenths m)``, where
    ``m = 100 - b_percent + b_percent n N // L``. The score is the sum of weight times impact over
    the query's terms, including repeats. ``sketch_cells`` and ``blocks`` affect performance only.
    """

    hits: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    sketch_cells: int = 1024
    blocks: QueryBlockLimits = QueryBlockLimits(max_queries=8192)

    def __post_init__(self) -> None:
        if min(self.hits, self.sketch_cells) < 1:
            raise ValueError("hits and sketch_cells must be positive")
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths cannot be negative, and b_percent must be from 0 to 100"
            )


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics for scoring a query block. ``weights`` holds the IDF per term ID."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


def search(
    documents_df: DataFrame, queries_df: DataFrame, ranking: Bm25Config = Bm25Config()
) -> DataFrame:
    """Return each query's top documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The full ``text``, regardless of length, is tokenised on ASCII punctuation and whitespace, with
    A-Z lowercased. Only positive scores are returned, so a null or empty query or document has no
    hits. Ties are broken by ``doc_id``, nulls last. Duplicate documents are counted and ranked
    individually. Duplicate queries are deduplicated, and different texts sharing an ``item_id``
    (which may be null) are ranked separately. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    texts_df = documents_df.select(
        F.col("doc_id").cast("bigint"), clean_text("text").alias("text")
    )
    query_texts_df = queries_df.select(
        F.col("item_id").cast("bigint"), clean_text("text").alias("text")
    )
    search_block = partial(_search_block, texts_df, ranking)
    return search_in_blocks(
        query_texts_df.distinct(), F.octet_length("text"), ranking.blocks, search_block
    )


def _search_block(texts: DataFrame, ranking: Bm25Config, block: pa.Table) -> DataFrame:
    """Search one query block in two passes: compute corpus statistics, then rank the documents."""
    words = word_hashes(to_utf8_bytes(block["text"]), PUNCTUATION_SPLIT_TABLE)
    vocabulary, term_ids = np.unique(words.values, return_inverse=True)
    broadcast = texts.sparkSession.sparkContext.broadcast
    vocabulary_bc = broadcast(vocabulary)
    statistics = _statistics(texts, vocabulary_bc)
    query_terms = words.with_values(term_ids)
    block_bc = broadcast(
        (block["item_id"].combine_chunks(), [*query_terms], [*statistics])
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        item_ids, query_fields, statistics_fields = block_bc.value
        term_index = pd.Index(vocabulary_bc.value)
        searcher = SketchSearcher(
            RaggedArray(*query_fields), CorpusStatistics(*statistics_fields), ranking
        )
        for batch in batches:
            searcher.offer(
                batch["doc_id"], *_extract_query_terms(batch["text"], term_index)
            )
        query_indices, doc_ids, scores = searcher.hits()
        query_columns = {
            "query": query_indices,
            "item_id": item_ids.take(query_indices),
        }
        yield {**query_columns, "doc_id": doc_ids, "score": scores}

    hits_df = map_text_partitions(
        texts,
        rank_partition,
        "query bigint, item_id bigint, doc_id bigint, score bigint",
    )
    top_hits_df = top_hits_per_query(hits_df, ["query"], "doc_id", ranking.hits)
    return top_hits_df.select("item_id", "rank", "doc_id", "score")


def _extract_query_terms(
    texts: pa.Array, term_index: pd.Index
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's query-term occurrences, as term IDs, and its total term count."""
    words = word_hashes(to_utf8_bytes(texts), PUNCTUATION_SPLIT_TABLE)
    term_ids = term_index.get_indexer(words.values)
    return words.with_values(term_ids).where(term_ids >= 0), words.lengths


def _statistics(texts: DataFrame, vocabulary_bc: Broadcast) -> CorpusStatistics:
    n_counts = len(vocabulary_bc.value) + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        term_index = pd.Index(vocabulary_bc.value)
        counts = np.zeros(n_counts, np.int64)
        for batch in batches:
            terms, doc_lengths = _extract_query_terms(batch["text"], term_index)
            np.add.at(counts, terms.distinct().values, 1)
            counts[[_N_DOCUMENTS, _N_TERMS]] += (
                np.count_nonzero(doc_lengths),
                doc_lengths.sum(),
            )
        yield {"place": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = map_text_partitions(
        texts.select("text"), count_partition, "place bigint, count bigint"
    )
    indices, sums = partial_counts_df.groupBy("place").sum("count").toArrow()
    totals = np.zeros(n_counts, np.int64)
    totals[indices.to_numpy()] = sums.to_numpy()
    *doc_freqs, n_documents, n_terms = totals.tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return CorpusStatistics(
        n_documents, n_terms, np.array(weights, np.int64) * (np.array(doc_freqs) > 0)
    )


class SketchSearcher:
    """Maintains the running top-k documents for queries given as lists of term IDs."""

    def __init__(
        self, queries: RaggedArray, statistics: CorpusStatistics, ranking: Bm25Config
    ) -> None:
        self.n_rescored = 0
        self._statistics = statistics
        self._ranking = ranking
        self._terms, query_term_freqs = queries.counted()
        self._weights = query_term_freqs * statistics.weights[self._terms.values]
        self._folded = np.zeros((queries.n_lists, ranking.sketch_cells))
        np.add.at(
            self._folded, (self._terms.owners, self._cells(self._terms)), self._weights
        )
        # Inflate by more than the float32 rounding error of a sum this long, so bounds stay valid.
        self._folded = (
            self._folded * (1 + (ranking.sketch_cells + 4) / 2**23)
        ).astype(np.float32)
        # Sort keys per query and rank: negated score, null-ID flag and document ID.
        self._best = np.zeros((3, queries.n_lists, ranking.hits), np.int64)

    def offer(
        self, doc_ids: pa.Array, terms: RaggedArray, doc_lengths: np.ndarray
    ) -> None:
        """Update the top-k with a batch of documents, given their query-term occurrences."""
        id_keys = np.stack(
            [np.asarray(doc_ids.is_null()), doc_ids.fill_null(0).to_numpy()]
        )
        matching_rows = np.flatnonzero(terms.lengths)
        chunk_size = max(_BOUNDS_PER_STEP // max(self._folded.shape), 1)
        for start in range(0, len(matching_rows), chunk_size):
            rows = matching_rows[start : start + chunk_size]
            doc_terms, term_freqs = terms.take(rows).counted()
            impacts = self._impacts(doc_terms, term_freqs, doc_lengths[rows])
            self._rescore(
                self._bounds(doc_terms, impacts), doc_terms, impacts, id_keys[:, rows]
            )

    def hits(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the query index, document ID and score of every hit."""
        is_hit = self._best[0] < 0
        negated_scores, is_null, doc_ids = self._best[:, is_hit]
        return is_hit.nonzero()[0], pa.array(doc_ids, mask=is_null > 0), -negated_scores

    def _cells(self, terms: RaggedArray) -> np.ndarray:
        """Map terms to sketch cells. IDs are assigned in hash order, so they are already mixed."""
        return terms.values % self._ranking.sketch_cells

    def _impacts(
        self, doc_terms: RaggedArray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        (n_documents, n_terms, _), b = self._statistics, self._ranking.b_percent
        length_norms = np.array(
            [100 - b + b * n * n_documents // n_terms for n in doc_lengths.tolist()]
        )
        saturation = self._ranking.k1_tenths * length_norms[doc_terms.owners]
        return 10**9 * term_freqs // (1000 * term_freqs + saturation)

    def _bounds(self, doc_terms: RaggedArray, impacts: np.ndarray) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds."""
        n_cells = self._ranking.sketch_cells
        sketches = np.zeros(doc_terms.n_lists * n_cells, np.float32)
        np.maximum.at(
            sketches,
            doc_terms.owners * n_cells + self._cells(doc_terms),
            np.float32(impacts),
        )
        return self._folded @ sketches.reshape(-1, n_cells).T

    def _rescore(
        self,
        bounds: np.ndarray,
        doc_terms: RaggedArray,
        impacts: np.ndarray,
        id_keys: np.ndarray,
    ) -> None:
        """Rescore all queries' candidates by descending bound, doubling the batch each round."""
        query_indices, doc_indices = (bounds >= self._thresholds()[:, None]).nonzero()
        doc_indices = doc_indices[
            np.lexsort((-bounds[query_indices, doc_indices], query_indices))
        ]
        batch_size = self._ranking.hits
        while len(query_indices):
            in_batch = concat_ranges(0, np.bincount(query_indices)) < batch_size
            pairs = query_indices[in_batch], doc_indices[in_batch]
            self._keep(
                pairs[0], self._scores(*pairs, doc_terms, impacts), id_keys[:, pairs[1]]
            )
            is_pending = ~in_batch & (
                bounds[query_indices, doc_indices] >= self._thresholds()[query_indices]
            )
            query_indices = query_indices[is_pending]
            doc_indices = doc_indices[is_pending]
            batch_size = 2 * batch_size

    def _thresholds(self) -> np.ndarray:
        """Return each query's minimum top-k score. It is inclusive, as ties are broken by ID."""
        return np.maximum(-self._best[0, :, -1], 1)

    def _scores(
        self,
        query_indices: np.ndarray,
        doc_indices: np.ndarray,
        doc_terms: RaggedArray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact score of each (query, document) pair."""
        self.n_rescored += len(query_indices)
        vocabulary_size = len(self._statistics.weights)
        query_lengths = self._terms.lengths[query_indices]
        postings = pd.Index(doc_terms.owners * vocabulary_size + doc_terms.values)
        impacts = np.append(impacts, 0)
        chunk_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(query_lengths) // _LOOKUPS_PER_STEP)
        )
        scores = np.empty(len(query_indices), np.int64)
        for chunk in (
            slice(*endpoints)
            for endpoints in pairwise([*chunk_starts, len(query_indices)])
        ):
            positions = concat_ranges(
                self._terms.offsets[query_indices[chunk]], query_lengths[chunk]
            )
            lookup_keys = (
                np.repeat(doc_indices[chunk] * vocabulary_size, query_lengths[chunk])
                + self._terms.values[positions]
            )
            term_scores = (
                self._weights[positions] * impacts[postings.get_indexer(lookup_keys)]
            )
            scores[chunk] = np.add.reduceat(
                term_scores, np.cumsum(query_lengths[chunk]) - query_lengths[chunk]
            )
        return scores

    def _keep(
        self, query_indices: np.ndarray, scores: np.ndarray, id_keys: np.ndarray
    ) -> None:
        meets_threshold = scores >= self._thresholds()[query_indices]
        n_hits = self._ranking.hits
        updated_queries = np.unique(query_indices[meets_threshold])
        entry_queries = np.concatenate(
            [np.repeat(updated_queries, n_hits), query_indices[meets_threshold]]
        )
        entries = np.hstack(
            [
                self._best[:, updated_queries].reshape(3, -1),
                np.vstack([-scores, id_keys])[:, meets_threshold],
            ]
        )
        order = np.lexsort((*entries[::-1], entry_queries))
        group_starts = np.searchsorted(entry_queries[order], updated_queries)
        self._best[:, updated_queries] = entries[
            :, order[group_starts[:, None] + np.arange(n_hits)]
        ]
