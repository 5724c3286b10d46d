import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    plain_words,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, make_df
from trastienda.llm import queries
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets
from trastienda.llm.searching import QueryBlockLimits, search_in_blocks
from trastienda.llm.sketch_search import (
    Bm25Config,
    SketchSearcher,
    CorpusStatistics,
    search,
)
from trastienda.llm.sql import BEST_DOCUMENTS_SQL

TERM_LISTS = st.lists(st.lists(st.integers(0, 11), max_size=8), min_size=1, max_size=25)


def idf_weight(n_documents, doc_freq):
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))


def brute_force_search(docs, items, config):
    """Yield the top BM25 hits for each query item. Both inputs contain (ID, term list) pairs."""
    doc_term_freqs = [(doc_id, Counter(terms)) for doc_id, terms in docs if terms]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    n_terms = sum(len(terms) for _, terms in docs)
    k1 = config.k1_tenths
    b = config.b_percent

    def score(terms, tf):
        norm = 100 - b + b * tf.total() * len(doc_term_freqs) // n_terms
        impacts = {
            t: 10**9 * tf[t] // (1000 * tf[t] + k1 * norm) for t in terms if t in tf
        }
        return sum(
            idf_weight(len(doc_term_freqs), doc_freqs[t]) * impacts.get(t, 0)
            for t in terms
        )

    for item_id, terms in items:
        scored = [
            (-score(terms, tf), doc_id is None, doc_id or 0)
            for doc_id, tf in doc_term_freqs
        ]
        for rank, (neg_score, is_null_id, doc_id) in enumerate(
            sorted(scored)[: config.hits], 1
        ):
            if neg_score:
                yield item_id, rank, None if is_null_id else doc_id, -neg_score


def make_ragged_array(lists):
    return RaggedArray(
        np.array(sum(lists, []), np.int64), lengths_to_offsets(list(map(len, lists)))
    )


def build_searcher(docs, items, config, batch_size):
    """Build a searcher and feed it the documents in batches, assigning descending IDs."""
    n_documents = sum(map(bool, docs))
    doc_freqs = Counter(t for doc in docs for t in set(doc))
    vocab_size = max(make_ragged_array(docs + items).values, default=0) + 1
    weights = np.array(
        [idf_weight(n_documents, doc_freqs[term]) for term in range(vocab_size)]
    )
    statistics = CorpusStatistics(n_documents, sum(map(len, docs)), weights)
    searcher = SketchSearcher(make_ragged_array(items), statistics, config)
    for start in range(0, len(docs), batch_size):
        batch = make_ragged_array(docs[start : start + batch_size])
        searcher.offer(
            pa.array(-start - np.arange(batch.n_lists)), batch, batch.lengths
        )
    return searcher


@given(
    TERM_LISTS, TERM_LISTS, st.integers(1, 4), st.integers(1, 13), st.integers(1, 25)
)
@settings(deadline=None, max_examples=300)
def test_hits_match_brute_force_despite_sketch_collisions(
    docs, items, top_k, n_cells, batch_size
):
    config = Bm25Config(top_k, sketch_cells=n_cells)
    query_indices, doc_ids, scores = build_searcher(
        docs, items, config, batch_size
    ).hits()
    rows = [(-index, terms) for index, terms in enumerate(docs)]
    expected = [
        (n, *hit) for n, _, *hit in brute_force_search(rows, enumerate(items), config)
    ]
    assert list(zip(query_indices, doc_ids.to_pylist(), scores)) == expected


def test_score_bounds_prune_most_documents_before_rescoring():
    rng = np.random.default_rng(1)
    docs, items = (
        (rng.zipf(1.2, shape) % 4000).tolist() for shape in [(3000, 60), (50, 12)]
    )
    assert build_searcher(docs, items, Bm25Config(), 100).n_rescored < 0.15 * 3000 * 50


def test_handles_ties_edge_cases_and_long_texts_across_query_blocks(
    spark, like_a_cluster
):
    rng = random.Random(2)

    def generate_text(n_words):
        words = (
            f"{rng.choice('wWé')}{int(rng.paretovariate(0.7))}" for _ in range(n_words)
        )
        return rng.choice([" ", ", ", "_"]).join(words)

    duplicate_text = generate_text(20)
    rows = [(doc_id, generate_text(rng.randrange(40))) for doc_id in range(300)]
    rows += [
        *((doc_id, duplicate_text) for doc_id in (None, 400, -5, 400)),
        *EDGE_CASE_ROWS,
    ]
    rows.append((500, "filler " * 300_000 + "needle"))
    items = [
        *enumerate(generate_text(8) for _ in range(10)),
        (10, duplicate_text),
        (11, "NEEDLE needle"),
        (12, "?"),
    ]
    items += [
        (13, None),
        (14, "unheard"),
        (None, "a row"),
        (15, generate_text(50_000)),
        (15, "twice"),
    ]
    items_df = with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items + items[:3])
    )

    config = Bm25Config(
        5, 12, 40, sketch_cells=16, blocks=QueryBlockLimits(12, max_bytes=1200)
    )
    doc_terms, query_terms = (
        [(n, plain_words(text)) for n, text in pairs] for pairs in (rows, items)
    )
    expected = brute_force_search(doc_terms, query_terms, config)
    assert_same_rows(search(make_documents_df(spark, rows), items_df, config), expected)


def test_query_block_exceeds_byte_limit_by_at_most_one_query(spark):
    def record_block(block):
        seen_blocks.append(block["size"].to_pylist())
        return spark.createDataFrame(block)

    sizes = [1, 1, 1, 1, 1, 60, 500, 1]
    seen_blocks = []
    queries_df = make_df(spark, "size bigint", zip(sizes))
    assert_same_rows(
        search_in_blocks(
            queries_df, queries_df["size"], QueryBlockLimits(4, 100), record_block
        ),
        zip(sizes),
    )
    assert all(
        len(block) <= 4 and sum(block) - max(block) < 100 for block in seen_blocks
    )


def test_best_documents_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        columns = [column[0] for column in conn.execute(BEST_DOCUMENTS_SQL).description]
        expected = conn.fetchall()
    actual_df = queries.best_documents(spark, sample)
    assert actual_df.dtypes == [
        (name, "int" if name == "rank" else "bigint") for name in columns
    ]
    assert expected
    assert_same_rows(actual_df, expected)


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        Bm25Config(hits=0)
