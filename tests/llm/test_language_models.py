import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    read_sample_rows,
    spaced_words,
)
from tests.support.rows import assert_same_rows
from trastienda.llm import context_tree, queries
from trastienda.llm.batches import map_groups
from trastienda.llm.context_tree import BOUNDARY, context_tree_scores
from trastienda.llm.texts import hash_text
from trastienda.llm.unigrams import unigram_scores


def get_binary_decisions(text, depth):
    """Yield (context, preceding bits of the current byte, bit) for each binary decision."""
    data = BOUNDARY * depth + ascii_lower(text).encode() + BOUNDARY
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from ((data[i - depth : i], bits[:n], int(bits[n])) for n in range(8))


def reference_ctw_probability(observations, context_length, depth):
    """Compute the exact context-tree weighting probability of one decision's (context, bit) pairs."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[depth - context_length - 1]].append((context, bit))
    if context_length == depth:
        return kt_estimate
    children_probability = math.prod(
        reference_ctw_probability(c, context_length + 1, depth)
        for c in children.values()
    )
    return (kt_estimate + children_probability) / 2


def reference_unigram_scorer(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*spaced_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        log_probability = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            log_probability,
        )

    return score


def join_scores_to_text(documents_df, scores_df):
    return (
        documents_df.select(hash_text("text").alias("key"), "text")
        .join(scores_df, "key")
        .drop("key")
    )


@pytest.mark.parametrize(("depth", "head_tokens"), [(2, 10_000), (4, 25)])
def test_context_tree_scores_match_reference(spark, like_a_cluster, depth, head_tokens):
    rng = random.Random(depth)
    texts = [
        " ".join(rng.choices(["abra", "Cad", "abré", "bar"], k=4)) for _ in range(8)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    observations = defaultdict(list)
    for text in (
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ):
        for context, bit_prefix, bit in get_binary_decisions(text, depth):
            observations[bit_prefix].append((context, bit))
    training_probabilities = {
        bits: reference_ctw_probability(pairs, 0, depth)
        for bits, pairs in observations.items()
    }

    def conditional_probability(context, bit_prefix, bit):
        joint_probability = reference_ctw_probability(
            [*observations[bit_prefix], (context, bit)], 0, depth
        )
        return joint_probability / training_probabilities.get(bit_prefix, 1)

    def score(text):
        return sum(
            math.log10(conditional_probability(*decision))
            for decision in get_binary_decisions(text, depth)
        )

    documents_df = make_documents_df(spark, rows)
    scores_df = context_tree_scores(
        documents_df, F.col("doc_id") % 2 == 0, depth, head_tokens
    )
    result_df = join_scores_to_text(documents_df, scores_df).drop("bits_per_byte")
    assert_same_rows(result_df, [(text, score(text)) for _, text in rows])


def test_skewed_context_is_split_across_batches(spark, monkeypatch):
    def map_groups_spy(groups, *args):
        group_sizes.extend(row["count"] for row in groups.count().collect())
        return map_groups(groups, *args)

    rng = random.Random(3)
    group_sizes = []
    alphabet = [*map(chr, range(33, 65)), *"cdefghijklmnopqrst"]
    texts = [
        "ab".join("".join(rng.choices(alphabet, k=3)) for _ in range(2000))
        for _ in range(10)
    ]
    skewed_ngrams = {
        ngram for text in texts for ngram in re.findall("(?=(..ab.))", text)
    }
    monkeypatch.setattr(context_tree, "map_groups", map_groups_spy)
    assert (
        context_tree_scores(
            make_documents_df(spark, enumerate(texts)), F.lit(True)
        ).count()
        == 10
    )
    assert max(group_sizes) < len(skewed_ngrams) / 3


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = context_tree_scores(
        make_documents_df(spark, [(1, "é " * 500_000), (2, None)]), F.lit(False)
    )
    expected = [(-n_bytes * math.log10(256), 8.0) for n_bytes in (1_500_001, 1)]
    assert_same_rows(scores_df.drop("key"), expected)


def test_joins_tokens_outside_broadcast_vocabulary(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(30))
        for _ in range(50)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    score = reference_unigram_scorer(
        text for doc_id, text in rows if doc_id and doc_id > 20
    )
    documents_df = make_documents_df(spark, rows)
    result_df = join_scores_to_text(
        documents_df, unigram_scores(documents_df, F.col("doc_id") > 20, head_tokens=8)
    )
    assert_same_rows(result_df, [(text, *score(text)) for _, text in rows])


def test_language_model_scores_match_reference_on_sample(spark, sample):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    score = reference_unigram_scorer(text for _, held_out, text in rows if not held_out)
    result_df = queries.language_model_scores(spark, sample)
    expected = [(doc_id, held_out, *score(text)) for doc_id, held_out, text in rows]
    assert_same_rows(result_df.drop("score", "bits_per_byte"), expected)
    assert result_df.where("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.6
