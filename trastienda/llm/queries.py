"""Entry points that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf, with_arrow_batch_limit
from trastienda.llm.chunked_bpe import decode_token_ids, encode_documents
from trastienda.llm.context_tree import context_tree_scores
from trastienda.llm.decontamination import find_contamination
from trastienda.llm.grid_order_join import GridJoinConfig, find_embedding_components
from trastienda.llm.identifiers import (
    PII_TYPES,
    build_masking_edits,
    may_contain_identifier,
)
from trastienda.llm.jaccard_join import JaccardJoinConfig, find_jaccard_components
from trastienda.llm.language_id import identify_languages, train_language_model
from trastienda.llm.licenses import scan_licenses
from trastienda.llm.page_differencing import extract_main_text
from trastienda.llm.ragged import RaggedArray
from trastienda.llm.sanitisation import find_personal_data
from trastienda.llm.sketch_search import search
from trastienda.llm.texts import hash_text
from trastienda.llm.token_trees import apply_edits, count_tokens
from trastienda.llm.toxicity import ClassifierChain, classify, train_chain
from trastienda.llm.unigrams import unigram_scores
from trastienda.llm.vocabulary import load_vocabulary
from trastienda.operators.joins import lookup_join


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def train_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Train a classifier chain that predicts junk first, then toxicity conditioned on junk."""
    labels_df = read_table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"
    )
    return train_chain(
        read_table(spark, folder, "documents"), labels_df, ["junk", "toxic"]
    )


@with_arrow_batch_limit(ends_in_python=False)
def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


@with_arrow_batch_limit(ends_in_python=True)
def masked_token_counts(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking its identifiers."""
    documents_df = read_table(spark, folder, "documents")
    vocabulary = load_vocabulary(spark, ranks_file)
    counts_df = count_tokens(documents_df, vocabulary)
    is_candidate = may_contain_identifier(F.col("text"))
    edited_df = apply_edits(
        counts_df.where(is_candidate), build_masking_edits(documents_df), vocabulary
    )
    unchanged_df = counts_df.where(~is_candidate)
    return (
        edited_df.select(
            "doc_id", "n_tokens_before", "n_edits", "n_tokens", "n_chars_encoded"
        )
        .union(
            unchanged_df.select("doc_id", "n_tokens", F.lit(0), "n_tokens", F.lit(0))
        )
        .toDF("doc_id", "n_tokens", "n_edits", "n_tokens_masked", "n_chars_encoded")
    )


@with_arrow_batch_limit(ends_in_python=False)
def embedding_duplicates(
    spark: SparkSession, folder: str, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and keep one per cluster."""
    return find_embedding_components(
        read_table(spark, folder, "embeddings"), GridJoinConfig(min_cosine)
    )


@with_arrow_batch_limit(ends_in_python=False)
def text_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents transitively by Jaccard similarity of word shingles."""
    config = JaccardJoinConfig(shingle_words, min_percent)
    return find_jaccard_components(read_table(spark, folder, "documents"), config)


@with_arrow_batch_limit(ends_in_python=True)
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and predict each document's toxicity probability."""
    return classify(
        read_table(spark, folder, "documents"), train_toxicity_chain(spark, folder)
    )


@with_arrow_batch_limit(ends_in_python=False)
def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that each document mentions by name or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover name mentions only. ``labels`` also
    includes matched templates, and ``score`` is the highest template containment, or 0 if none.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    template_labels = F.filter("matches", lambda m: m.is_best)["label"]
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, template_labels)).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


@with_arrow_batch_limit(ends_in_python=True)
def token_round_trip(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token IDs and decoded text."""
    vocabulary = load_vocabulary(spark, ranks_file)
    token_ids = F.col("ids")
    return encode_documents(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        make_arrow_udf("string", lambda: _hash_id_lists)(token_ids).alias("ids_sha256"),
        F.sha2(decode_token_ids(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def personal_data_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's identifiers by kind, and list all spans as ``kind:start:end``.

    ``base_sha256`` is the digest of that list, excluding secrets and disclosing terms.
    """

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(filter_spans_by_kind(*PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


@with_arrow_batch_limit(ends_in_python=False)
def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the documents and return the log10 probability of every document.

    ``score`` uses context-tree weighting and ``base_score`` uses a word unigram model. Documents
    with a null ID belong to neither the training set nor the holdout set.
    """
    documents_df = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(5) == 1
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), hash_text("text").alias("key")
    )
    for score_col, score_fn in (
        ("base_score", unigram_scores),
        ("score", context_tree_scores),
    ):
        scores_df = score_fn(documents_df, ~is_held_out).withColumnRenamed(
            "log10_probability", score_col
        )
        scored_df = lookup_join(scored_df, scores_df, ["key"])
    return scored_df.drop("key")


@with_arrow_batch_limit(ends_in_python=True)
def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document and the minimum match distance."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("matches.distance").alias("min_distance"),
    )


@with_arrow_batch_limit(ends_in_python=True)
def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document.

    ``score`` is the probability of ``lang_pred``. Documents with a null ID belong to neither the
    training set nor the holdout set.
    """
    documents_df = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(4) == 2
    return identify_languages(
        documents_df, train_language_model(documents_df.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


@with_arrow_batch_limit(ends_in_python=False)
def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    return search(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _hash_id_lists(id_lists: pa.Array) -> list[str]:
    token_ids = RaggedArray.from_arrow(id_lists)
    token_ids = token_ids.with_values(token_ids.values.astype("<u4"))
    return [
        hashlib.sha256(token_ids.at(row)).hexdigest()
        for row in range(token_ids.n_lists)
    ]
