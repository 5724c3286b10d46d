"""A smoothed word unigram model, used as a baseline for other language models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import to_utf8_bytes
from trastienda.llm.ragged import RaggedArray
from trastienda.llm.token_tables import (
    HEAD_TOKENS,
    flag_training_texts,
    compute_token_counts,
    sum_token_values_per_text,
)
from trastienda.llm.words import WHITESPACE_SPLIT_TABLE, word_hashes
from trastienda.workspace import materialize_with_aggregate, materialize_with_cleanup

_END_SYMBOL = 0


def unigram_scores(
    documents: DataFrame, trains: Column, head_tokens: int = HEAD_TOKENS
) -> DataFrame:
    """Score each distinct text with a unigram model trained on the rows matching ``trains``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; null
    text has only that token. Counts use add-0.5 smoothing, and all out-of-vocabulary words share
    one entry.

    The result has the text's ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` (the training
    token count) and ``log10_probability``. Texts are never truncated, and duplicate rows all count
    in training. Other columns are used only by ``trains``, and empty input produces empty output.
    """
    texts = flag_training_texts(documents, trains)

    def compute_scores() -> DataFrame:
        counts, (n_train_tokens, vocab_size) = materialize_with_aggregate(
            compute_token_counts(texts, _tokens).where(F.col("count") > 0),
            F.array(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")),
        )
        oov_log_prob = math.log10(0.5 / (n_train_tokens + 0.5 * (vocab_size + 1)))
        log_ratios = counts.withColumn("value", F.log10(2 * F.col("count") + 1))
        return sum_token_values_per_text(
            texts, _tokens, log_ratios, head_tokens
        ).select(
            "key",
            "n_tokens",
            "n_known",
            F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            (F.col("total") + F.col("n_tokens") * oov_log_prob).alias(
                "log10_probability"
            ),
        )

    return materialize_with_cleanup(documents.sparkSession, compute_scores)


def _tokens(texts: pa.Array) -> RaggedArray:
    words = word_hashes(to_utf8_bytes(texts), WHITESPACE_SPLIT_TABLE)
    tokens = np.insert(words.values, words.offsets[1:], _END_SYMBOL)
    return RaggedArray(tokens, words.offsets + np.arange(len(words.offsets)))
