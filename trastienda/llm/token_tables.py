"""Count the tokens in a corpus and sum per-token values for each text.

A token is any 64-bit integer produced by a tokenizer, such as a word hash or a byte n-gram.
The token table grows with the corpus, so it stays distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import Columns, make_arrow_udf, map_text_partitions
from trastienda.llm.ragged import RaggedArray
from trastienda.llm.texts import hash_text, clean_text
from trastienda.operators.joins import lookup_join
from trastienda.workspace import materialize

HEAD_TOKENS = 1 << 20
_TOKENS_PER_TASK = 1 << 20

Tokenizer = Callable[[pa.Array], RaggedArray]


def flag_training_texts(documents_df: DataFrame, is_training: Column) -> DataFrame:
    """Return each row's cleaned ``text`` and a ``trains`` flag; a null condition means false."""
    return documents_df.select(clean_text("text"), is_training.eqNullSafe(True)).toDF(
        "text", "trains"
    )


def compute_token_counts(texts_df: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Return every ``token`` in any ``text``, with its ``count`` over rows flagged ``trains``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def to_columns(counts: pa.Table) -> Columns:
        return {name: counts[name].combine_chunks() for name in counts.column_names}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            tokens = tokenize(batch["text"])
            weights = np.repeat(
                batch["trains"].cast(pa.int64()).to_numpy(), tokens.lengths
            )
            buffer.append(
                pa.table({"token": tokens.values.view(np.int64), "count": weights})
            )
            if sum(map(len, buffer)) > 2 * _TOKENS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _TOKENS_PER_TASK:
                    yield to_columns(buffer.pop())
        if buffer:
            yield to_columns(merge_counts(buffer))

    partial_counts_df = map_text_partitions(
        texts_df.select("text", "trains"), count_partition, "token bigint, count bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def sum_token_values_per_text(
    texts_df: DataFrame,
    tokenize: Tokenizer,
    tokens_df: DataFrame,
    max_head_tokens: int = HEAD_TOKENS,
) -> DataFrame:
    """Return each distinct text's ``key``, ``n_tokens``, ``n_known`` and ``total`` token value.

    ``tokens_df`` must be materialised and hold the ``count`` and ``value`` of each known ``token``.
    Up to ``max_head_tokens`` of the most frequent tokens are broadcast, which covers most
    occurrences and all hot keys. The long tail is resolved with a join.
    """
    head_table = (
        _select_frequent_tokens(tokens_df, max_head_tokens)
        .select("token", "value")
        .toArrow()
    )
    head_bc = texts_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in head_table]
    )

    def make_head_summer() -> Callable[[pa.Array], pa.Array]:
        token_index = pd.Index(head_bc.value[0])
        values = np.append(head_bc.value[1], 0)

        def sum_head_values(texts: pa.Array) -> pa.Array:
            tokens = tokenize(texts)
            indices = token_index.get_indexer(tokens.values.view(np.int64))
            head_sums = tokens.with_values(values[indices]).sums()
            tail_tokens = tokens.where(indices < 0)
            return pa.StructArray.from_arrays(
                [tokens.lengths, head_sums, tail_tokens.to_arrow()],
                ["n_tokens", "total", "rest"],
            )

        return sum_head_values

    sum_head_udf = make_arrow_udf(
        "n_tokens bigint, total double, rest array<bigint>", make_head_summer
    )
    head_sums_df = materialize(
        texts_df.select(
            hash_text("text").alias("key"), sum_head_udf(F.col("text")).alias("head")
        )
        .dropDuplicates(["key"])
        .select("key", "head.*")
    )
    tail_tokens_df = head_sums_df.select("key", F.explode("rest").alias("token"))
    tail_values_df = lookup_join(tail_tokens_df, tokens_df, ["token"], "inner")
    return (
        head_sums_df.select(
            "key", "n_tokens", F.col("n_tokens") - F.size("rest"), "total"
        )
        .union(tail_values_df.select("key", F.lit(0), F.lit(1), "value"))
        .toDF("key", "n_tokens", "n_known", "total")
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "total")))
    )


def _select_frequent_tokens(tokens_df: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent tokens, taking as many whole log2 count buckets as fit ``limit``."""
    log2_bucket = F.floor(F.log2(F.col("count") + 1))
    cutoff_bucket = -1
    for bucket, n_rows in sorted(
        tokens_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            cutoff_bucket = bucket
            break
    return tokens_df.where(log2_bucket > cutoff_bucket)
