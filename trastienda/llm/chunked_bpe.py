"""Byte-level BPE encoding that distributes long documents across tasks, and decoding.

A text is split into overlapping chunks, which are pre-tokenized independently. A chunk may start
inside a pre-token, so its first boundaries can be wrong. However, the pattern has no lookbehind, so
adjacent chunks agree from their first shared boundary onward. The text is re-split at these shared
boundaries and each piece is encoded independently, giving the same IDs as encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf
from trastienda.llm.texts import hash_text, clean_text
from trastienda.llm.vocabulary import SPLIT_PATTERN, Decoder, Encoder

_DOCUMENT_COLUMNS = ["doc_id", "key", "copies"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``stride`` code points and overlap the next chunk by ``overlap``."""

    stride: int = 1 << 15
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError("overlap must be positive and no longer than the stride")


def encode_documents(
    documents: DataFrame,
    vocabulary: Broadcast[list[bytes]],
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text.

    Texts that fit in one chunk are encoded without a shuffle. Null or empty text yields no IDs.
    Duplicate rows, and rows with a null or duplicate ``doc_id``, each produce an output row.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def make_batch_encoder() -> Callable[[pa.Array], list[list[int]]]:
        encode = Encoder(vocabulary.value)
        return lambda pieces: [encode(piece) for piece in pieces.to_pylist()]

    ids = make_arrow_udf("array<int>", make_batch_encoder)(F.col("text")).alias("ids")
    texts = documents.select("doc_id", clean_text("text").alias("text"))
    needs_chunking = F.length("text") > chunking.stride

    pieces = merge_chunks_at_boundaries(
        texts.where(needs_chunking), chunking
    ).repartition(*_DOCUMENT_COLUMNS, "piece")
    sorted_pieces = F.sort_array(F.collect_list(F.struct("piece", "ids")))
    reassembled = (
        pieces.select(*_DOCUMENT_COLUMNS, "piece", ids)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.flatten(sorted_pieces["ids"]).alias("ids"))
        .select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return (
        texts.where(~needs_chunking)
        .select("doc_id", ids)
        .union(reassembled.select("doc_id", "ids"))
    )


def decode_token_ids(ids: Column, vocabulary: Broadcast[list[bytes]]) -> Column:
    """Decode token IDs to concatenated bytes (empty for null). An unknown ID fails the job.

    A token may hold part of a character, so only a complete sequence is sure to be valid UTF-8.
    """
    decode = make_arrow_udf("binary", lambda: Decoder(vocabulary.value))
    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def merge_chunks_at_boundaries(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the ``text`` of each numbered ``piece``: whole pre-tokens between shared boundaries.

    If a pre-token spans an entire overlap, the chunks share no boundary and merge into one piece.
    """
    chunk_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    shared_boundary = F.array_min(
        F.array_intersect("head", F.lag("tail").over(chunk_window))
    )
    split_offset = F.coalesce("seam", F.lit(0))
    prefix = F.struct(F.col("piece") - 1, F.substring("text", 1, split_offset))
    suffix = F.struct(
        F.col("piece") + 0,
        F.substring("text", split_offset + 1, chunking.stride - split_offset),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("chunk", "text")))
    return (
        _split_into_chunks(texts, chunking)
        .select("*", _find_overlap_boundaries(chunking).alias("boundaries"))
        .select("*", "boundaries.*")
        .withColumn("seam", shared_boundary)
        .withColumn("piece", F.count("seam").over(chunk_window))
        .select(
            *_DOCUMENT_COLUMNS,
            "chunk",
            F.inline(F.array(prefix, suffix)).alias("piece", "text"),
        )
        .where(F.col("text") != "")
        .groupBy(*_DOCUMENT_COLUMNS, "piece")
        .agg(F.array_join(sorted_parts["text"], "").alias("text"))
    )


def _split_into_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Chunk texts and shuffle the chunks. Duplicate rows are merged and counted in ``copies``."""
    strides = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunking.stride}}}+"), 0)
    next_strides = F.slice("strides", 2, F.size("strides"))
    chunks = F.zip_with(
        "strides",
        next_strides,
        lambda current, following: F.concat_ws(
            "", current, F.substring(following, 1, chunking.overlap)
        ),
    )
    return (
        texts.select("doc_id", hash_text("text").alias("key"), strides.alias("strides"))
        .select("doc_id", "key", F.posexplode(chunks).alias("chunk", "text"))
        .groupBy("doc_id", "key", "chunk")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    )


def _find_overlap_boundaries(chunking: ChunkingConfig) -> Column:
    """Return the pre-token boundaries within a chunk's ``head`` and ``tail`` overlaps."""

    def find_in_chunk(chunk: str) -> dict[str, list[int]]:
        # The end of the chunk may have truncated its last pre-token or split the previous one.
        # Whitespace is split depending on what follows it, so a piece must not end in whitespace.
        starts = [match.start() for match in regex.finditer(SPLIT_PATTERN, chunk)][1:-2]
        safe_starts = [start for start in starts if not chunk[start - 1].isspace()]
        return {
            "head": [start for start in safe_starts if start < chunking.overlap],
            "tail": [
                start - chunking.stride
                for start in safe_starts
                if start >= chunking.stride
            ],
        }

    def find_in_batch(chunks: pa.Array) -> list[dict[str, list[int]]]:
        return [find_in_chunk(chunk) for chunk in chunks.to_pylist()]

    return make_arrow_udf("head array<int>, tail array<int>", lambda: find_in_batch)(
        F.col("text")
    )
