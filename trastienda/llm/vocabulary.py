"""Byte-level BPE vocabulary loading, pre-tokenization, encoding and decoding."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from trastienda.llm.ragged import RaggedArray, lengths_to_offsets

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# GPT-2 pre-tokenization pattern. Each match (pre-token) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long whitespace runs overflow tiktoken's regex stack, so they are encoded separately.
_LONG_WHITESPACE_LENGTH = 1 << 16
_LONG_WHITESPACE_PATTERN = rf"(?<!\s)(\s{{{_LONG_WHITESPACE_LENGTH},}})(?!\S)"


def load_vocabulary(
    spark: SparkSession, ranks_file: str | None = None
) -> Broadcast[list[bytes]]:
    """Read a ``.tiktoken`` file on the driver and broadcast the token bytes, indexed by token ID.

    Defaults to ``byte_bpe_multi_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
    fields = path.read_bytes().split()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if set(tokens) != set(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must run from 0 without gaps")
    return spark.sparkContext.broadcast([tokens[rank] for rank in range(len(tokens))])


class Encoder:
    """Encodes text as token IDs, with no special tokens."""

    def __init__(self, tokens: list[bytes]) -> None:
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._by_pre_token = self._encoding(SPLIT_PATTERN)

    def __call__(self, text: str) -> list[int]:
        if len(text) < _LONG_WHITESPACE_LENGTH:
            return self._by_pre_token.encode_ordinary(text)
        ids = []
        for i, part in enumerate(regex.split(_LONG_WHITESPACE_PATTERN, text)):
            ids += (
                self._as_one_space if i % 2 else self._by_pre_token
            ).encode_ordinary(part)
        return ids

    @cached_property
    def _as_one_space(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


class Decoder:
    """Decodes each list of token IDs to bytes."""

    def __init__(self, tokens: list[bytes]) -> None:
        lengths = [len(token) for token in tokens]
        self._tokens = RaggedArray(
            np.frombuffer(b"".join(tokens), np.uint8), lengths_to_offsets(lengths)
        )

    def __call__(self, id_lists: pa.Array) -> list[bytes]:
        ids = RaggedArray.from_arrow(id_lists)
        if (
            ids.values.min(initial=0) < 0
            or ids.values.max(initial=0) >= self._tokens.n_lists
        ):
            raise ValueError("a token ID is not in the vocabulary")
        token_bytes = self._tokens.take(ids.values)
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
        return [texts.at(row).tobytes() for row in range(texts.n_lists)]
