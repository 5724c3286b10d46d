"""Vectorized 64-bit hashing of words and word n-grams for batches of texts.

The collision probability for any two distinct words or n-grams is 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# SplitMix64 constants.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _make_split_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_SPLIT_TABLE = _make_split_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _make_split_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def word_hashes(
    texts: Sequence[bytes], split_table: bytes, stem_bytes: int | None = None
) -> RaggedArray:
    """Hash the words of each UTF-8 text after lowercasing A-Z.

    ``split_table`` is either ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``, which
    splits on every non-alphanumeric ASCII character. If ``stem_bytes`` is set, words are truncated
    to that many bytes before hashing.
    """
    buffer = b" ".join([b"", *texts, b" " * 7]).translate(split_table)
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(buffer, np.uint8) == ord(" "))) + 1
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)

    # Hash words in 8-byte chunks, mixing in the remaining length to distinguish chunk positions.
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining_bytes = np.repeat(ends, n_chunks) - chunk_starts
    chunks = (
        byte_windows(buffer)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunks += remaining_bytes.view(np.uint64) * ODD_MULTIPLIER
    hashes = np.add.reduceat(mix64(chunks), lengths_to_offsets(n_chunks)[:-1])
    return RaggedArray(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. A shorter, non-empty text yields one shingle."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(words.n_lists)
    return RaggedArray(
        mix64(rolling_hashes(padded, width)[concat_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash for each full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= ODD_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each full 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
