"""Extended-prefix signatures for set similarity joins, with no false negatives.

Implements the k-wise scheme of Wang et al. (2016). Tokens are globally ordered by frequency class,
then by hash. Each rare (class 1) token is a signature on its own. Class ``k`` is hash-partitioned
into groups, and its signatures are the ``k``-token combinations within each group, which are far
more selective than single frequent tokens.

A group with ``n`` tokens in a prefix has a *coverage* of ``n - k + 1``: the number of tokens that
another set must be missing to share none of the group's signatures. A set's prefix is extended
until its coverage exceeds the maximum number of tokens a similar set can be missing by
``1 + extra_coverage``. Similar sets then share at least that many signatures.

A signature's *position* is the coverage before its last token. Each position at which two sets
share no signature implies a token missing from the other set, provided its prefix extends that far.

The number of groups depends on set size, so each size *band*, from one power of two to the next,
has its own grouping. A set generates signatures for every band that could contain a similar set of
equal or smaller size.
"""

from __future__ import annotations

from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

from trastienda.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from trastienda.llm.words import ODD_MULTIPLIER, mix64

MAX_CLASSES = 4
_CLASS_SHIFT = np.uint64(62)
_MAX_TOKENS_PER_GROUP = 16

Size = TypeVar("Size", Column, int)


class PrefixSignatures(NamedTuple):
    signatures: RaggedArray
    positions: RaggedArray
    min_shared: np.ndarray


def compute_signatures(
    sets: RaggedArray, classes: np.ndarray, n_classes: int, min_percent: int
) -> PrefixSignatures:
    """Return each set's signatures, their positions, and the minimum number a similar set shares.

    ``classes`` holds each token's 1-based frequency class. Two sets are similar if their Jaccard
    similarity is at least ``min_percent`` percent.
    """
    n_classes = _count_usable_classes(n_classes, min_percent / 100)
    class_bits = (
        np.minimum(classes, n_classes).astype(np.uint64) - np.uint64(1)
    ) << _CLASS_SHIFT
    sorted_sets = sets.with_values(
        class_bits | (sets.values >> np.uint64(2))
    ).in_order()

    lowest_bands = _size_band(_min_overlap(sets.lengths, min_percent))
    n_bands = _size_band(sets.lengths) - lowest_bands + 1
    set_indices = np.repeat(np.arange(sets.n_lists), n_bands)
    bands = concat_ranges(lowest_bands, n_bands)
    band_rows, *signature_arrays = _compute_band_signatures(
        sorted_sets.take(set_indices), bands, n_classes, min_percent
    )
    indices_by_set = RaggedArray.from_owners(
        np.arange(len(band_rows)), set_indices[band_rows], sets.n_lists
    )
    return PrefixSignatures(
        *(
            indices_by_set.with_values(values[indices_by_set.values])
            for values in signature_arrays
        ),
        1 + _extra_coverage(lowest_bands, min_percent),
    )


def max_candidate_size(size: Size, n_missing: Size, min_percent: int) -> Size:
    """Return the maximum size of a similar set that lacks ``n_missing`` of this set's tokens."""
    return (100 + min_percent) * (size - n_missing) / min_percent - size


def positions_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    )


def _compute_band_signatures(
    sets: RaggedArray, bands: np.ndarray, n_classes: int, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the set index, hash and position of every signature as parallel arrays."""
    tokens, set_indices = sets.values, sets.owners
    extra_coverage = _extra_coverage(bands, min_percent)

    # Up to k - 1 tokens per group add no coverage, so limit the number of groups to ensure that
    # even the smallest set in a band reaches its required coverage.
    slack = _min_overlap(1 << bands, min_percent) - 1 - extra_coverage
    n_groups = (slack // max(sum(range(n_classes)), 1))[set_indices]
    widths = np.where(n_groups > 0, (tokens >> _CLASS_SHIFT).astype(np.int64) + 1, 1)
    group_ids = (
        (tokens >> np.uint64(32)).astype(np.int64) & (1 << 30) - 1
    ) * n_groups >> 30
    rank_in_group = positions_within_runs(
        mark_run_starts(set_indices, widths, group_ids)
    )

    adds_coverage = rank_in_group >= widths - 1
    cumulative_coverage = lengths_to_offsets(adds_coverage)
    required_coverage = (
        sets.lengths - _min_overlap(sets.lengths, min_percent) + 1 + extra_coverage
    )
    prior_coverage = (
        cumulative_coverage[:-1] - cumulative_coverage[sets.offsets[:-1]][set_indices]
    ).astype(np.int32)
    is_signature_end = adds_coverage & (prior_coverage < required_coverage[set_indices])

    results = []
    for width in range(1, n_classes + 1):
        token_indices = np.flatnonzero(is_signature_end & (widths == width))
        hashes = mix64(
            tokens[token_indices]
            + bands[set_indices[token_indices]].view(np.uint64) * ODD_MULTIPLIER
        )
        positions = prior_coverage[token_indices]
        for _ in range(width - 1):
            n_choices = rank_in_group[token_indices]
            token_indices = concat_ranges(token_indices - n_choices, n_choices)
            positions = np.repeat(positions, n_choices)
            hashes = mix64(np.repeat(hashes, n_choices) + tokens[token_indices])
        results.append((set_indices[token_indices], hashes, positions))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _count_usable_classes(n_classes: int, threshold: float) -> int:
    """Cap the class count: low thresholds force fewer, larger groups with too many combinations."""
    max_set_size = 2 / threshold
    slack = max(2 * threshold - 1, threshold / 2)
    return max(
        n
        for n in range(1, n_classes + 1)
        if max_set_size * sum(range(n)) / slack <= _MAX_TOKENS_PER_GROUP
    )


def _min_overlap(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Return the minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-sizes * min_percent // 100)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1


def _extra_coverage(bands: np.ndarray, min_percent: int) -> np.ndarray:
    """Return each band's extra coverage, which at most doubles what its smallest set requires."""
    overlap = _min_overlap(1 << bands, min_percent)
    return np.minimum((1 << bands) - overlap, (overlap - 1) // 2)
