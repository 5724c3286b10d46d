"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is split into eight binary decisions, each with its own context tree: the root is the
empty context, and each level adds one more preceding byte. A node's Krichevsky-Trofimov estimate
``Pe`` is the probability of the bits seen in its context, and its weighted probability is
``Pw = (Pe + product of the children's Pw) / 2``, a mixture over all prunings of the tree.

Both depend only on counts, not on order, so the trees are built from a single count of the corpus's
byte n-grams. N-grams that differ only in their first and last bytes form a *subtree* of at most
65,536 n-grams, however frequent their context is. Subtrees are hash-partitioned into batches and
weighted in NumPy. Spark aggregates the upper levels one at a time, then propagates their
predictions back down. The model is static: scoring a text does not update the trained trees.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.naming import alias_columns
from trastienda.llm.batches import Columns, map_groups, to_utf8_bytes
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from trastienda.llm.token_tables import (
    HEAD_TOKENS,
    flag_training_texts,
    compute_token_counts,
    sum_token_values_per_text,
)
from trastienda.llm.words import byte_windows
from trastienda.operators.joins import lookup_join
from trastienda.workspace import (
    materialize,
    materialize_counting,
    materialize_with_cleanup,
    get_shuffle_partitions,
)

# This byte never occurs in valid UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"
_NGRAMS_PER_BATCH = 1 << 15
_BATCHES_PER_TASK = 4
_SUM_COLUMNS = ("zeros", "ones", "log_weighted")


def context_tree_scores(
    documents: DataFrame, trains: Column, depth: int = 4, head_tokens: int = HEAD_TOKENS
) -> DataFrame:
    """Score each distinct text with a model trained on the rows where ``trains`` is true.

    Contexts are up to ``depth`` bytes long. The result has the text's ``key`` (see
    :func:`~trastienda.llm.texts.hash_text`), ``log10_probability`` and ``bits_per_byte``.

    A-Z are lower-cased, and the end-of-text marker counts as a byte, so a null or empty text has
    length one. Texts are never truncated, and duplicate rows all count in training. Without
    training data, each byte costs eight bits. Other columns are used only by ``trains``, and empty
    input produces empty output.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    texts = flag_training_texts(documents, trains)
    tokenize = partial(_extract_byte_ngrams, depth=depth)

    def compute() -> DataFrame:
        model = materialize(
            _compute_ngram_log_probs(
                _assign_batches(compute_token_counts(texts, tokenize), depth), depth
            )
        )
        return sum_token_values_per_text(texts, tokenize, model, head_tokens).select(
            "key",
            F.col("total").alias("log10_probability"),
            (-F.col("total") / math.log10(2) / F.col("n_tokens")).alias(
                "bits_per_byte"
            ),
        )

    return materialize_with_cleanup(documents.sparkSession, compute)


class _TreeLevel(NamedTuple):
    """The sorted ``nodes`` at one tree depth, with their bit counts and weights.

    A node ID packs the context, a sentinel 1 bit and the bits of the current byte so far.
    ``own_share`` is the mixture weight of a node's own estimate relative to its children's.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    """Pack each byte and the ``depth`` bytes before it into one little-endian integer."""
    lowercased = [text.lower() for text in to_utf8_bytes(texts)]
    lengths = np.array([len(text) for text in lowercased])
    windows = byte_windows((BOUNDARY * depth).join([b"", *lowercased, bytes(8)]))
    ngrams = windows[
        concat_ranges(lengths_to_offsets(lengths + depth)[:-1], lengths + 1)
    ]
    return RaggedArray(
        ngrams & np.uint64((1 << 8 * (depth + 1)) - 1), lengths_to_offsets(lengths + 1)
    )


def _assign_batches(ngrams: DataFrame, depth: int) -> DataFrame:
    """Materialize the n-grams and add a ``batch`` column by hashing each one's subtree key."""
    ngrams, n_ngrams = materialize_counting(ngrams)
    min_batches = _BATCHES_PER_TASK * get_shuffle_partitions(ngrams.sparkSession)
    n_batches = max(math.ceil(n_ngrams / _NGRAMS_PER_BATCH), min_batches)
    subtree_key = F.shiftright("token", 8).bitwiseAND((1 << 8 * (depth - 1)) - 1)
    return ngrams.withColumn("batch", F.pmod(F.xxhash64(subtree_key), F.lit(n_batches)))


def _compute_ngram_log_probs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``token``, ``count`` and ``value``: log10 P(last byte | context)."""

    def summarize_subtrees(rows: pa.Table) -> Columns:
        _, roots = _build_subtree_levels(rows, depth)
        sums = {name: getattr(roots, name) for name in _SUM_COLUMNS}
        batch = np.full(len(roots.nodes), rows["batch"][0].as_py())
        return {"batch": batch, "node": _get_parent_nodes(roots.nodes), **sums}

    def predict(rows: pa.Table, ancestors: pa.Table) -> pa.Table:
        nodes, bits = _expand_bit_decisions(rows["token"].to_numpy(), depth)
        probabilities = np.zeros(len(bits))
        for level in _build_subtree_levels(rows, depth):
            indices = np.searchsorted(level.nodes, nodes)
            zeros = level.zeros[indices]
            ones = level.ones[indices]
            estimates = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            probabilities += level.own_share[indices] * (estimates - probabilities)
            nodes = _get_parent_nodes(nodes)
        ancestors = ancestors.sort_by("node")
        indices = np.searchsorted(ancestors["node"].to_numpy(), nodes)
        zeros, ones, remaining_weight = (
            ancestors[n].to_numpy()[indices] for n in ("p_zeros", "p_ones", "rest")
        )
        log_probs = np.log10(
            np.where(bits, ones, zeros) + remaining_weight * probabilities
        )
        return rows.drop("batch").append_column(
            "value", [log_probs.reshape(-1, 8).sum(axis=1)]
        )

    schema = "batch bigint, node bigint, zeros double, ones double, log_weighted double"
    subtree_stats = materialize(
        map_groups(ngrams.groupBy("batch"), summarize_subtrees, schema)
    )
    ancestor_predictions = lookup_join(
        subtree_stats.select("batch", "node"),
        _mix_ancestor_predictions(subtree_stats, depth - 2),
        ["node"],
    )
    batches = ngrams.groupBy("batch").cogroup(ancestor_predictions.groupBy("batch"))
    return batches.applyInArrow(predict, "token bigint, count bigint, value double")


def _mix_ancestor_predictions(child_stats: DataFrame, depth: int) -> DataFrame:
    """Mix the prediction of each ``node`` at ``depth`` with its ancestors', given its child stats.

    ``p_zeros`` and ``p_ones`` are the weighted probabilities contributed by the node and its
    ancestors. ``rest`` is the mixture weight remaining for its children.
    """

    @F.arrow_udf("log_weighted double, own_share double")
    def weights_udf(
        zeros: pa.Array, ones: pa.Array, log_children: pa.Array
    ) -> pa.Array:
        weights = _weights(zeros.to_numpy(), ones.to_numpy(), log_children.to_numpy())
        return pa.StructArray.from_arrays(weights, ["log_weighted", "own_share"])

    level = materialize(
        child_stats.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumn("weights", weights_udf(*_SUM_COLUMNS))
        .select("node", "zeros", "ones", "weights.*")
    )
    if depth:
        parent = F.shiftleft(F.shiftright("node", 16), 8) + F.col("node").bitwiseAND(
            0xFF
        )
        parent_predictions = _mix_ancestor_predictions(
            level.withColumn("node", parent), depth - 1
        )
        parent_predictions = parent_predictions.withColumnRenamed("node", "parent")
        level = lookup_join(
            level.withColumn("parent", parent), parent_predictions, ["parent"]
        )
    else:
        level = level.withColumns(
            {"p_zeros": F.lit(0.0), "p_ones": F.lit(0.0), "rest": F.lit(1.0)}
        )
    remaining_weight = F.col("rest")
    own_share = F.col("own_share")
    weight_per_bit = remaining_weight * own_share / (F.col("zeros") + F.col("ones") + 1)
    mixed_probs = {
        f"p_{n}": F.col(f"p_{n}") + weight_per_bit * (F.col(n) + 0.5)
        for n in ("zeros", "ones")
    }
    return level.select(
        "node",
        *alias_columns(mixed_probs),
        (remaining_weight * (1 - own_share)).alias("rest"),
    )


def _expand_bit_decisions(
    ngrams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value for each of the eight decisions of every n-gram."""
    symbols = ngrams[:, None] >> 8 * depth
    contexts = ngrams[:, None] & (1 << 8 * depth) - 1
    remaining_bits = np.arange(8, 0, -1)
    leaves = contexts << 8 | (symbols | 256) >> remaining_bits
    return leaves.ravel(), (symbols >> remaining_bits - 1 & 1).ravel()


def _build_subtree_levels(
    ngrams: pa.Table, depth: int
) -> tuple[_TreeLevel, _TreeLevel]:
    """Build the leaf level and its parent level from the n-grams of complete subtrees."""
    nodes, bits = _expand_bit_decisions(ngrams["token"].to_numpy(), depth)
    counts = np.repeat(ngrams["count"].to_numpy(), 8)
    leaves = _build_weighted_level(nodes, counts * (1 - bits), counts * bits, None)
    return leaves, _build_weighted_level(
        _get_parent_nodes(leaves.nodes), leaves.zeros, leaves.ones, leaves.log_weighted
    )


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest byte of its context."""
    return nodes >> 16 << 8 | nodes & 0xFF


def _build_weighted_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
) -> _TreeLevel:
    """Sum the inputs by node and compute the weights. ``log_children`` is None for leaves."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    child_log_sums = (
        None if log_children is None else np.bincount(inverse, log_children)
    )
    return _TreeLevel(nodes, zeros, ones, *_weights(zeros, ones, child_log_sums))


def _weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log weighted probability and the mixture weight of its own estimate."""
    log_estimate = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_estimate -= math.log(math.pi)
    if log_children is None:
        return log_estimate, np.ones(len(zeros))
    log_total = np.logaddexp(log_estimate, log_children)
    return log_total - math.log(2), np.exp(log_estimate - log_total)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), np.float64)[inverse]
