"""Language identification with a byte-level bidirectional recurrent network.

Following Kocmi and Bojar (2017), each text is split into windows, and the network predicts a
probability per language at every position. Windows do not overlap, so windows from many texts, or
from one very long text, can be batched together. Document probabilities are mean-pooled over the
bytes, excluding ASCII digits, punctuation and whitespace.

Spark collects a bounded sample of windows, the network is trained on that sample in NumPy, and
inference runs on each input partition without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf, list_of_structs, to_utf8_bytes
from trastienda.llm.gru import PADDING, GruNetwork, train
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets, mark_run_starts
from trastienda.llm.texts import clean_text
from trastienda.operators.picking import top_n_per_key
from trastienda.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# Large enough to amortize Python loop overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1024
_POOLING_MASK = np.array(
    [chr(code).isalpha() or code > 127 for code in range(256)] + [0], np.float32
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Settings for training on ``windows_per_example`` windows from up to ``max_examples`` texts.

    Texts are sampled by hash, with an equal quota per language. Each of the ``steps`` training
    steps draws a batch of ``batch_windows`` windows, sampling languages uniformly.
    """

    max_examples: int = 2000
    windows_per_example: int = 8
    window_bytes: int = 128
    n_units: int = 12
    steps: int = 200
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.max_examples,
            self.windows_per_example,
            self.window_bytes,
            self.n_units,
        )
        if min(*sizes, self.steps, self.batch_windows) < 1:
            raise ValueError("all sizes and counts of a training must be positive")


class LanguageModel(NamedTuple):
    """A trained network and its sorted ``languages``, with one output label per language."""

    languages: tuple[str, ...]
    network: GruNetwork
    window_bytes: int


def train_language_model(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language identification model using only the ``text`` and ``lang`` columns.

    Rows with a null language, null text or no letters are skipped. Texts are deduplicated per
    language, and windows are sampled across the full text regardless of its length. The result
    does not depend on row order. Empty input produces a model with no languages.
    """
    with scratch_scope(documents.sparkSession):
        sample = _sample_windows(documents, config).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    labels = encoded.indices.to_numpy()
    windows = _windows(sample["window"], config.window_bytes).values
    rng = np.random.default_rng(config.seed)
    class_sizes = np.bincount(labels)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            batch_labels = rng.integers(len(languages), size=config.batch_windows)
            yield windows[
                lengths_to_offsets(class_sizes)[batch_labels]
                + rng.integers(class_sizes[batch_labels])
            ], batch_labels

    network = GruNetwork.untrained(config.n_units, len(languages), rng)
    if len(languages) > 1:
        network = train(network, generate_batches(), config.steps, config.learning_rate)
    return LanguageModel(languages, network, config.window_bytes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, language ``probabilities``, top ``language`` and ``score``.

    Predictions use only the text, without truncation. Ties go to the first language in sorted
    order. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with a score of 0 and no probabilities. Duplicate rows are preserved, ``doc_id`` may be
    null, other columns are ignored, and empty input produces empty output.
    """
    predict_udf = make_arrow_udf(
        "array<double>", lambda: lambda texts: _mean_pool_probabilities(texts, model)
    )
    languages = _language_array(model)
    probabilities = F.col("found")
    by_language = F.map_from_arrays(languages, probabilities)
    top_score = F.array_max(probabilities)
    language = F.element_at(
        languages, F.array_position(probabilities, top_score).cast("int")
    )
    return documents.select(
        "doc_id", predict_udf(_text_with_letters_or_empty()).alias("found")
    ).select(
        "doc_id",
        F.map_filter(by_language, lambda _, probability: probability > 0).alias(
            "probabilities"
        ),
        F.when(top_score > 0, language).otherwise(UNDETERMINED).alias("language"),
        F.coalesce(top_score, F.lit(0.0)).alias("score"),
    )


def find_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Segment mixed-language texts into one row per span with the same predicted ``language``.

    Each span has a ``doc_id``, a ``start`` and an exclusive ``end`` in code points. Undetermined
    texts produce no spans. Other edge cases are handled as in :func:`identify_languages`.
    """
    return_type = "array<struct<start: bigint, end: bigint, label: bigint>>"
    runs = make_arrow_udf(
        return_type, lambda: lambda texts: _find_language_runs(texts, model)
    )(_text_with_letters_or_empty())
    language = F.get(_language_array(model), F.col("label").cast("int")).alias(
        "language"
    )
    return documents.select("doc_id", F.inline(runs)).select(
        "doc_id", "start", "end", language
    )


def _text_with_letters_or_empty() -> Column:
    text = clean_text("text")
    return F.when(text.rlike(r"\p{L}"), text).otherwise("")


def _language_array(model: LanguageModel) -> Column:
    return F.lit(list(model.languages)).cast("array<string>")


def _sample_windows(documents: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Sample training rows of ``lang`` and ``window`` bytes, shuffling only hashes and windows."""
    labelled = documents.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("hash"), "text")
    distinct_keys = materialize(labelled.select("lang", "hash").distinct())
    n_languages = distinct_keys.select("lang").distinct().count()
    if n_languages > config.max_examples:
        raise ValueError(f"max_examples must be at least the {n_languages} languages")
    max_per_language = config.max_examples // max(n_languages, 1)
    sampled_keys = top_n_per_key(
        distinct_keys, ["lang"], ["hash"], max_per_language, "rank"
    )

    data, width = F.col("data"), config.window_bytes
    n_windows = F.least(
        F.ceil(F.length(data) / width), F.lit(config.windows_per_example)
    )
    n_start_positions = F.greatest(F.length(data) - width + 1, F.lit(1))
    windows = F.transform(
        F.sequence(F.lit(1), n_windows),
        lambda window_index: F.substring(
            data, F.pmod(F.xxhash64("hash", window_index), n_start_positions) + 1, width
        ),
    )
    return (
        labelled.join(F.broadcast(sampled_keys), ["lang", "hash"], "left_semi")
        .withColumn("data", clean_text("text").cast("binary"))
        .select("lang", F.explode(windows).alias("window"))
        .distinct()
    )


def _windows(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Lowercase A-Z and split each text into windows of ``width`` bytes, padding the last one."""
    lowercased = [text.lower() for text in to_utf8_bytes(texts)]
    window_counts = [-(-len(text) // width) for text in lowercased]
    # 0xFF never occurs in valid UTF-8, so it is a safe padding sentinel.
    padded = b"".join(
        text.ljust(count * width, b"\xff")
        for text, count in zip(lowercased, window_counts)
    )
    symbols = np.frombuffer(padded, np.uint8).astype(np.int16)
    symbols[symbols == 0xFF] = PADDING
    return RaggedArray(symbols.reshape(-1, width), lengths_to_offsets(window_counts))


def _predict_window_blocks(
    windows: np.ndarray, model: LanguageModel
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's slice and its probabilities, with shape (language, position, window)."""
    n_blocks = -(-len(windows) // _WINDOWS_PER_BLOCK) if model.languages else 0
    for block_index in range(n_blocks):
        block = slice(
            len(windows) * block_index // n_blocks,
            len(windows) * (block_index + 1) // n_blocks,
        )
        yield block, model.network.probabilities(windows[block])


def _mean_pool_probabilities(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return the mean language probabilities for each text, or all zeros for an empty text."""
    windows = _windows(texts, model.window_bytes)
    n_languages = len(model.languages)
    totals = np.zeros((len(texts), n_languages))
    text_indices = windows.owners
    for block, probabilities in _predict_window_blocks(windows.values, model):
        probabilities *= _POOLING_MASK.take(windows.values[block].T)
        np.add.at(totals, text_indices[block], probabilities.sum(axis=1).T)
    totals /= np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    return RaggedArray(
        totals.ravel(), np.arange(len(texts) + 1) * n_languages
    ).to_arrow()


def _find_language_runs(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return runs of characters with the same label, using the label of each one's first byte."""
    windows = _windows(texts, model.window_bytes)
    symbols = windows.values
    labels = np.full(windows.values.shape, -1)
    for block, probabilities in _predict_window_blocks(symbols, model):
        labels[block] = probabilities.argmax(axis=0).T
    is_char_start = (labels >= 0) & (symbols != PADDING) & (symbols >> 6 != 0b10)
    byte_labels = RaggedArray(labels.ravel(), windows.offsets * model.window_bytes)
    char_labels = byte_labels.where(is_char_start.ravel())

    is_run_start = mark_run_starts(char_labels.values, char_labels.owners)
    runs = char_labels.where(is_run_start)
    start_indices = np.flatnonzero(is_run_start)
    starts = start_indices - char_labels.offsets[runs.owners]
    ends = starts + np.diff(start_indices, append=len(is_run_start))
    return list_of_structs(runs.offsets, start=starts, end=ends, label=runs.values)
