"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose inputs are the text features and the probabilities of the
preceding categories. Training uses out-of-fold probabilities: in-sample ones would be far more
confident than those on unseen text, and later models would give them too much weight.

Spark counts words and stems in the labelled sample and selects the predictive terms. The models are
fitted on the driver using the resulting small matrix, and Spark applies them to all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.batches import make_arrow_udf, to_lower_utf8_bytes
from trastienda.llm.logistic import LogisticModel, SparseMatrix, fit_logistic
from trastienda.llm.ragged import RaggedArray, lengths_to_offsets
from trastienda.llm.texts import hash_text, clean_text
from trastienda.llm.words import PUNCTUATION_SPLIT_TABLE, word_hashes
from trastienda.workspace import materialize, scratch_scope

_STEM_BYTES = 5
# Added to the word count when computing term rates, to smooth the rates of very short texts.
_PRIOR_WORDS = 50
# Sublinear scaling, so that several distinct predictive terms outweigh one repeated term.
_TERM_RATE_EXPONENT = 0.75

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training parameters for the classifier chain.

    At most ``max_examples`` labelled documents are sampled by ID hash. Each model uses every term
    in the sample whose co-occurrence with its label is at least ``min_z_score`` standard
    deviations above chance.
    """

    max_examples: int = 20_000
    min_z_score: float = 3.0
    folds: int = 4
    ridge: float = 0.3


class ClassifierChain(NamedTuple):
    categories: tuple[str, ...]
    terms: np.ndarray
    models: list[LogisticModel]

    def probabilities(self, text: Column) -> Column:
        """Return an array column with the probability of each category."""

        def predict(features: SparseMatrix) -> pa.Array:
            probs = np.empty((features.shape[0], 0))
            for model in self.models:
                probs = np.column_stack([probs, model.probabilities(features, probs)])
            return RaggedArray(
                probs.ravel(), np.arange(len(probs) + 1) * probs.shape[1]
            ).to_arrow()

        return _make_feature_udf(self.terms, "array<double>", predict)(clean_text(text))


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit one model per 0/1 column of ``labels``, in the order given by ``categories``.

    A null label excludes the document from that category's model only. Texts are deduplicated, and
    conflicting labels resolve to positive. Labels with no matching document are ignored. If there
    are no labels, every predicted probability is 0.5.
    """
    with scratch_scope(documents.sparkSession):
        examples = materialize(_sample_examples(documents, labels, categories, config))
        terms = _select_candidate_terms(examples, len(categories), config)
        features, targets, folds = _build_training_matrix(
            examples, terms, len(categories)
        )

    models = []
    previous_probs = np.empty((len(folds), 0))
    for target in targets.T:
        models.append(_fit_classifier(features, previous_probs, target, config))
        if len(models) == len(categories):
            break
        out_of_fold = np.empty(len(folds))
        for held_out in (folds == fold for fold in range(config.folds)):
            model = _fit_classifier(
                features, previous_probs, np.where(held_out, np.nan, target), config
            )
            out_of_fold[held_out] = model.probabilities(features, previous_probs)[
                held_out
            ]
        previous_probs = np.column_stack([previous_probs, out_of_fold])
    return ClassifierChain(tuple(categories), terms, models)


def classify(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` column per category, and a ``toxic`` flag for each row.

    A row is toxic if the last category's probability is strictly greater than ``threshold``. Texts
    are scored on their term rates and never truncated. Null text is treated as empty and scored
    like any text with no known terms. Duplicate rows are preserved, ``doc_id`` may be null, other
    columns are ignored, and empty input produces empty output.
    """
    probs = F.col("probabilities")
    prob_cols = [probs[i].alias(f"p_{name}") for i, name in enumerate(chain.categories)]
    scored = documents.select(
        "doc_id", chain.probabilities(F.col("text")).alias("probabilities")
    )
    return scored.select(
        "doc_id", *prob_cols, (F.element_at(probs, -1) > threshold).alias("toxic")
    )


def remove_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`classify` flags as toxic, preserving all columns."""
    return documents.where(
        F.element_at(chain.probabilities(F.col("text")), -1) <= threshold
    )


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> DataFrame:
    """Sample labelled documents and return each distinct text with its ``fold`` and ``labels``."""
    doc_labels = F.array(*(F.max(F.col(name).cast("double")) for name in categories))
    sampled_labels = (
        labels.dropna(subset=["doc_id"])
        .dropna(how="all", subset=list(categories))
        .groupBy("doc_id")
        .agg(doc_labels.alias("labels"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    merged_labels = F.array(
        *(F.max(F.col("labels")[i]) for i in range(len(categories)))
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(hash_text("text").alias("key"))
        .agg(F.first(clean_text("text")).alias("text"), merged_labels.alias("labels"))
        .withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(config.folds)))
    )


def _select_candidate_terms(
    examples: DataFrame, n_categories: int, config: ChainTrainingConfig
) -> np.ndarray:
    """Return the terms that any model could select, on the full sample or with one fold held out.

    Each model repeats feature selection on its own training rows to avoid leaking held-out labels.
    """
    count_exprs = [
        F.count_if(
            (F.col("fold") != held_out) & (F.col("labels")[category_index] == label)
        )
        for category_index in range(n_categories)
        for held_out in range(-1, config.folds)
        for label in (1, 0)
    ]
    totals = examples.agg(*count_exprs).first()
    count_names = [f"n{i}" for i in range(len(count_exprs))]
    z_scores = [
        _z_score(
            F.col(count_names[i]),
            F.col(count_names[i + 1]),
            _smoothed_positive_rate(*totals[i : i + 2]),
        )
        for i in range(0, len(count_exprs), 2)
    ]
    distinct_terms_udf = make_arrow_udf(
        "array<bigint>", lambda: lambda texts: _terms(texts).distinct().to_arrow()
    )
    candidate_terms = (
        examples.select(
            "fold", "labels", F.explode(distinct_terms_udf(F.col("text"))).alias("term")
        )
        .groupBy("term")
        .agg(*(expr.alias(name) for expr, name in zip(count_exprs, count_names)))
        .where(F.greatest(*z_scores) >= config.min_z_score)
        .select("term")
    )
    return np.sort(candidate_terms.toArrow()["term"].to_numpy()).view(np.uint64)


def _build_training_matrix(
    examples: DataFrame, terms: np.ndarray, n_categories: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels (NaN for null) and folds in a deterministic order."""

    def to_sparse_rows(features: SparseMatrix) -> pa.Array:
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=features.shape[0])
        )
        flat_arrays = (
            features.columns.astype(np.int32),
            features.values.astype(np.float32),
        )
        list_arrays = [RaggedArray(array, offsets).to_arrow() for array in flat_arrays]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    feature_udf = _make_feature_udf(
        terms, "columns array<int>, values array<float>", to_sparse_rows
    )
    labels = F.transform(
        "labels", lambda label: F.coalesce(label, F.lit(np.nan))
    ).alias("labels")
    sample = (
        examples.select(
            "key", "fold", labels, feature_udf(F.col("text")).alias("cells")
        )
        .select("key", "fold", "labels", "cells.*")
        .toArrow()
        .sort_by("key")
    )
    targets, columns, values = map(RaggedArray.from_arrow, sample.columns[2:])
    features = SparseMatrix(
        columns.owners, columns.values, values.values, (len(sample), len(terms))
    )
    return features, targets.values.reshape(-1, n_categories), sample["fold"].to_numpy()


def _fit_classifier(
    features: SparseMatrix,
    previous_probs: np.ndarray,
    labels: np.ndarray,
    config: ChainTrainingConfig,
) -> LogisticModel:
    """Fit a logistic regression on terms scaled by their squared log-count ratio.

    The scaling is adapted from Wang and Manning (2012). It makes the ridge penalty shrink
    discriminative terms less than terms that are merely frequent.
    """
    binary_features = features._replace(values=np.ones(1))
    n_positive, n_negative = (
        binary_features.column_sums(labels == label) for label in (1, 0)
    )
    positive_rate = _smoothed_positive_rate((labels == 1).sum(), (labels == 0).sum())
    log_ratio = np.log(
        (n_positive / positive_rate + 2) / (n_negative / (1 - positive_rate) + 2)
    )
    scales = np.where(
        _z_score(n_positive, n_negative, positive_rate) >= config.min_z_score,
        log_ratio**2,
        0,
    )
    model = fit_logistic(features.scaled(scales), previous_probs, labels, config.ridge)
    return model._replace(sparse_weights=model.sparse_weights * scales)


def _smoothed_positive_rate(n_positive: int, n_negative: int) -> float:
    return (n_positive + 1) / (n_positive + n_negative + 2)


def _z_score(n_positive: Numbers, n_negative: Numbers, positive_rate: float) -> Numbers:
    total = n_positive + n_negative
    return (n_positive - total * positive_rate) / (
        (total + 1) * positive_rate * (1 - positive_rate)
    ) ** 0.5


def _terms(texts: pa.Array) -> RaggedArray:
    """Return hashes for each word and its stem; stems generalize to unseen inflections."""
    lowercased = to_lower_utf8_bytes(texts)
    words, stems = (
        word_hashes(lowercased, PUNCTUATION_SPLIT_TABLE, size)
        for size in (None, _STEM_BYTES)
    )
    return RaggedArray(
        np.column_stack([words.values, ~stems.values]).ravel(), words.offsets * 2
    )


def _make_feature_udf(
    terms: np.ndarray, return_type: str, transform: Callable[[SparseMatrix], pa.Array]
) -> Callable[[Column], Column]:
    """Build a UDF that extracts text features and passes them to ``transform``.

    Each feature is a term's smoothed rate per 100 words, scaled sublinearly.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        term_index = pd.Index(terms)

        def process_batch(texts: pa.Array) -> pa.Array:
            text_terms = _terms(texts)
            columns = term_index.get_indexer(text_terms.values)
            known_terms, counts = (
                text_terms.with_values(columns).where(columns >= 0).counted()
            )
            rates = (
                100
                * counts
                / (text_terms.lengths / 2 + _PRIOR_WORDS)[known_terms.owners]
            )
            shape = len(texts), len(terms)
            return transform(
                SparseMatrix(
                    known_terms.owners,
                    known_terms.values,
                    rates**_TERM_RATE_EXPONENT,
                    shape,
                )
            )

        return process_batch

    return make_arrow_udf(return_type, make_batch_fn)
