import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support.rows import make_df, values
from trastienda.llm import queries, toxicity
from trastienda.llm.logistic import SparseMatrix, fit_logistic
from trastienda.llm.texts import hash_text
from trastienda.llm.toxicity import (
    ChainTrainingConfig,
    classify,
    train_chain,
    remove_toxic,
)

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 6)) * (rng.random((300, 6)) < 0.4)
    dense = rng.random((300, 1))
    labels = (matrix[:, 0] + dense[:, 0] + rng.normal(0, 0.3, 300) > 0.8).astype(float)
    labels[:50] = np.nan
    sparse = SparseMatrix(*matrix.nonzero(), matrix[matrix != 0], matrix.shape)
    model = fit_logistic(sparse, dense, labels, ridge=0.5)
    residuals = (model.probabilities(sparse, dense) - labels)[50:]
    assert residuals @ matrix[50:] + 0.5 * model.sparse_weights == pytest.approx(
        0, abs=0.05
    )
    assert residuals @ dense[50:] + 0.5 * model.dense_weights == pytest.approx(
        0, abs=0.05
    )


def reference_features(texts):
    """Return a dense matrix of sublinear term frequencies for words and their five-character prefixes."""
    words = [re.findall("[a-z0-9]+", text.lower()) for text in texts]
    counts = [
        Counter([*doc_words, *(f"{word[:5]}*" for word in doc_words)])
        for doc_words in words
    ]
    terms = sorted(set().union(*counts))
    matrix = np.array([[doc_counts[term] for term in terms] for doc_counts in counts])
    return (
        100 * matrix / (np.array([[len(doc_words)] for doc_words in words]) + 50)
    ) ** 0.75


def reference_probabilities(features, previous_probs, labels, config):
    """Fit a logistic regression on the labelled rows by Newton's method and score every row."""
    pos_counts, neg_counts = (
        (features[labels == label] > 0).sum(axis=0) for label in (1, 0)
    )
    is_labelled = ~np.isnan(labels)
    pos_rate = (np.nansum(labels) + 1) / (is_labelled.sum() + 2)
    doc_freqs = pos_counts + neg_counts
    z_scores = (pos_counts - doc_freqs * pos_rate) / np.sqrt(
        (doc_freqs + 1) * pos_rate * (1 - pos_rate)
    )
    scales = (
        np.log((pos_counts / pos_rate + 2) / (neg_counts / (1 - pos_rate) + 2)) ** 2
    )
    selected_features = (features * scales)[:, z_scores >= config.min_z_score]
    inputs = np.column_stack([selected_features, previous_probs, np.ones(len(labels))])
    ridge = config.ridge * np.diag([*np.ones(inputs.shape[1] - 1), 0.001])
    weights = np.zeros(len(ridge))
    train_inputs = inputs[is_labelled]
    for _ in range(50):
        probs = 1 / (1 + np.exp(-train_inputs @ weights))
        hessian = train_inputs.T * (probs * (1 - probs)) @ train_inputs + ridge
        weights -= np.linalg.solve(
            hessian, (probs - labels[is_labelled]) @ train_inputs + ridge @ weights
        )
    return 1 / (1 + np.exp(-inputs @ weights))


def test_classifier_chain_matches_dense_reference(spark, monkeypatch):
    # "grobnik" and "zarpate" are made-up placeholders for an insult and a threat.
    rng = random.Random(11)
    config = ChainTrainingConfig()
    texts = []
    labels = []
    for doc_id in range(300):
        insult = int(rng.random() < 0.3)
        threat = int(rng.random() < 0.2)
        toxic_words = [rng.choice(["grobnik", "Grobniks!"])] * (
            rng.random() < 0.1 + 0.7 * insult
        )
        toxic_words += (
            ["zarpate"] * (rng.random() < 0.1 + 0.7 * threat) * rng.randint(1, 2)
        )
        texts.append(" ".join(random_words(rng, rng.randint(10, 60), 80) + toxic_words))
        labels.append(
            (doc_id, insult, threat if doc_id % 5 else None, insult or threat)
        )
    docs_df = make_documents_df(spark, enumerate(texts))
    dense_inputs = []

    def fit_logistic_spy(sparse, dense, *args):
        dense_inputs.append(dense)
        return fit_logistic(sparse, dense, *args)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    predictions_df = classify(
        docs_df, train_chain(docs_df, make_df(spark, LABELS_SCHEMA, labels), CATEGORIES)
    )

    fold_col = F.pmod(F.xxhash64(hash_text("text")), F.lit(config.folds))
    folds = np.array(values(docs_df.select("doc_id", fold_col)))[:, 1]
    features = reference_features(texts)
    out_of_fold = fitted = np.empty((len(texts), 0))
    for target in np.array(labels, float).T[1:]:
        # Append an unlabelled copy of the rows with the fitted chain's inputs, for prediction only.
        stacked_inputs = np.vstack([features] * 2), np.vstack([out_of_fold, fitted])
        predicted = reference_probabilities(
            *stacked_inputs, np.append(target, target * np.nan), config
        )
        masked_targets = (
            np.where(folds == fold, np.nan, target) for fold in range(config.folds)
        )
        probs_by_fold = [
            reference_probabilities(features, out_of_fold, y, config)
            for y in masked_targets
        ]
        fitted = np.column_stack([fitted, predicted[len(texts) :]])
        out_of_fold = np.column_stack([out_of_fold, np.choose(folds, probs_by_fold)])
    training_order = [
        doc_id for _, doc_id in values(docs_df.select(hash_text("text"), "doc_id"))
    ]
    assert dense_inputs[-1] == pytest.approx(out_of_fold[training_order, :2], abs=0.01)
    assert np.array(values(predictions_df))[:, 1:4] == pytest.approx(fitted, abs=0.01)


def test_feature_selection_keeps_all_predictive_terms(spark):
    rows = [
        (n, " ".join(f"{word}x{n % 2}" for word in range(12_000 + n)))
        for n in range(30)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, None, None, n % 2) for n in range(30)]
    )
    assert (
        len(train_chain(make_documents_df(spark, rows), labels_df, ["toxic"]).terms)
        > 12_000
    )


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    docs_df, labels_df = (
        queries.read_table(spark, large_sample, t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    chain = train_chain(docs_df, labels_df.where(~is_held_out), ["quality", "toxic"])
    truth_df = labels_df.where(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    outcomes = values(
        classify(docs_df, chain).join(truth_df, "doc_id"), "truth", "toxic"
    )
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))


def test_later_models_use_earlier_category_predictions(spark):
    # "grobnik" and "zarpate" are made-up placeholders for an insult and a threat.
    rng, rows, labels = random.Random(5), [], []
    for doc_id in range(400):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        words = (
            random_words(rng, 40, 300) + ["Grobnik!"] * insult + ["zarpate"] * threat
        )
        rows.append((doc_id, " ".join(words)))
        labels.append(
            (doc_id, insult, threat if doc_id % 7 else None, insult or threat)
        )
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (901, 0, 0, 0),
        (902, None, None, None),
        (999, 1, 1, 1),
    ]
    chain = train_chain(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, labels),
        CATEGORIES,
    )
    assert (chain.models[2].dense_weights > 0).all()

    test_rows = [
        (1, "you GROBNIK"),
        (2, "w1 zarpate w2"),
        (3, "w1 w2 " * 200_000),
        *EDGE_CASE_ROWS,
    ]
    predictions_df = classify(make_documents_df(spark, test_rows), chain)
    flags_df = predictions_df.select(
        "doc_id", F.col("p_insult") > 0.5, F.col("p_threat") > 0.5, "toxic"
    )
    assert values(flags_df)[:2] == [(1, True, False, True), (2, False, True, True)]
    assert values(remove_toxic(make_documents_df(spark, test_rows), chain)) == values(
        make_documents_df(spark, test_rows[2:])
    )


def test_overfitted_category_gets_low_weight_in_next_model(spark):
    rng = random.Random(6)
    rows = [
        (n, " ".join(f"{rng.getrandbits(40):x}" for _ in range(5))) for n in range(300)
    ]
    labels = [(n, n % 2, None, n % 2) for n in range(300)]
    chain = train_chain(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        ["insult", "toxic"],
        ChainTrainingConfig(max_examples=200, min_z_score=0.5),
    )
    assert len(chain.terms) <= 200 * 10
    assert abs(chain.models[1].dense_weights[0]) < 1


def test_toxicity_scores_query_classifies_every_sample_document(spark, sample):
    predictions_df = queries.toxicity_scores(spark, sample)
    docs_df = queries.read_table(spark, sample, "documents")
    assert values(predictions_df, "doc_id") == values(docs_df, "doc_id")
    labels_df = queries.read_table(spark, sample, "labels").withColumnRenamed(
        "toxic", "truth"
    )
    with_text_df = predictions_df.join(docs_df.where("text IS NOT NULL"), "doc_id")
    outcomes = values(with_text_df.join(labels_df, "doc_id"), "truth", "toxic")
    assert (
        outcomes.count((1, True)) >= 9 * outcomes.count((1, False))
        and (1, True) in outcomes
    )
    assert outcomes.count((0, False)) >= 99 * outcomes.count((0, True))
