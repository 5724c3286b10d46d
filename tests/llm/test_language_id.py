"""Tests for language identification. The small corpora defined here use synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import make_df, values
from tests.support.sessions import get_query_plan
from trastienda.llm import queries
from trastienda.llm.gru import PADDING, GruNetwork
from trastienda.llm.language_id import (
    LanguageTrainingConfig,
    identify_languages,
    find_language_spans,
    train_language_model,
)

# The first two languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "up": ["abc", "bcd", "cda"],
    "down": ["cba", "dcb", "adc"],
    "far": ["жи", "шу", "é"],
}
SMALL_TRAINING_CONFIG = LanguageTrainingConfig(
    max_examples=60, window_bytes=32, steps=80, batch_windows=32
)


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, 30), lang)
        for lang in ["up"] * 200 + ["down"] * 30 + ["far"] * 3
    ]
    return [*rows, *[rows[0]] * 300, (None, "x"), ("12 + 3", "y"), ("abc", None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        make_labelled_df(spark, examples), SMALL_TRAINING_CONFIG
    )


def random_network():
    rng = np.random.default_rng(2)
    return GruNetwork(
        *(w + rng.normal(0, 0.3, w.shape) for w in GruNetwork.untrained(3, 2, rng))
    )


def reference_probabilities(network, window):
    """Compute per-byte language probabilities for one unpadded window, one byte at a time."""
    logits = np.tile(network.bias, (len(window), 1))
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.outputs.shape[1])
        for position in positions:
            input_proj = network.inputs[direction, :, window[position]]
            hidden_proj = [state @ weights for weights in network.recurrent[direction]]
            update, reset = (
                np.clip(input_proj[gate] + hidden_proj[gate], 0, 1) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += state @ network.outputs[direction]
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_backpropagation_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(3)
    windows = rng.integers(0, 5, (4, 9))
    labels = np.array([0, 1, 1, 0])
    windows[0, 6:] = PADDING
    _, gradient = network.loss_and_gradient(windows, labels)
    for name, weights in network._asdict().items():
        for _ in range(5):
            step = 1e-6 * rng.normal(size=weights.shape)
            perturbed = (network._replace(**{name: weights + s}) for s in (step, -step))
            loss_plus, loss_minus = (
                net.loss_and_gradient(windows, labels)[0] for net in perturbed
            )
            predicted_delta = 2 * np.vdot(getattr(gradient, name), step)
            assert predicted_delta == pytest.approx(loss_plus - loss_minus, rel=1e-4)


def test_mean_pools_letter_probabilities_across_windows(spark, model):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, 'up', n).upper()} 1, 2! {generate_text(rng, 'far', 9)}"
        for n in (0, 5, 3000)
    ]
    result_df = identify_languages(make_documents_df(spark, enumerate(texts)), model)
    assert "Exchange" not in get_query_plan(result_df)
    for doc_id, probabilities, language, score in result_df.collect():
        data = texts[doc_id].lower().encode()
        windows = (data[start : start + 32] for start in range(0, len(data), 32))
        byte_probabilities = np.vstack(
            [reference_probabilities(model.network, window) for window in windows]
        )
        pooled = byte_probabilities[[byte > 96 for byte in data]].mean(
            axis=0, dtype=float
        )
        assert probabilities == pytest.approx(
            dict(zip(model.languages, pooled)), abs=1e-4
        )
        assert score == probabilities[language] == max(probabilities.values())


def test_learns_character_order_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(5)
    labelled_texts = [
        (generate_text(rng, lang, 4), lang) for lang in list(SYLLABLES) * 20
    ]
    labelled_texts.append(
        (
            f"{generate_text(rng, 'up', 30_000)} {generate_text(rng, 'down', 60_000)}",
            "down",
        )
    )
    result_df = identify_languages(
        make_documents_df(spark, enumerate(text for text, _ in labelled_texts)), model
    )
    assert values(result_df, "doc_id", "language") == list(
        enumerate(lang for _, lang in labelled_texts)
    )


def test_spans_follow_language_boundaries(spark, model):
    rng = random.Random(6)
    parts = [generate_text(rng, "far", 40), generate_text(rng, "down", 40)]
    spans = values(
        find_language_spans(
            make_documents_df(spark, [(1, "".join(parts)), *EDGE_CASE_ROWS[:3]]), model
        )
    )
    char_labels = [
        language for _, start, end, language in spans for _ in range(start, end)
    ]
    expected = ["far"] * len(parts[0]) + ["down"] * len(parts[1])
    assert sum(a == b for a, b in zip(char_labels, expected, strict=True)) > 0.95 * len(
        expected
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (906, "12 + 3 = 😀 …"), (907, "字")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for doc_id, probabilities, language, score in predictions:
        if doc_id in (901, 902, 903, 906):
            assert (probabilities, language, score) == ({}, "und", 0)
        else:
            assert language in SYLLABLES and 1 / 3 <= score <= 1


def test_training_is_invariant_to_row_order_and_duplicates(spark, examples, model):
    retrained = train_language_model(
        make_labelled_df(spark, set(examples)).repartition(3), SMALL_TRAINING_CONFIG
    )
    assert retrained.languages == model.languages == ("down", "far", "up")
    assert all(map(np.array_equal, retrained.network, model.network))


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([("a", "up")], ("up", 1))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, verdict):
    model = train_language_model(make_labelled_df(spark, rows), SMALL_TRAINING_CONFIG)
    result_df = identify_languages(make_documents_df(spark, [(1, "cba")]), model)
    assert values(result_df, "language", "score") == [verdict]


def test_predicted_languages_accuracy_on_held_out_documents(spark, sample):
    predictions = {
        row.doc_id: row for row in queries.predicted_languages(spark, sample).collect()
    }
    is_correct = []
    for doc_id, text, lang in read_sample_rows(
        sample, "documents", "doc_id", "text", "lang"
    ):
        _, held_out, predicted, score = predictions.pop(doc_id)
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
        if held_out and text and lang:
            is_correct.append(predicted == lang)
    assert not predictions and np.mean(is_correct) >= 0.97
