import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import plain_words, spaced_words
from trastienda.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    shingle_hashes,
    word_hashes,
)

TEXTS = st.lists(st.text("aAbé\x00,. \n\x0b", max_size=40), max_size=6)


def assert_equal_up_to_relabeling(hashes, expected):
    assert hashes.lengths.tolist() == [len(items) for items in expected]
    items = [item for text_items in expected for item in text_items]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(np.unique(hashes.values))
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    for split_table, tokenize in (
        (WHITESPACE_SPLIT_TABLE, spaced_words),
        (PUNCTUATION_SPLIT_TABLE, plain_words),
    ):
        hashes = word_hashes([text.encode() for text in texts], split_table)
        assert_equal_up_to_relabeling(hashes, [tokenize(text) for text in texts])


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_short_text_yields_one_shingle_and_shingles_never_span_texts(texts, width):
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(spaced_words, texts)
    ]
    hashes = word_hashes([text.encode() for text in texts], WHITESPACE_SPLIT_TABLE)
    assert_equal_up_to_relabeling(shingle_hashes(hashes, width), expected)
