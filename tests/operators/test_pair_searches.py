"""Test the operators that avoid all-pairs comparisons against brute-force implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support.rows import assert_same_rows, make_df
from trastienda.operators.cooccurrence import find_frequent_pairs
from trastienda.operators.edit_distance import find_nearest_words
from trastienda.operators.set_similarity import find_similar_owners


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "pairs_per_bucket"), [(1, 10_000), (2, 20)])
def test_nearest_words_match_brute_force(spark, max_edits, pairs_per_bucket):
    rng = random.Random(max_edits)

    def make_random_text(max_length):
        return "".join(rng.choices("abñ😀", k=rng.randint(0, max_length)))

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = word[:pos] + make_random_text(1) + word[pos + rng.randint(0, 1) :]
        return word

    words = sorted(
        {
            make_random_text(7) + rng.choice(["@x.example"] * 3 + [""])
            for _ in range(120)
        }
    )
    texts = {"", *map(add_typos, words)}
    nearest = {
        text: min((edit_distance(text, word), word) for word in words) for text in texts
    }
    result_df = find_nearest_words(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "word string", zip(words)),
        max_edits,
        pairs_per_bucket,
    )
    assert_same_rows(
        result_df, ((t, *best) for t, best in nearest.items() if best[0] <= max_edits)
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 4), (Fraction(1, 2), 1)]
)
def test_similar_owners_match_brute_force(spark, threshold, min_size):
    rng = random.Random(min_size)
    base_sets = [
        set(rng.sample(range(45), size)) for size in (*range(1, 32), 4, 5, 5, 16, 17)
    ]
    token_sets = [
        base ^ set(rng.sample(range(45), rng.randint(0, 3))) for base in base_sets * 5
    ]
    token_sets.append(set(range(3000)))
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(token_sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) >= threshold * len(a | b)
    ]
    rows = [
        (owner, token) for owner, tokens in enumerate(token_sets) for token in tokens
    ]
    result_df = find_similar_owners(
        make_df(spark, "owner int, token int", rows * 2), threshold, min_size
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, min_count):
    rng = random.Random(min_count)
    sizes = [300, 280, 270, *(rng.randint(1, 5) for _ in range(150))]
    baskets = [("a", sorted(rng.sample(range(max(size, 25)), size))) for size in sizes]
    baskets += [("b", [1, 2])] * 3
    item_counts = Counter((scope, item) for scope, items in baskets for item in items)
    pair_counts = Counter(
        (scope, *pair) for scope, items in baskets for pair in combinations(items, 2)
    )
    expected = [
        (scope, a, b, count, item_counts[scope, a], item_counts[scope, b])
        for (scope, a, b), count in pair_counts.items()
        if count >= min_count
    ]
    rows = [
        (scope, basket_id, item)
        for basket_id, (scope, items) in enumerate(baskets)
        for item in items
    ]
    result_df = find_frequent_pairs(
        make_df(spark, "scope string, basket int, item int", rows), min_count
    )
    assert_same_rows(result_df, expected)
