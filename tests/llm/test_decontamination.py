import random
from unittest.mock import patch

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    plain_words,
    random_words,
    apply_random_edits,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, make_df, values
from tests.support.sessions import get_query_plan
from trastienda.llm import decontamination, queries
from trastienda.llm.decontamination import (
    MatchConfig,
    PieceIndex,
    best_match,
    find_contamination,
    remove_contaminated,
)
from trastienda.llm.words import PUNCTUATION_SPLIT_TABLE, word_hashes

WORD_LISTS = st.lists(
    st.lists(st.sampled_from("abcde"), max_size=16), min_size=1, max_size=4
)


def reference_edit_distance(item, passage):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(passage, 1):
        previous, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    previous[row] + (word != item_word),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def find_indexed_matches(items, texts, config):
    def hash_words(word_lists):
        return word_hashes(
            [" ".join(words).encode() for words in word_lists], PUNCTUATION_SPLIT_TABLE
        )

    return sorted(PieceIndex(hash_words(items), config).matches(hash_words(texts)))


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_reference(item, passage):
    assert best_match(item, passage) == reference_edit_distance(item, passage)


@given(WORD_LISTS, WORD_LISTS, st.integers(0, 99))
@settings(deadline=None, max_examples=500)
def test_index_lookup_matches_brute_force(items, texts, percent):
    expected = [
        (row, item_index, *match)
        for row, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if item
        and (match := reference_edit_distance(item, text))[0]
        <= len(item) * percent // 100
    ]
    assert find_indexed_matches(items, texts, MatchConfig(percent)) == expected


def test_verifies_only_quoted_item_when_all_items_share_a_prefix():
    rng = random.Random(4)
    prefix = "which of the following".split()
    items = [prefix + random_words(rng, 26) for _ in range(2000)]
    # Six non-adjacent substitutions break as many bigrams as the edit budget allows.
    quoted = [
        "other" if i in range(6, 24, 3) else word for i, word in enumerate(items[7])
    ]
    text = [
        word for _ in range(500) for word in prefix + random_words(rng, 60)
    ] + quoted
    with patch.object(
        decontamination, "best_match", wraps=best_match
    ) as best_match_spy:
        assert find_indexed_matches(items, [text], MatchConfig()) == [
            (0, 7, 6, len(text))
        ]
    assert len({tuple(call.args[0]) for call in best_match_spy.call_args_list}) == 1


def test_finds_all_matches_within_edit_budget_across_shards(spark, like_a_cluster):
    rng = random.Random(9)
    items = [random_words(rng, size, 6) for size in (1, 3, 4, 5, 7, 8, 12, 20, 33, 70)]

    def generate_text():
        item = rng.choice(items)
        edited_item = apply_random_edits(
            rng, item, rng.randrange(max(len(item) // 2, 1))
        )
        padding = [random_words(rng, rng.choice([0, 15]), 6) for _ in range(2)]
        return " ".join(padding[0] + edited_item + padding[1])

    rows = [
        *((doc_id, generate_text()) for doc_id in range(300)),
        *EDGE_CASE_ROWS,
        (None, " ".join(items[4])),
    ]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        if (match := reference_edit_distance(item, plain_words(text)))[0]
        <= len(item) // 4
    ]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(map(" ".join, items)), (20, None), (21, "?")]
    )
    result_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark_df.union(benchmark_df),
        MatchConfig(25, 200),
    )
    assert_same_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)
    assert result_df.count() == len(rows)


def test_matches_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    contaminated_text = (
        "filler " * 300_000
        + "WHICH RIVER, flows\nthrough -- ÉVORA and then into the sea"
    )
    clean_rows = [
        (2, "Which river flows through the town and then goes where?"),
        *EDGE_CASE_ROWS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [(None, "Which river flows through Évora and into the sea?")]
    )
    result_df = remove_contaminated(
        make_documents_df(spark, [(1, contaminated_text), *clean_rows]), benchmark_df
    )
    assert values(result_df) == values(make_documents_df(spark, clean_rows))
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_short_items_unicode_punctuation_and_cjk_text(spark):
    def tokenize(text):
        cjk_scripts = r"\p{Han}\p{Hiragana}\p{Katakana}"
        return regex.findall(
            rf"(?V1)[{cjk_scripts}]|[\w--[_{cjk_scripts}]]+", text.lower()
        )

    items = [
        "Who painted Guernica first?",
        "Which river flows through Évora?",
        "中国最长的河流是哪一条？",
        "¿Qué hora es?",
        "東京タワーの高さは333メートル",
        "“…”",
    ]
    texts = [
        "They asked who painted Guernica first.",
        "“Which river flows through Évora”, they asked…",
        "老师问：“中国最长的河是哪一条”。没有人回答。",
        "«qué\u00a0hora—es»",
        "彼は東京タワーの高さは333メートルだと言った",
        "Who painted Guernica last? 中国最长的城墙。¿Qué día es?",
    ]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(map(tokenize, texts))
        for item_id, item in enumerate(map(tokenize, items))
        if item and (match := reference_edit_distance(item, text))[0] <= len(item) // 5
    ]
    assert [match[:3] for match in expected] == [(n, n, int(n == 2)) for n in range(5)]
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_benchmark_overlap_finds_quoted_items_in_sample(spark, sample):
    def read_normalised_rows(table, id_column):
        rows = read_sample_rows(sample, table, id_column, "text")
        return [
            (n, " ".join(["", *plain_words((text or "").lower()), ""]))
            for n, text in rows
        ]

    items = read_normalised_rows("benchmark", "item_id")
    expected = [
        (
            doc_id,
            ",".join(str(item_id) for item_id, item in sorted(items) if item in text),
        )
        for doc_id, text in read_normalised_rows("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    result_df = queries.benchmark_overlap(spark, sample)
    assert_same_rows(result_df.select("doc_id", "item_ids"), expected)
