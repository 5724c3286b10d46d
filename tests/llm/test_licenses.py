import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    plain_words,
    random_words,
    apply_random_edits,
    read_sample_rows,
)
from tests.support.rows import assert_same_rows
from tests.support.sessions import get_query_plan
from trastienda.llm import licenses, queries
from trastienda.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from trastienda.llm.licenses import scan_licenses


def word_bigrams(text):
    words = plain_words(text)
    return set(zip(words, words[1:])) or set(words)


def brute_force_license_matches(text, templates, percent):
    template_bigrams = [word_bigrams(template.text) for template in templates]
    first_word = 0
    for block in re.split(r"(?<=[.!?])\n|\n\n", text or ""):
        block_bigrams = word_bigrams(block)
        for template_index, bigrams in enumerate(template_bigrams):
            if 100 * len(block_bigrams & bigrams) >= percent * len(bigrams):
                yield first_word, template_index, len(block_bigrams & bigrams) / len(
                    bigrams
                )
        first_word += len(plain_words(block))


def test_license_summary_matches_brute_force_on_sample(spark, sample):
    def reference_summary(text):
        words = plain_words(text)
        mentions = {
            position: label
            for phrase, label in LICENSE_PHRASES.items()
            for position in range(len(words))
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        }
        score = max(
            (
                match[2]
                for match in brute_force_license_matches(text, LICENSE_TEMPLATES, 80)
            ),
            default=0.0,
        )
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        return (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
            score,
        )

    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    result_df = queries.license_summary(spark, sample)
    assert_same_rows(
        result_df.drop("labels"),
        [(doc_id, *reference_summary(text)) for doc_id, text in rows],
    )
    assert {"mit", "cc-by-nc", "all-rights-reserved"} <= {
        row.labels for row in result_df.collect()
    }


@pytest.mark.parametrize("percent", [40, 75])
def test_candidate_filters_have_no_false_negatives(spark, like_a_cluster, percent):
    rng = random.Random(percent)
    template_words = [
        random_words(rng, size, 12) for size in (1, 3, 5, 9, 9, 13, 21, 40)
    ]
    templates = [
        LicenseTemplate(str(n), "f", " ".join(words))
        for n, words in enumerate(template_words)
    ]

    def generate_block():
        words = apply_random_edits(rng, rng.choice(template_words), rng.randrange(4))
        return " ".join(words + random_words(rng, rng.choice([0, 0, 30]), 12))

    texts = [
        rng.choice([".\n", "\n\n", "\n"]).join(generate_block() for _ in range(3))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0]), (None, texts[1])]
    scanned_df = scan_licenses(make_documents_df(spark, rows), templates, {}, percent)
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute_force_license_matches(text, templates, percent)
    ]
    assert_same_rows(
        matches_df.select("doc_id", "first_word", "template", "containment"), expected
    )
    assert scanned_df.count() == len(rows)


def test_matches_brute_force_when_templates_exceed_broadcast_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(licenses, "BROADCAST_LIMIT_BYTES", 0)
    rows = [
        *enumerate(template.text for template in LICENSE_TEMPLATES),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    expected = [
        (n, *match)
        for n, text in rows
        for match in brute_force_license_matches(text, LICENSE_TEMPLATES, 80)
    ]
    assert_same_rows(
        matches_df.select("doc_id", "first_word", "template", "containment"), expected
    )
    assert "Broadcast" not in get_query_plan(scanned_df)


def test_detects_line_wrapped_notices_and_distinguishes_similar_licenses(spark):
    header = (
        "# This library is free software; you can redistribute it and/or\n"
        "# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation.\n"
    )
    long_text = "word " * 300_000 + "CC BY-NC-SA 4.0 or MIT"
    texts = [header, long_text, "license; MIT\n\nLicense, mit_license"]
    results = (
        scan_licenses(make_documents_df(spark, enumerate(texts)).coalesce(1))
        .sort("doc_id")
        .collect()
    )
    best_labels = [
        {match.label for match in row.matches if match.is_best} for row in results
    ]
    assert best_labels == [{"lgpl"}, {"cc-by-nc-sa"}, set()]
    assert "gpl" in {match.label for match in results[0].matches}
    assert [row.mentions for row in results] == [
        [(20, "gpl")],
        [],
        [(1, "mit"), (3, "mit")],
    ]


def test_marks_distinct_same_family_licenses_and_ties_as_best(spark):
    tied_templates = [
        LicenseTemplate(label, "twins", "shared under the twin terms")
        for label in ("one", "two")
    ]
    texts = [
        "Text under CC BY 4.0; photos under CC BY-NC 4.0",
        "Shared under the twin terms.",
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        [*LICENSE_TEMPLATES, *tied_templates],
    )
    best_matches_df = scanned_df.selectExpr("doc_id", "inline(matches)").where(
        "is_best"
    )
    expected = [(0, "cc-by"), (0, "cc-by-nc"), (1, "one"), (1, "two")]
    assert_same_rows(best_matches_df.select("doc_id", "label"), expected)
