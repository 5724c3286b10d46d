"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.rows import values
from tests.support.sessions import get_query_plan
from trastienda.llm import queries
from trastienda.llm.identifiers import get_candidate_texts
from trastienda.llm.sanitisation import (
    RedactionPolicy,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_identifier_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_personal_data_summary_matches_reference_regexes_on_sample(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_summary(spark, sample).collect()
    }
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans, row = reference_identifier_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans))
            == serialized_spans
        )
        assert spans or "term" not in row.spans
        secret_spans = (
            match.span(1) for match in re.finditer(r'(?i)token = "(\w+)"', text or "")
        )
        assert re.findall(r"secret:[\d:]+", row.spans) == [
            f"secret:{start}:{end}" for start, end in secret_spans
        ]
    assert any("secret" in row.spans for row in rows_by_id.values())
    assert any("term" in row.spans for row in rows_by_id.values())


def test_adjacent_overlapping_and_near_miss_identifiers_match_reference(
    spark, like_a_cluster
):
    rng = random.Random(4)
    fragments = [
        *"a@.-_+ ()01é😀\n",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256.",
        "0025.",
        "+1 555 0100 12",
    ]
    fragments += ["4111 1111 1111 1111", "000000000000", "100.", "249"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)]
    rows = [*enumerate(texts, 1000), *EDGE_CASE_ROWS]
    actual = find_personal_data(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        identifiers = [span[:3] for span in spans if span.kind != "term"]
        assert identifiers == reference_identifier_spans(dict(rows)[doc_id]), dict(
            rows
        )[doc_id]


def test_digit_count_boundaries_match_reference(spark):
    texts = [
        f"x {sign}{separator.join('0' * n_digits)}{separator} y"
        for n_digits in (*range(1, 22), 5000)
        for sign in ("", "+")
        for separator in ("", " ", "-", ") (")
    ]
    for doc_id, spans in find_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        identifiers = [span[:3] for span in spans if span.kind != "term"]
        assert identifiers == reference_identifier_spans(texts[doc_id])


def test_prefilter_excludes_texts_with_only_ordinary_numbers(spark):
    prose = "On 2024-05-17 it rose by +12.5 points to 1 250 000, or 19.99 each (version 3.11.2)."
    docs_df = make_documents_df(
        spark, [(1, prose), (2, "call +1 555 010 0000"), *EDGE_CASE_ROWS]
    )
    assert values(get_candidate_texts(docs_df), "text", "copies") == [
        ("call +1 555 010 0000", 1)
    ]


def test_terms_are_kept_generalised_or_redacted_by_disclosure_risk(spark):
    filler_rows = [
        (n, "please write to the quiet queen or call the quick one")
        for n in range(100, 300)
    ]
    injected_rows = [
        (
            1,
            "😀 write to Quintanilla Zuzunaga qz@example.org or call the one, to the ZUZUNAGA",
        ),
        (2, "Farfetched the the the the the call +1 555 010 0000 8 or 10.0.0.1"),
        (3, "A singular word, far from any identifier"),
    ]
    docs_df = make_documents_df(
        spark, filler_rows + injected_rows + EDGE_CASE_ROWS
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = redact_personal_data(docs_df, RedactionPolicy(max_disclosure=0.6))
    assert redacted_df.dtypes == docs_df.dtypes

    changed_df = redacted_df.where("n_chars >= 0 AND n_chars = length(text)")
    assert values(changed_df, "doc_id", "text") == [
        (1, "😀 write to qui* [REDACTED] [EMAIL] or call the one, to the [REDACTED]"),
        (2, "Farfetched the the the the the call [PHONE] or [IP]"),
    ]
    unchanged_df = docs_df.where("NOT doc_id <=> 1 AND NOT doc_id <=> 2")
    assert values(redacted_df.where("n_chars < 0")) == values(unchanged_df)


def reference_term_spans(texts, policy):
    """Yield the term spans of each text, assuming single-spaced words and at most one email address."""

    def with_stems(words):
        return [
            term for word in words for term in (word, word[: policy.stem_chars] + "*")
        ]

    mentions = [
        re.fullmatch(r"(.*?)(\S+@\S+)(.*)|(.*)", text.lower()) for text in texts
    ]
    window_size = policy.context_words
    cooccurrences = Counter()
    context_sizes = Counter()
    contexts = [
        m[1].split()[-window_size:] + m[3].split()[:window_size] if m[2] else []
        for m in mentions
    ]
    for mention, words in zip(mentions, contexts):
        cooccurrences.update((mention[2], term) for term in with_stems(words))
        context_sizes[mention[2]] += len(words)
    corpus_words = re.findall(r"\w+", " ".join(texts).lower())
    term_counts = Counter(with_stems(corpus_words))

    def exceeds_max_disclosure(entity, term):
        entity_prob = context_sizes[entity] / len(corpus_words)
        pmi = math.log(cooccurrences[entity, term] / term_counts[term] / entity_prob)
        return pmi > -math.log(entity_prob) * policy.max_disclosure

    for doc_id, (text, mention, words) in enumerate(zip(texts, mentions, contexts)):
        for match in re.finditer(r"\w+", text.lower()):
            word, stem = with_stems([match[0]])
            if word in words and exceeds_max_disclosure(mention[2], word):
                is_stem_safe = len(
                    word
                ) > policy.stem_chars and not exceeds_max_disclosure(mention[2], stem)
                yield doc_id, *match.span(), stem if is_stem_safe else "[REDACTED]"


def test_term_spans_match_reference(spark, like_a_cluster):
    rng = random.Random(2)
    policy = RedactionPolicy(max_disclosure=0.7, context_words=3)

    def generate_text():
        stems = rng.choices(
            ["ana", "Ben", "cal", "dor", "zu"], [60, 30, 6, 1, 0.3], k=12
        )
        words = [f"{stem}{int(rng.paretovariate(0.8))}x" for stem in stems]
        words[rng.randrange(12)] = "".join(
            rng.choices("hijklmnopq", k=rng.choice([2, 6]))
        )
        if rng.random() < 0.5:
            words.insert(rng.randrange(13), f"{rng.choice('uUvwxyz')}@example.org")
        return " ".join(words)

    texts = [generate_text() for _ in range(150)]
    texts += texts[:20]
    expected = sorted(reference_term_spans(texts, policy))
    assert {"ana*", "[REDACTED]"} <= {span[-1] for span in expected}
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts)), policy)
    terms_df = (
        spans_df.selectExpr("doc_id", "inline(spans)")
        .where("kind = 'term'")
        .drop("kind")
    )
    assert values(terms_df) == expected


def test_masks_secrets_but_not_keyword_mentions(spark):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZQ==\n-----END RSA PRIVATE KEY-----"
    )
    expected_by_input = {
        'Zuzunaga TOKEN = "abcdefabcdef"!!': 'Zuzunaga TOKEN = "[SECRET]"!!',
        "{'db_password': 'made-up-one'}": "{'db_password': '[SECRET]'}",
        "/x?api-key=madeup123&y=1": "/x?api-key=[SECRET]&y=1",
        'secret: "ab4111111111111111cd"': 'secret: "[SECRET]"',
        "use AKIA" + "X" * 16: "use [SECRET]",
        "use ghp_" + "x" * 36: "use [SECRET]",
        f"a\n{key_block}\nb": "a\n[SECRET]\nb",
    }
    clean_texts = [
        "The secret: perseverance.",
        "token = tokenize(line_1)",
        "token=" * 100_000,
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate([*expected_by_input, *clean_texts]))
    )
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *clean_texts])
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(redacted_df))


def test_handles_long_character_runs_and_many_identifiers(spark):
    addresses = " ".join(f"name{n} u{n}@example.org" for n in range(5000))
    rows = [
        *enumerate(
            ["7" * 500_000, "a" * 500_000 + "@", "x@y" + ".z" * 200_000, addresses], 1
        )
    ]
    redacted_by_id = dict(
        redact_personal_data(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert [redacted_by_id[n] for n in (1, 2, 3)] == [rows[0][1], rows[1][1], "[EMAIL]"]
    assert redacted_by_id[4] == " ".join(["nam* [EMAIL]"] * 5000)
