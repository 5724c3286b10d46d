import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.rows import assert_same_rows, make_df
from trastienda.llm import queries
from trastienda.llm.chunked_bpe import (
    ChunkingConfig,
    decode_token_ids,
    encode_documents,
    merge_chunks_at_boundaries,
)
from trastienda.llm.sanitisation import RedactionPolicy, redact_personal_data
from trastienda.llm.texts import hash_text
from trastienda.llm.token_trees import apply_edits, count_tokens
from trastienda.llm.vocabulary import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    Encoder,
    load_vocabulary,
)

# Fragments whose pre-tokenization depends on the adjacent characters.
FRAGMENTS = [
    *" \n\t \x1c\x85'.,!1²sdlé😀。漢",
    "  ",
    "\n\n",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


def random_edge_case_text(rng, n_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(n_fragments)))


def make_edits_df(spark, edits):
    edits_df = make_df(
        spark, "text string, start int, end int, replacement string", edits
    )
    return edits_df.withColumn("key", hash_text("text"))


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(3, 3), ChunkingConfig(16, 9), ChunkingConfig(50, 20)]
)
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, encode, chunking
):
    rng = random.Random(chunking.stride)
    texts = [random_edge_case_text(rng, 120) for _ in range(400)] + [
        "x" * 300 + " and " + " " * 200 + "y"
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, "another text under an id that is taken"),
    ]
    encoded_df = encode_documents(make_documents_df(spark, rows), vocabulary, chunking)
    actual_df = encoded_df.select(
        "doc_id", F.to_json("ids"), F.hex(decode_token_ids(F.col("ids"), vocabulary))
    )
    expected = [
        (
            doc_id,
            str(encode(text)).replace(" ", ""),
            (text or "").encode().hex().upper(),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(actual_df, expected)


def test_splits_long_text_at_pre_token_boundaries(spark):
    text = "It's a long  text,\n\nisn't it? " * 40_000
    pieces = (
        merge_chunks_at_boundaries(
            make_documents_df(spark, [(1, text)]), ChunkingConfig()
        )
        .orderBy("piece")
        .collect()
    )
    assert len(pieces) == -(-len(text) // ChunkingConfig().stride)
    pre_tokens = [
        token for piece in pieces for token in regex.findall(SPLIT_PATTERN, piece.text)
    ]
    assert pre_tokens == regex.findall(SPLIT_PATTERN, text)


def test_encodes_long_whitespace_run_as_one_pre_token(vocabulary, encode):
    encoder = Encoder(vocabulary.value)
    text = "a" + " \n" * 40_000 + " b" + "\n" * 70_000
    assert encoder(text) == encode(text)
    padded_text = " " * 1_500_000 + "x"
    assert (
        b"".join(vocabulary.value[token] for token in encoder(padded_text))
        == padded_text.encode()
    )


def test_token_round_trip_query_matches_tiktoken_on_sample(spark, sample, encode):
    def compute_count_and_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(b).hexdigest() for b in (packed, (text or "").encode())
        )

    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_count_and_digests(text)) for doc_id, text in rows]
    assert_same_rows(queries.token_round_trip(spark, sample), expected)


def test_updates_token_counts_across_successive_edit_batches(spark, vocabulary, encode):
    rng = random.Random(2)
    rows = [
        *enumerate(random_edge_case_text(rng, 80) for _ in range(300)),
        *EDGE_CASE_ROWS,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), vocabulary, segment_chars=4
    )
    for _ in range(3):
        edits, edited_texts = [], {}
        for text in dict.fromkeys(text or "" for _, text in rows):
            starts = sorted(set(rng.choices(range(len(text) + 1), k=rng.randrange(4))))
            edited_texts[text] = text
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = min(start + rng.choice([0, 1, 2, 30]), max_end)
                replacement = random_edge_case_text(rng, rng.choice([3, 40]))
                edits.append((text, start, end, replacement))
                edited_texts[text] = (
                    edited_texts[text][:start] + replacement + edited_texts[text][end:]
                )
        counts_df = apply_edits(
            counts_df, make_edits_df(spark, edits), vocabulary, segment_chars=4
        )
        expected = [
            (
                doc_id,
                edited_texts[text or ""],
                len(encode(text)),
                len(encode(edited_texts[text or ""])),
            )
            for doc_id, text in rows
        ]
        rows = [row[:2] for row in expected]
    assert_same_rows(
        counts_df.select("doc_id", "text", "n_tokens_before", "n_tokens"), expected
    )


def test_handles_malformed_edits_and_reencodes_long_text_incrementally(
    spark, vocabulary, encode
):
    short_text = "one two three"
    long_text = "some words here. " * 100_000
    edits = [
        (short_text, -5, 3, None),
        (short_text, 2, 7, "2"),
        (short_text, 2, 7, "2"),
        (short_text, None, 9, "?"),
    ]
    edits += [(short_text, 99, 4, "!"), (long_text, 850_000, 850_004, "other")]
    counts_df = count_tokens(
        make_documents_df(spark, [(1, short_text), (2, long_text)]), vocabulary
    )
    edited_df = apply_edits(counts_df, make_edits_df(spark, edits), vocabulary)
    short_row, long_row = edited_df.sort("doc_id").collect()
    assert (short_row.text, short_row.n_edits, short_row.n_tokens) == (
        "2 three!",
        3,
        len(encode("2 three!")),
    )
    assert (
        long_row.n_tokens == len(encode(long_row.text))
        and long_row.n_chars_encoded < 1100
    )


def test_masked_token_counts_query_matches_tiktoken_on_sample(spark, sample, encode):
    docs_df = queries.read_table(spark, sample, "documents")
    masked_by_id = dict(
        redact_personal_data(docs_df, RedactionPolicy(context_words=0))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(encode(text)), len(encode(masked_by_id[doc_id])))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert any(before != after for _, before, after in expected)
    actual_df = queries.masked_token_counts(spark, sample)
    assert_same_rows(
        actual_df.select("doc_id", "n_tokens", "n_tokens_masked"), expected
    )
