"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet (2016).

Masking an address is not enough if a nearby word, such as a surname, allows re-identification. Each
identifier is a protected entity ``c``, and its context is the words around its mentions. With
probabilities estimated over all words in the corpus, the entity's information content is
``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c; t) = log p(c | t) / p(c)``. The
ratio ``PMI / IC`` is the term's *disclosure*: 1 if the term occurs only in that context, and 0 if
it is equally frequent elsewhere.

A term above the disclosure threshold is generalised to a prefix. If the words sharing that prefix
still exceed the threshold, the term is redacted. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.identifiers import (
    SECRET_TYPE,
    SPAN_COLUMNS,
    split_around_spans,
    find_identifier_spans,
    may_contain_identifier,
    locate_pattern_matches,
    mask_spans,
    collect_spans,
    get_candidate_texts,
)
from trastienda.llm.texts import with_text_key, hash_text, clean_text
from trastienda.operators.joins import lookup_join
from trastienda.workspace import (
    materialize,
    materialize_with_aggregate,
    materialize_with_cleanup,
)

REDACTION_PLACEHOLDER = "[REDACTED]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Limits terms within ``context_words`` of an identifier to a disclosure of ``max_disclosure``.

    A generalised term keeps its first ``stem_chars`` characters, followed by ``*``.
    """

    max_disclosure: float = 0.8
    context_words: int = 5
    stem_chars: int = 3


def find_personal_data(
    documents_df: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``replacement``).

    The kinds are ``email``, ``ip``, ``card``, ``phone``, ``secret`` and ``term``. Spans are sorted
    by start, then by kind in that order. If a disclosing term appears near an identifier, all its
    occurrences in that text are flagged; a term exactly at the threshold is not flagged. A text
    without identifiers or secrets has no spans.

    Texts are scanned in full regardless of length, and null text is treated as empty. Duplicate
    rows count towards the statistics and are preserved in the output, and ``doc_id`` may be null.
    Other columns are ignored, and empty input produces empty output.
    """
    fields = ("kind", "start", "end", "replacement")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    keyed_df = documents_df.select("doc_id", hash_text("text").alias("key"))
    keyed_df = lookup_join(
        keyed_df, _find_redaction_spans(documents_df, policy), ["key"]
    )
    return keyed_df.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_personal_data(
    documents_df: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data`, preserving all rows and columns.

    If an ``n_chars`` column exists, it is recomputed for modified texts. Null text stays null.
    """
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in documents_df.columns:
        n_chars = F.length("masked").cast(documents_df.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    has_spans = F.col("spans").isNotNull()
    is_candidate = may_contain_identifier(F.col("text"))
    return (
        lookup_join(
            with_text_key(documents_df.where(is_candidate)),
            _find_redaction_spans(documents_df, policy),
            ["key"],
        )
        .withColumn(
            "masked",
            F.when(has_spans, mask_spans(clean_text("row.text"), F.col("spans"))),
        )
        .select(F.when(has_spans, redacted_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
        .union(documents_df.where(~is_candidate))
    )


def _find_redaction_spans(
    documents_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``spans`` for each ``key`` that has any. No table containing PII is retained."""

    def compute_spans() -> DataFrame:
        texts_df = materialize(get_candidate_texts(documents_df))
        identifiers_df = materialize(
            find_identifier_spans(texts_df).select(*SPAN_COLUMNS, _entity_key())
        )
        contexts_df = materialize(
            _extract_context_words(texts_df, identifiers_df, policy)
        )
        disclosing_df = _find_disclosing_terms(documents_df, contexts_df, policy)
        terms_df = materialize(
            lookup_join(contexts_df, disclosing_df, ["entity", "term"], "inner")
        )
        return collect_spans(
            identifiers_df.drop("entity").union(_find_term_spans(texts_df, terms_df))
        )

    return materialize_with_cleanup(documents_df.sparkSession, compute_spans)


def _entity_key() -> Column:
    """Hash the normalised identifier. Secrets get null, as context words cannot disclose them."""
    is_number = F.col("kind").isin("card", "phone")
    normalised = F.when(is_number, F.regexp_replace("value", "[^0-9]", "")).otherwise(
        F.lower("value")
    )
    return F.when(F.col("kind") != SECRET_TYPE, F.xxhash64("kind", normalised)).alias(
        "entity"
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)


def _extract_context_words(
    texts_df: DataFrame, identifiers_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per ``word`` near an ``entity`` mention, stopping at adjacent identifiers."""
    entities = F.col("spans.entity")

    def get_context_windows(words: Column, gap_index: Column) -> Column:
        prev_entity = F.get(entities, gap_index - 1)
        next_entity = F.get(entities, gap_index)
        min_offset = F.when(prev_entity == next_entity, policy.context_words).otherwise(
            0
        )
        tail_start = F.greatest(F.size(words) - policy.context_words, min_offset) + 1
        window_starts = ((prev_entity, F.lit(1)), (next_entity, tail_start))
        return F.array(
            *(
                F.struct(entity, F.slice(words, start, policy.context_words))
                for entity, start in window_starts
            )
        )

    gap_words = F.transform(
        split_around_spans(F.col("text"), F.col("spans")), _extract_words
    )
    context_windows = F.inline(
        F.flatten(F.transform(gap_words, get_context_windows))
    ).alias("entity", "words")
    return (
        texts_df.join(collect_spans(identifiers_df, "entity"), "key")
        .select("key", "copies", context_windows)
        .where(F.col("entity").isNotNull())
        .select("key", "copies", "entity", F.explode("words").alias("word"))
        .withColumn("term", F.lower("word"))
    )


def _find_disclosing_terms(
    documents_df: DataFrame, contexts_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each (``entity``, ``term``) above the threshold, with its ``stem`` if that is safe."""
    words_df = documents_df.select(
        F.explode(_extract_words(clean_text("text"))).alias("word")
    )
    vocabulary_df, n_words = materialize_with_aggregate(
        words_df.groupBy(F.lower("word").alias("term")).agg(F.count("*").alias("n")),
        F.sum("n"),
    )
    stem = F.substring("term", 1, policy.stem_chars)
    vocabulary_df, contexts_df = vocabulary_df.withColumn(
        "stem", stem
    ), contexts_df.withColumn("stem", stem)
    entity_priors_df = contexts_df.groupBy("entity").agg(
        (F.sum("copies") / F.lit(n_words)).alias("p_entity")
    )

    def find_above_threshold(term_col: str) -> DataFrame:
        cooccurrences_df = contexts_df.groupBy("entity", term_col).agg(
            F.sum("copies").alias("together")
        )
        corpus_counts_df = vocabulary_df.groupBy(term_col).agg(
            F.sum("n").alias("anywhere")
        )
        pmi = F.log(F.col("together") / F.col("anywhere") / F.col("p_entity"))
        return (
            lookup_join(
                lookup_join(cooccurrences_df, corpus_counts_df, [term_col]),
                entity_priors_df,
                ["entity"],
            )
            .where(pmi > -F.log("p_entity") * policy.max_disclosure)
            .select("entity", term_col)
        )

    unsafe_stems_df = find_above_threshold("stem").withColumn("unsafe", F.lit(True))
    terms_df = lookup_join(
        find_above_threshold("term").withColumn("stem", stem),
        unsafe_stems_df,
        ["entity", "stem"],
    )
    is_safe_stem = F.col("unsafe").isNull() & (F.col("stem") != F.col("term"))
    return terms_df.select(
        "entity", "term", F.when(is_safe_stem, F.col("stem")).alias("stem")
    )


def _find_term_spans(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return a span for every case-insensitive match of each text's disclosing terms."""

    def build_alternation(alternatives: Column) -> Column:
        return F.concat(
            F.lit("(?:"), F.array_join(F.collect_set(alternatives), "|"), F.lit(")")
        )

    # Words are alphanumeric, so they need no regex escaping. Grouping them by prefix keeps matching
    # fast when a text has thousands of terms.
    word = F.col("word")
    whole_word_pattern = F.concat(
        F.lit(f"(?iu)(?<!{_WORD_CHAR_PATTERN})"),
        build_alternation(F.concat("head", "tails")),
        F.lit(f"(?!{_WORD_CHAR_PATTERN})"),
    )
    patterns_df = (
        terms_df.groupBy("key", F.substring(word, 1, 2).alias("head"))
        .agg(build_alternation(F.substring(word, 3, F.length(word))).alias("tails"))
        .groupBy("key")
        .agg(whole_word_pattern.alias("pattern"))
    )
    matches_df = locate_pattern_matches(
        texts_df.join(patterns_df, "key"), {"term": F.col("pattern")}
    )
    safe_stem = F.when(F.bool_and(F.col("stem").isNotNull()), F.min("stem"))
    stems_df = terms_df.groupBy("key", "term").agg(safe_stem.alias("stem"))
    return (
        lookup_join(
            matches_df.withColumn("term", F.lower("value")), stems_df, ["key", "term"]
        )
        .withColumn(
            "replacement",
            F.coalesce(F.concat("stem", F.lit("*")), F.lit(REDACTION_PLACEHOLDER)),
        )
        .select(*SPAN_COLUMNS)
    )
