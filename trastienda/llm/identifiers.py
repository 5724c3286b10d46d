"""Detect and mask email addresses, IP addresses, card numbers, phone numbers and secrets in text.

Uses only built-in Spark functions. Span offsets are 0-based, end-exclusive code point positions.
Spans also carry byte offsets, so a text can be sliced without scanning it from the start.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm.texts import hash_text, clean_text
from trastienda.workspace import materialize_with_cleanup


class IdentifierType(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return value.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(\.|$)){4}$")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return (F.length(_extract_digits(value)) <= 19) & (checksum % 10 == 0)


# Possessive quantifiers keep the regex engine's stack shallow, and the lookbehinds stop it from
# retrying at every character of a long run. Neither changes what is matched. Card numbers have 12
# to 19 digits and phone numbers 9 to 15; the patterns enforce the lower bounds so that years and
# prices do not pass the prefilter.
PII_TYPES = {
    "email": IdentifierType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": IdentifierType(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": IdentifierType(r"[0-9](?:[ -]?[0-9]){11,}+", _is_valid_card_number),
    "phone": IdentifierType(
        r"\+[0-9](?:[ ().-]*+[0-9]){8,}+",
        lambda value: F.length(_extract_digits(value)) <= 15,
    ),
}

# Key names commonly used for credentials, and published formats that are recognizable without one:
# cloud access keys, code-hosting and chat tokens, and PEM private keys.
_SECRET_NAME_PATTERN = (
    r"(?i:token|secret|passw(?:or)?d|(?:access|api|private|secret)[_-]?key)"
)
_SECRET_FORMAT_PATTERNS = (
    r"\bAKIA[0-9A-Z]{16}\b",
    r"\bgh[pousr]_[0-9A-Za-z]{36,}+",
    r"\bxox[abprs]-[0-9A-Za-z-]{10,}+",
    r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[^-]++-----END [A-Z ]{0,12}PRIVATE KEY-----",
)
# Match only the assigned value: at least eight characters, either quoted or containing a digit.
_ASSIGNMENT_PATTERN = r"""[:=] {0,3}["']?"""
_ASSIGNED_SECRET_PATTERN = (
    rf"""(?<={_ASSIGNMENT_PATTERN})(?<={_SECRET_NAME_PATTERN}["']? {{0,3}}{_ASSIGNMENT_PATTERN})"""
    r"""(?:(?<=["'])[^\s"']{8,}+|(?=[^\s"',;&(\[]{0,63}[0-9])[^\s"',;&(\[]{8,}+)"""
)
SECRET_TYPE = "secret"
IDENTIFIER_TYPES = {
    **PII_TYPES,
    SECRET_TYPE: IdentifierType(
        "|".join([_ASSIGNED_SECRET_PATTERN, *_SECRET_FORMAT_PATTERNS]),
        lambda value: F.lit(True),
    ),
}

SPAN_COLUMNS = ["key", "kind", "start", "end", "byte_start", "byte_end", "replacement"]


def build_masking_edits(documents: DataFrame) -> DataFrame:
    """Return edits that mask all identifiers: text ``key``, ``start``, ``end``, ``replacement``."""

    def compute() -> DataFrame:
        spans_by_key = collect_spans(
            find_identifier_spans(get_candidate_texts(documents))
        )
        return spans_by_key.select("key", F.inline("spans")).select(
            "key", "start", "end", "replacement"
        )

    return materialize_with_cleanup(documents.sparkSession, compute)


def may_contain_identifier(text: Column) -> Column:
    """Return whether any identifier pattern matches the text; never null.

    Used as a prefilter: texts without a match do not need to be joined with a span table.
    """
    has_digit = text.rlike("[0-9]")
    prechecks = {
        "email": text.contains("@"),
        "phone": text.contains("+"),
        SECRET_TYPE: text.rlike("[:=_-]") | text.contains("AKIA"),
    }
    matches = (
        prechecks.get(name, has_digit) & text.rlike(spec.pattern)
        for name, spec in IDENTIFIER_TYPES.items()
    )
    return text.isNotNull() & reduce(or_, matches)


def get_candidate_texts(documents: DataFrame) -> DataFrame:
    """Return the distinct texts that pass :func:`may_contain_identifier`.

    Each row has the ``key``, the ``text`` and its number of ``copies``.
    """
    return (
        documents.where(may_contain_identifier(F.col("text")))
        .select(hash_text("text").alias("key"), clean_text("text").alias("text"))
        .groupBy("key")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    )


def find_identifier_spans(texts: DataFrame) -> DataFrame:
    """Return each type's leftmost non-overlapping matches that are valid, with their ``value``."""
    matches = locate_pattern_matches(
        texts, {name: F.lit(spec.pattern) for name, spec in IDENTIFIER_TYPES.items()}
    )
    validity_checks = (
        (F.col("kind") == name) & spec.is_valid(F.col("value"))
        for name, spec in IDENTIFIER_TYPES.items()
    )
    mask = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    return matches.where(reduce(or_, validity_checks)).withColumn("replacement", mask)


def locate_pattern_matches(texts: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """Return the ``kind``, ``value`` and offsets of every match of each named pattern in each text.

    Spark does not report match positions, so offsets are computed as running sums of the lengths
    of the matches and the gaps between them.
    """
    match_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", pattern, 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    )
    length_fns = {"": F.length, "byte_": F.octet_length}
    gap = F.get("gaps", F.col("number"))
    steps = [
        (length_fn(gap) + length_fn("value")).alias(f"{prefix}step")
        for prefix, length_fn in length_fns.items()
    ]
    matches = (
        texts.select("key", F.inline(F.array(*match_structs)))
        .select("key", "kind", "gaps", F.posexplode("values").alias("number", "value"))
        .select("key", "kind", "number", "value", *steps)
    )
    running_window = Window.partitionBy("key", "kind").orderBy("number")
    for prefix, length_fn in length_fns.items():
        end = F.sum(f"{prefix}step").over(running_window).cast("int")
        matches = matches.withColumns(
            {f"{prefix}start": end - length_fn("value"), f"{prefix}end": end}
        )
    return matches.drop("number", "step", "byte_step")


def collect_spans(spans: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect a ``spans`` array per ``key``, sorted by start offset and then by kind.

    Each span's ``covered`` field is the largest byte end offset among the preceding spans.
    Identifiers of different kinds may overlap. An identifier contained in an earlier span gets an
    empty replacement; contained spans of any other kind are dropped.
    """
    rank = F.array_position(F.lit(list(IDENTIFIER_TYPES)), F.col("kind"))
    span_window = Window.partitionBy("key").orderBy("start", "rank")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_contained = F.col("byte_end") <= F.col("covered")
    fields = [
        "start",
        "rank",
        "kind",
        "end",
        "byte_start",
        "byte_end",
        "covered",
        "replacement",
    ]
    return (
        spans.withColumn(
            "rank", F.when(rank > 0, rank).otherwise(len(IDENTIFIER_TYPES) + 1)
        )
        .withColumn(
            "covered", F.coalesce(F.max("byte_end").over(preceding_window), F.lit(0))
        )
        .where(F.col("kind").isin(*IDENTIFIER_TYPES) | ~is_contained)
        .withColumn(
            "replacement", F.when(is_contained, "").otherwise(F.col("replacement"))
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields, *extra_fields))).alias(
                "spans"
            )
        )
    )


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the segment before each span from :func:`collect_spans`, then the trailing text."""

    def split_bytes(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        tail = slice_bytes(F.array_max(spans["byte_end"]), F.length(text_bytes))
        return F.array_append(
            F.transform(spans, lambda s: slice_bytes(s.covered, s.byte_start)), tail
        )

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    return F.transform(F.array(text.cast("binary")), split_bytes)[0]


def mask_spans(text: Column, spans: Column) -> Column:
    """Substitute each span in the text with its ``replacement``."""
    parts = F.zip_with(
        split_around_spans(text, spans),
        spans["replacement"],
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(parts, "")
