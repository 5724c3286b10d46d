"""Text expressions: trimming, truncation, concatenation and CSV quoting."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on text with long runs of interior whitespace.
_TRIM_PATTERN = r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]+\z"

ELLIPSIS = "..."


def trim(text: Column | str) -> Column:
    """Strip spaces and control characters (U+0000 to U+0020), but not non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def has_content(text: Column | str) -> Column:
    """Return true if the text is non-empty after :func:`trim`, or null for null input."""
    return F.rlike(text, F.lit(r"[^\x00-\x20]"))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for matching. Blank text becomes null."""
    return F.when(has_content(text), F.lower(trim(text)))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with the constant ``default``."""
    return F.coalesce(value, F.lit(default))


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint. Any other input returns null."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def truncate_with_ellipsis(text: Column, prefix_length: int) -> Column:
    """Return the first ``prefix_length`` code points followed by an ellipsis."""
    return F.concat(F.substring(text, 1, prefix_length), F.lit(ELLIPSIS))


def abbreviate(text: Column, max_length: int, prefix_length: int) -> Column:
    """Truncate text longer than ``max_length`` to ``prefix_length`` code points and an ellipsis."""
    return F.when(
        F.length(text) > max_length, truncate_with_ellipsis(text, prefix_length)
    ).otherwise(text)


def translate_codes(code: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a code in a small constant mapping, returning null if it is missing."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), code)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array from one literal, so the query plan does not grow with its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def join_in_order(value: Column, order_by: Column | str, separator: str) -> Column:
    """Aggregate a group's non-null values into one string, sorted by ``order_by``; '' if none."""
    entry = F.when(value.isNotNull(), F.struct(order_by, value.alias("value")))
    return F.array_join(F.sort_array(F.collect_list(entry))["value"], separator)


def csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it only if it has a comma, quote or LF. Null becomes ''."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quotes = text.contains(",") | text.contains(quote) | text.contains("\n")
    return F.when(needs_quotes, quoted).otherwise(fill_null(text, ""))
