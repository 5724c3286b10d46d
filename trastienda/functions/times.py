"""Expressions for ISO 8601 timestamps and ``timestamp_ntz`` values.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone,
which shifts local times that fall in a daylight-saving gap. These expressions avoid that
conversion, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.text import has_content

BUSINESS_ZONE = "America/Lima"

_LOCAL_DATETIME_PATTERN = (
    r"\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
)
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIME_PATTERN = (
    rf"\A({_LOCAL_DATETIME_PATTERN})(?:({_OFFSET_PATTERN})(?:\[[^\]]+\])?)?\z"
)
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as local time, ignoring any offset; null for invalid input."""
    return F.regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_timestamp_in_zone(text: Column, zone: Column | str) -> Column:
    """Parse an ISO timestamp and convert it to local time in ``zone``; null without an offset."""
    offset = F.nullif(F.regexp_extract(text, _ISO_TIME_PATTERN, 2), F.lit(""))
    return F.convert_timezone(offset, F.lit(zone), parse_local_timestamp(text))


def format_timestamp_seconds(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(moment.cast("string"), ".", 1)


def format_timestamp_millis(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating rather than rounding the fraction."""
    fraction = F.split_part(moment.cast("string"), F.lit("."), F.lit(2))
    return F.concat(
        format_timestamp_seconds(moment), F.lit("."), F.rpad(fraction, 3, "0")
    )


def localized_text(text: Column, zone: Column | str = BUSINESS_ZONE) -> Column:
    """Format an ISO timestamp with offset in ``zone``. Blank becomes null; other text is kept."""
    return F.coalesce(
        format_timestamp_millis(parse_timestamp_in_zone(text, zone)),
        F.when(has_content(text), text),
    )


def wall_clock_text(text: Column) -> Column:
    """Format an ISO timestamp, ignoring any offset. Blank becomes null; other text is kept."""
    return F.coalesce(
        format_timestamp_millis(parse_local_timestamp(text)),
        F.when(has_content(text), text),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(moment: Column) -> Column:
    """Return the exact time since the Unix epoch in decimal seconds."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), moment)


def epoch_millis(moment: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return F.floor(epoch_seconds(moment) * 1000).cast("bigint")


def week_start(moment: Column) -> Column:
    """Return the Monday of the week containing the timestamp."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))
