"""Strict parsing of JSON bodies against a fixed schema.

A body is *valid* if it is exactly one JSON object whose schema fields are absent, null or of the
right type. Numbers and booleans in string fields are read as strings; unknown fields are ignored.

``from_json`` alone falls short of this in three ways. It ignores trailing content after the first
value, so the body is wrapped in an envelope with an end sentinel that the parser must reach. It
coerces an object or array in a string field to a string, and it reformats decimals (``12345678.50``
as ``1.23456785E7``), so the rare body with a string that could be either case is reparsed.
"""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from trastienda.functions.text import fill_null

# Randomized so that no body can close the envelope early or collide with its field names.
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"{_END_SENTINEL}_corrupt"

# Passing options also stops Spark from pruning the schema, which would hide type mismatches.
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Captures everything up to the next number outside a string, then that number. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'

# Predicate templates for a string FIELD: the first checks the initially parsed value, the second
# its variant form. Cheap checks come before the regex.
_IS_AMBIGUOUS_SQL = r"""(
    startswith(FIELD, '{') OR startswith(FIELD, '[') OR FIELD IN ('"Infinity"', '"-Infinity"')
    OR (FIELD < ':' AND contains(FIELD, '.') AND NOT contains(FIELD, ':')
        AND FIELD RLIKE r'\A-?\d+\.\d+(E-?\d+)?\z'))"""
_IS_NESTED_SQL = "schema_of_variant(FIELD) RLIKE '^(OBJECT|ARRAY)'"


def with_parsed_document(
    df: DataFrame, schema: str, body: Column | str = "body"
) -> DataFrame:
    """Parse each row's ``body`` with ``schema``, given as DDL.

    Adds ``document``, which is null unless the body is valid, and ``is_json_null``, which
    distinguishes a JSON ``null`` from a malformed body. A malformed body never fails the job.
    """
    struct_type = StructType.fromDDL(schema)
    variant_schema = re.sub(r"\bstring\b", "variant", schema)
    parsed_variants = F.from_json(
        body, f"{variant_schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    # Variants reject duplicate keys, so a corrupt record also indicates an object in a string field.
    has_only_scalars = F.isnull(
        parsed_variants[_CORRUPT_RECORD_COLUMN]
    ) & ~_any_string_field_matches(parsed_variants, struct_type, _IS_NESTED_SQL)
    parsed_with_quoted_numbers = F.from_json(
        F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'), schema
    )

    def unwrap(envelope: Column) -> Column:
        parts = envelope["parts"]
        is_fully_parsed = (
            F.isnull(envelope[_CORRUPT_RECORD_COLUMN])
            & (F.size(parts) == 2)
            & F.get(parts, 1)[_END_SENTINEL]
        )
        payload = F.get(parts, 0)
        reparsed = F.when(has_only_scalars, parsed_with_quoted_numbers)
        is_ambiguous = _any_string_field_matches(
            payload, struct_type, _IS_AMBIGUOUS_SQL
        )
        document = F.when(is_ambiguous, reparsed).otherwise(
            payload.dropFields(_END_SENTINEL)
        )
        return F.struct(
            F.when(is_fully_parsed, document).alias("document"),
            fill_null(is_fully_parsed & F.isnull(payload), False).alias("is_json_null"),
        )

    envelope_json = F.concat(
        F.lit('{"parts":['), body, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    envelope_schema = f"parts array<struct<{schema}, {_END_SENTINEL} boolean>>, {_CORRUPT_RECORD_COLUMN} string"
    # Parse inside a generator so that filter pushdown cannot cause the body to be parsed repeatedly.
    envelopes = F.array(
        F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return df.select("*", F.inline(F.transform(envelopes, unwrap)))


def parse_strict_json(body: Column | str) -> Column:
    """Parse ``body`` as a variant, returning null unless it is exactly one JSON value."""

    def unwrap(parts: Column) -> Column:
        is_fully_parsed = (F.size(parts) == 2) & (
            F.get(parts, 1).try_cast("string") == _END_SENTINEL
        )
        return F.when(is_fully_parsed, F.get(parts, 0))

    envelope = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return F.transform(F.array(envelope.try_cast("array<variant>")), unwrap)[0]


def explode_page_entries(
    pages: DataFrame, array_field: str, *passthrough_columns: str
) -> DataFrame:
    """Explode parsed pages into one row per array element (``entry``) with its index (``place``)."""
    return pages.select(
        *passthrough_columns,
        F.posexplode(f"document.{array_field}").alias("place", "entry"),
    )


def _any_string_field_matches(
    value: Column, data_type: DataType, condition: str
) -> Column:
    """Check whether any string field of ``value``, at any depth, meets ``condition``. Never null."""
    predicate = F.expr(
        f"item -> {_build_string_field_predicate('item', data_type, condition)}"
    )
    return fill_null(F.call_function("exists", F.array(value), predicate), False)


def _build_string_field_predicate(
    path: str, data_type: DataType, condition: str
) -> str:
    if isinstance(data_type, StructType):
        predicates = (
            _build_string_field_predicate(f"{path}.`{f.name}`", f.dataType, condition)
            for f in data_type
        )
        return " OR ".join(predicates)
    if isinstance(data_type, ArrayType):
        return f"exists({path}, item -> {_build_string_field_predicate('item', data_type.elementType, condition)})"
    return (
        condition.replace("FIELD", path)
        if isinstance(data_type, StringType)
        else "false"
    )
