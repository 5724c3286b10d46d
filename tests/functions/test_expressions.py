import hmac
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.rows import make_df
from trastienda.functions import crypto, text, times
from trastienda.functions.digest import row_digest


def apply_expression(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


def assert_expression_results(spark, function, cases, data_type="string"):
    assert apply_expression(spark, function, cases, data_type) == cases


INVALID_ISO_TIMES = [
    "2026-02-01",
    "2026-02-01 20:30:22",
    "2026-02-30T00:00:00Z",
    "2026-02-01T24:00:00Z",
    "2026-02-01T20:30:60Z",
    "2026-02-01T20:30:22.Z",
    "2026-02-01T20:30:22.1234567890Z",
    "2026-02-01T20:30:22+18:01",
    "2026-02-01T20:30:22[America/Lima]",
    "2026-02-01T20:30:22Z\n",
    " 2026-02-01T20:30:22Z",
    "sin fecha",
]
PASSTHROUGH_CASES = {
    **{value: value for value in INVALID_ISO_TIMES},
    "": None,
    " \t": None,
    None: None,
}


def test_converts_timestamps_with_offset_to_lima_time(spark):
    cases = {
        "2026-02-01T20:30:22.1239999+00:00": "2026-02-01 15:30:22.123",
        "2026-02-01T03:00Z": "2026-01-31 22:00:00.000",
        "2026-02-01T20:30:22.5-05:00[America/Lima]": "2026-02-01 20:30:22.500",
        "2026-02-01T20:30:22+18:00": "2026-01-31 21:30:22.000",
        "1994-02-01T12:00:00Z": "1994-02-01 08:00:00.000",
        "2025-03-30T07:30:00Z": "2025-03-30 02:30:00.000",
        "2026-02-01T20:30:22": "2026-02-01T20:30:22",
    }
    assert_expression_results(
        spark, times.localized_text, {**cases, **PASSTHROUGH_CASES}
    )


def test_preserves_wall_clock_time_even_in_dst_gap(spark):
    cases = {
        "2026-02-01T20:30:22.9999-05:00": "2026-02-01 20:30:22.999",
        "2026-02-01T03:00Z": "2026-02-01 03:00:00.000",
        "2025-03-30T02:30:00.05": "2025-03-30 02:30:00.050",
    }
    assert_expression_results(
        spark, times.wall_clock_text, {**cases, **PASSTHROUGH_CASES}
    )


def test_durations_and_week_starts_ignore_session_time_zone(spark):
    start = times.timestamp_ntz_literal(datetime(2025, 3, 30, 1, 30))
    duration_cases = {datetime(2025, 3, 30, 3, 30, 0, 5): Decimal("7200.000005")}
    assert_expression_results(
        spark,
        lambda end: times.seconds_between(start, end),
        duration_cases,
        "timestamp_ntz",
    )
    week_cases = {
        datetime(2025, 5, 4, 23): date(2025, 4, 28),
        datetime(2025, 5, 5): date(2025, 5, 5),
    }
    assert_expression_results(spark, times.week_start, week_cases, "timestamp_ntz")


def test_trim_strips_control_characters_but_keeps_non_breaking_space(spark):
    assert_expression_results(
        spark,
        text.trim,
        {"\0\t a  b \r\n": "a  b", "\xa0a ": "\xa0a", " \n ": "", None: None},
    )


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "1234": None,
        "12 KB": None,
        "-1": None,
        "1\n": None,
        "١": None,
        "": None,
    }
    assert_expression_results(
        spark, lambda value: text.parse_unsigned_int(value, 3), cases
    )


def test_abbreviate_counts_code_points(spark):
    cases = {"😀" * 5: "😀" * 5, "😀" * 6: "😀😀..."}
    assert_expression_results(spark, lambda value: text.abbreviate(value, 5, 2), cases)


def test_csv_fields_are_quoted_only_when_needed(spark):
    cases = {
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        " #\\\r": " #\\\r",
        None: "",
    }
    assert_expression_results(spark, text.csv_field, cases)


def test_hmac_matches_stdlib_for_short_and_long_keys(spark):
    keys = [bytes(range(length)) for length in (1, 32, 64, 65)]
    cases = {key: hmac.new(key, "DNI:ñ".encode(), "sha256").hexdigest() for key in keys}
    message = F.lit("DNI:ñ")
    assert_expression_results(
        spark,
        lambda key: crypto.hmac_sha256(message, crypto.hmac_pads(key)),
        cases,
        "binary",
    )


def test_row_digest_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = make_df(spark, "a string, b string", pairs * 2).withColumns(row_digest("ab"))
    assert df.drop("a", "b").distinct().count() == len(pairs)
