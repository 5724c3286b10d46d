import pytest
from pyspark.sql import functions as F

from tests.support.rows import read_csv_records, make_df, read_part_files
from trastienda.sinks.text_files import (
    CsvLayout,
    verify_csv,
    write_csv,
    write_lines_if_any,
)

CSV_EDGE_CASES = [
    " a ",
    "a,b",
    '"',
    '""',
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "\n",
    "\\",
    'x\\",',
    "#",
    "ñ😀",
]


def make_csv_layout(*names):
    return CsvLayout.of({name.upper(): name for name in names})


def test_write_csv_adds_header_to_every_file_and_preserves_sort_order(
    spark, tmp_path, like_a_cluster
):
    rows = [
        (seq, "xyz"[seq % 3], CSV_EDGE_CASES[seq % len(CSV_EDGE_CASES)])
        for seq in reversed(range(200))
    ]
    df = make_df(spark, "seq int, tenant string, text string", rows)
    write_csv(
        df,
        make_csv_layout("text", "seq"),
        ["seq"],
        str(tmp_path / "csv"),
        folders=["tenant"],
    )
    for tenant in "xyz":
        folder = tmp_path / "csv" / f"tenant={tenant}"
        expected = [
            [text, str(seq)]
            for seq, row_tenant, text in sorted(rows)
            if row_tenant == tenant
        ]
        assert len(read_part_files(folder)) > 1
        assert read_csv_records(folder) == [["TEXT", "SEQ"], *expected]


def test_verify_csv_accepts_edge_cases_and_detects_mismatch(spark, tmp_path):
    texts = [
        *CSV_EDGE_CASES,
        "",
        None,
        "a\rb",
        "\r",
        "a,\0b",
        "\0",
        "\t",
        "\ufeff",
        "x" * 100_000,
    ]
    df = make_df(spark, "seq int, text string", enumerate(texts))
    layout = CsvLayout.of({"first": "text", "seq": "seq", "last": "text"})
    path = str(tmp_path / "csv")
    write_csv(df, layout, ["seq"], path)
    verify_csv(df, layout, path)
    with pytest.raises(OSError, match="read back"):
        verify_csv(df.withColumn("text", F.trim("text")), layout, path)


def test_empty_input_writes_header_only_csv_and_no_text_file(spark, tmp_path):
    empty_df = make_df(spark, "seq int, text string", [])
    write_csv(empty_df, make_csv_layout("seq", "text"), ["seq"], str(tmp_path / "csv"))
    write_lines_if_any(empty_df, "text", ["seq"], str(tmp_path / "list"))
    assert read_part_files(tmp_path / "csv") == ["SEQ,TEXT\n"]
    assert not (tmp_path / "list").exists()
