"""All documents, names and corrupt values in this module are synthetic test data."""

import pytest

from tests.support.rows import DAY, RUN_TIME, day, make_df, values
from tests.support.sales import (
    ENCRYPTED_COLUMNS,
    make_key_ring,
    make_key_rows,
    make_sales_row,
    make_sales_df,
)
from trastienda.filesystem import Folder
from trastienda.sales.keys import KeyRing
from trastienda.sales.retention import RetainedViews


def make_load_row(code, day_offset, document, view_name="a", **columns):
    pii_columns = {"customer_document": document, "customer_name": f"Name of {code}"}
    return make_sales_row(
        code, view_name, partition_date=day(day_offset), **pii_columns, **columns
    )


RETAINED_ROWS = [
    make_load_row("recent", 0, "1234567", "b"),
    make_load_row("of the same customer", -9, "01234567"),
    make_load_row("recent and anonymous", 0, None),
    *(
        make_load_row("reloaded", day_offset, document)
        for day_offset, document in ((-9, "222"), (1, None))
    ),
    *(
        make_load_row("shared", -1, document)
        for document in ("333", " 1234567 ", "1234567")
    ),
]
ERASED_ROWS = [
    *(make_load_row("lapsed", day_offset, "444") for day_offset in (-9, -1, -1)),
    make_load_row("only in an old load of a kept sale", -1, "222"),
    make_load_row("of another type", -1, "1234567", customer_document_type="CE"),
    make_load_row("anonymous", -1, None),
    make_load_row("damaged", -1, b"not a ciphertext"),
    make_load_row("recent", -1, "555"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_sales_df(spark, RETAINED_ROWS + ERASED_ROWS)


def assert_retention_applied(spark, retained_views):
    nulled_rows = [{**row, **dict.fromkeys(ENCRYPTED_COLUMNS)} for row in ERASED_ROWS]
    for condition, expected_rows in (
        ("NOT erased", RETAINED_ROWS),
        ("erased", nulled_rows),
    ):
        expected_df = make_sales_df(spark, expected_rows)
        assert values(
            retained_views.read().where(condition), *expected_df.columns
        ) == values(expected_df)


def test_permanently_erases_pii_from_expired_sales(
    spark, tmp_path, rows, like_a_cluster
):
    first_run = RetainedViews(spark, str(tmp_path), DAY, RUN_TIME)
    first_run.write(rows, make_key_ring(spark))
    assert_retention_applied(spark, first_run)
    stored_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    assert not any(row["customer_name"][:12] in stored_bytes for row in ERASED_ROWS)
    assert (
        RETAINED_ROWS[0]["customer_name"][:12] in stored_bytes
        and b"1234567" not in stored_bytes
    )

    second_run = RetainedViews(spark, str(tmp_path), DAY, RUN_TIME.replace(hour=9))
    second_run.write(first_run.read().drop("erased"), make_key_ring(spark))
    assert_retention_applied(spark, second_run)
    assert second_run.other_editions() == [first_run.tables.folder]


def test_restart_after_interruption_does_not_lose_or_duplicate_rows(
    spark, tmp_path, rows, monkeypatch
):
    original_write_text = Folder.write_text

    def interrupt_before_marker(folder, name, text):
        if folder.path.endswith(f"sales_view_a.parquet/step={day(-1)}"):
            raise InterruptedError
        original_write_text(folder, name, text)

    retained_views = RetainedViews(spark, str(tmp_path), DAY, RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", interrupt_before_marker)
        retained_views.write(rows, make_key_ring(spark), rows_per_step=3)
    retained_views.write(rows, make_key_ring(spark))
    assert_retention_applied(spark, retained_views)


@pytest.mark.parametrize(
    "keys", [make_key_rows()[1:], make_key_rows() + make_key_rows()[5:6]]
)
def test_writes_nothing_without_exactly_one_key_per_code(spark, tmp_path, rows, keys):
    retained_views = RetainedViews(spark, str(tmp_path), DAY, RUN_TIME)
    with pytest.raises(ValueError, match="one key per code"):
        retained_views.write(rows, KeyRing(make_df(spark, "column_keys", keys)))
    assert not list(tmp_path.iterdir())
