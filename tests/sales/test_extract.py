"""All names, documents and corrupt values in this module are synthetic test data."""

import pytest
from pyspark.errors import PySparkException

from tests.support.aes_gcm import aes_gcm_encrypt
from tests.support.rows import (
    DAY,
    RUN_TIME,
    RUN_TIMESTAMP,
    day,
    make_df,
    read_part_files,
    values,
)
from tests.support.sales import (
    make_key_ring,
    make_key_rows,
    make_test_key,
    make_sales_row,
    make_sales_df,
)
from tests.support.sessions import get_query_plan
from trastienda.sales.decryption import audit_decryption, audit_nonces
from trastienda.sales.extract import extract_day, run_extract
from trastienda.sales.keys import Decryptor, KeyRing
from trastienda.sales.views import PROFILES

NAME_KEY = make_test_key("a", "C_NAME")

# Synthetic ciphertexts: empty, truncated, bound to another row's associated data, and invalid UTF-8.
CORRUPT_NAMES = [
    b"",
    b"short",
    aes_gcm_encrypt(NAME_KEY, "other", b"Ana"),
    aes_gcm_encrypt(NAME_KEY, "s", b"\xff"),
]


def extracted(spark, rows, strict=True):
    view_df = make_df(spark, "sales_view_a", rows)
    return extract_day(view_df, make_key_ring(spark), PROFILES["a"], DAY, strict)


def test_only_short_national_ids_are_padded(spark):
    cases = [
        ("DNI", "123", "00000123"),
        ("DNI", " 12\t", "00000012"),
        ("DNI", "", "00000000"),
        ("DNI", "     123", "     123"),
        ("DNI", "123456789", "123456789"),
        ("DNI", None, None),
        ("dni", "123", "123"),
        (None, "123", "123"),
    ]
    rows = [
        make_sales_row(
            str(index), customer_document_type=document_type, customer_document=document
        )
        for index, (document_type, document, _) in enumerate(cases)
    ]
    actual = values(extracted(spark, rows), "internal_code", "customer_document")
    assert [document for _, document in actual] == [expected for *_, expected in cases]


def test_deduplicates_after_decryption_and_padding(spark):
    rows = [
        make_sales_row("s", customer_document=document)
        for document in ("123", "123", "00000123")
    ]
    assert (
        extracted(spark, [*rows, make_sales_row("t", partition_date=day(1))]).count()
        == 1
    )


def test_corrupt_value_raises_in_strict_mode_and_is_null_in_lenient_mode(spark):
    rows = [make_sales_row("s", customer_name=name) for name in CORRUPT_NAMES]
    assert values(extracted(spark, rows, strict=False), "customer_name") == [None]
    with pytest.raises(PySparkException, match="cannot decrypt customer_name of s"):
        extracted(spark, rows[-1:]).collect()


def test_decryption_audit_distinguishes_failure_types(spark):
    rows = [
        make_sales_row("s", customer_name=name)
        for name in (*CORRUPT_NAMES, None, "", "Ana")
    ]
    audit_df = audit_decryption(
        make_sales_df(spark, rows), Decryptor(make_key_ring(spark))
    )
    assert values(audit_df.where("column_name = 'customer_name'"))[0][3:] == (
        1,
        3,
        1,
        2,
    )


def test_nonce_audit_counts_reuse_only_across_distinct_ciphertexts(spark):
    first, second = (aes_gcm_encrypt(NAME_KEY, "s", b"Ana") for _ in range(2))
    ciphertexts = [first, first, second, second[:12] + first[12:], second[:20]]
    audit_df = audit_nonces(
        make_sales_df(
            spark, [make_sales_row("s", customer_name=name) for name in ciphertexts]
        )
    )
    assert values(audit_df) == [("a", "customer_name", 2, 1, 2)]


@pytest.mark.parametrize(
    "keys", [make_key_rows()[1:], make_key_rows()[:1] + make_key_rows()]
)
def test_requires_exactly_one_key_per_code(spark, keys):
    key_ring = KeyRing(make_df(spark, "column_keys", keys))
    with pytest.raises(ValueError, match="C_ID has [02]"):
        extract_day(make_df(spark, "sales_view_a", []), key_ring, PROFILES["a"], DAY)


def test_query_plan_prunes_partitions_and_does_not_leak_keys(spark, tmp_path):
    view_df = make_df(spark, "sales_view_a", [make_sales_row("s")])
    view_df.write.partitionBy("partition_date").parquet(str(tmp_path / "view"))
    extract_df = extract_day(
        spark.read.parquet(str(tmp_path / "view")),
        make_key_ring(spark),
        PROFILES["a"],
        DAY,
    )
    extract_df.collect()
    plans = get_query_plan(extract_df, "extended") + get_query_plan(
        extract_df, "formatted"
    )
    assert "2025-05-05" in plans.partition("PartitionFilters")[2].partition("]")[0]
    assert not any(key.hex()[:16] in plans.lower() for *_, key in make_key_rows())


def test_rerun_overwrites_its_partition_only_on_success(spark, tmp_path):
    def run(code, partition_date, profile="b", **columns):
        view_df = make_df(
            spark,
            "sales_view_b",
            [make_sales_row(code, "b", partition_date=partition_date, **columns)],
        )
        run_extract(
            profile,
            view_df,
            make_key_ring(spark),
            partition_date,
            str(tmp_path),
            RUN_TIME,
        )

    run("replaced", DAY)
    run("other", day(1))
    run("new", DAY)
    with pytest.raises(PySparkException):
        run("failed", DAY, customer_name=b"damaged")
    stored_df = spark.read.parquet(str(tmp_path / "extract_b"))
    assert values(stored_df, "partition_date", "internal_code") == [
        (DAY, "new"),
        (day(1), "other"),
    ]
    (preview,) = read_part_files(
        tmp_path / f"preview_b_{day(1)}_{RUN_TIMESTAMP}" / "text"
    )
    assert preview.splitlines()[2].startswith(f"{day(1)}\tother\tNULL\t")
    with pytest.raises(ValueError, match="unknown sales profile"):
        run("any", DAY, profile="c")
